-- Consecutive exports compared by a full outer join of their line counts.
WITH files AS (
    SELECT file_id, farm_id, path, ctime,
           CAST(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$$', 1), 'Behandlungen_([0-9]{4})', 1), '') AS INTEGER) AS year
    FROM export_files WHERE ends_with(path, '.xlsx')
), chain AS (
    SELECT file_id, farm_id, year,
           lag(file_id) OVER (PARTITION BY farm_id, year ORDER BY ctime, path) AS prev_file_id
    FROM files WHERE year IS NOT NULL
), counts AS (
    SELECT file_id, datum, anlage, mittel, grund, menge, einheit, bemerkung, count(*) AS n
    FROM spray_log GROUP BY ALL
), cur AS (
    SELECT c.farm_id, c.year, c.file_id, c.prev_file_id, k.datum, k.anlage, k.mittel, k.grund, k.menge, k.einheit, k.bemerkung, k.n
    FROM chain c JOIN counts k ON k.file_id = c.file_id WHERE c.prev_file_id IS NOT NULL
), prev AS (
    SELECT c.farm_id, c.year, c.file_id, c.prev_file_id, k.datum, k.anlage, k.mittel, k.grund, k.menge, k.einheit, k.bemerkung, k.n
    FROM chain c JOIN counts k ON k.file_id = c.prev_file_id
), diff AS (
    SELECT COALESCE(a.farm_id, b.farm_id) AS farm_id, COALESCE(a.year, b.year) AS year,
           COALESCE(a.file_id, b.file_id) AS file_id, COALESCE(a.prev_file_id, b.prev_file_id) AS prev_file_id,
           CASE WHEN a.file_id IS NULL THEN b.datum ELSE a.datum END AS datum,
           CASE WHEN a.file_id IS NULL THEN b.anlage ELSE a.anlage END AS anlage,
           CASE WHEN a.file_id IS NULL THEN b.mittel ELSE a.mittel END AS mittel,
           CASE WHEN a.file_id IS NULL THEN b.grund ELSE a.grund END AS grund,
           CASE WHEN a.file_id IS NULL THEN b.menge ELSE a.menge END AS menge,
           CASE WHEN a.file_id IS NULL THEN b.einheit ELSE a.einheit END AS einheit,
           CASE WHEN a.file_id IS NULL THEN b.bemerkung ELSE a.bemerkung END AS bemerkung,
           COALESCE(a.n, 0) - COALESCE(b.n, 0) AS delta
    FROM cur a FULL OUTER JOIN prev b
      ON a.file_id = b.file_id
     AND a.datum IS NOT DISTINCT FROM b.datum AND a.anlage IS NOT DISTINCT FROM b.anlage
     AND a.mittel IS NOT DISTINCT FROM b.mittel AND a.grund IS NOT DISTINCT FROM b.grund
     AND a.menge IS NOT DISTINCT FROM b.menge AND a.einheit IS NOT DISTINCT FROM b.einheit
     AND a.bemerkung IS NOT DISTINCT FROM b.bemerkung
)
SELECT farm_id, year, file_id, prev_file_id, CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change,
       datum, anlage, mittel, grund, menge, einheit, bemerkung, CAST(abs(delta) AS BIGINT) AS n
FROM diff WHERE delta <> 0
