-- Newest complete export per farm and year, by ranking files.
WITH files AS (
    SELECT file_id, farm_id, path, ctime,
           CAST(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$$', 1), 'Behandlungen_([0-9]{4})', 1), '') AS INTEGER) AS year
    FROM export_files
    WHERE ends_with(path, '.xlsx')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY farm_id, year ORDER BY ctime DESC, path DESC) AS rn,
           count(*) OVER (PARTITION BY farm_id, year) AS n_complete
    FROM files WHERE year IS NOT NULL
)
SELECT farm_id, year, file_id, path, ctime, CAST(n_complete AS BIGINT) AS n_complete FROM ranked WHERE rn = 1
