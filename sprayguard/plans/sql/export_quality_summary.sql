WITH rows AS (
    SELECT l.*,
           CASE WHEN regexp_matches(datum, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$$')
                THEN CAST(try_strptime(datum, '%d/%m/%Y') AS DATE) END AS d
    FROM spray_log l
), per_file AS (
    SELECT file_id, count(*) AS n_rows,
           count(*) FILTER (WHERE d IS NULL) AS bad_date,
           count(*) FILTER (WHERE grund IS NULL) AS null_reason,
           list_sort(list_distinct(list(CAST(year(d) AS INTEGER)) FILTER (WHERE d IS NOT NULL))) AS years
    FROM rows GROUP BY file_id
), distinct_rows AS (
    SELECT file_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM spray_log) GROUP BY file_id
)
SELECT f.file_id, f.farm_id, f.path,
       CAST(COALESCE(p.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(COALESCE(p.bad_date, 0) AS BIGINT) AS bad_date,
       CAST(COALESCE(p.null_reason, 0) AS BIGINT) AS null_reason,
       CAST(COALESCE(p.n_rows - dr.n_distinct, 0) AS BIGINT) AS exact_repeats,
       COALESCE(p.years, CAST([] AS INTEGER[])) AS years
FROM export_files f
LEFT JOIN per_file p ON p.file_id = f.file_id
LEFT JOIN distinct_rows dr ON dr.file_id = f.file_id
WHERE ends_with(f.path, '.xlsx')
