-- uses: current_log_rows
SELECT mittel AS product, einheit AS unit, CAST(month(treated_on) AS INTEGER) AS month,
       sum(TRY_CAST(replace(menge, ',', '.') AS DOUBLE)) AS total,
       count(*) AS n_rows, count(DISTINCT farm_id) AS n_farms
FROM current_log_rows
WHERE year(treated_on) = $year
GROUP BY ALL
