-- uses: treatment_rows
SELECT reason, COALESCE(reason IN ($tracked), false) AS tracked,
       count(*) AS n_rows, count(DISTINCT farm_id) AS n_farms
FROM treatment_rows GROUP BY reason
