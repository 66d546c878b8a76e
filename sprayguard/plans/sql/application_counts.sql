-- uses: treatment_rows
SELECT farm_id, field, variety, reason, CAST(month(treated_on) AS INTEGER) AS month,
       count(*) AS n_rows, count(DISTINCT treated_on) AS n_days
FROM treatment_rows
WHERE field IS NOT NULL AND variety IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
