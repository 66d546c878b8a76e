-- uses: treatment_rows
SELECT farm_id, field, variety, product, reason, max(treated_on) AS treated_on, count(*) AS n_rows
FROM treatment_rows
WHERE field IS NOT NULL AND variety IS NOT NULL AND product IS NOT NULL
  AND reason IN ($tracked)
GROUP BY farm_id, field, variety, product, reason
