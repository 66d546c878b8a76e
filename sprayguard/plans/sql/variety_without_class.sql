-- uses: treatment_rows
SELECT variety, count(DISTINCT farm_id) AS n_farms, count(*) AS n_rows
FROM treatment_rows t
WHERE variety IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM variety_classes v WHERE v.sorte = t.variety AND v.mehltauanfaelligkeit IN ('hoch', 'normal', 'gering'))
GROUP BY variety
