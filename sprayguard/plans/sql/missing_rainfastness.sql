-- uses: last_application
WITH missing AS (
    SELECT DISTINCT farm_id, product FROM last_application a
    WHERE NOT EXISTS (SELECT 1 FROM rainfastness r WHERE r.mittel = a.product AND r.regenbestaendigkeit IS NOT NULL)
)
SELECT farm_id, product, count(*) OVER (PARTITION BY farm_id) AS n_products FROM missing
