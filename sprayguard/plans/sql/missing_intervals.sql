-- uses: last_application, interval_lookup
WITH missing AS (
    SELECT DISTINCT farm_id, product FROM last_application a
    WHERE NOT EXISTS (SELECT 1 FROM interval_lookup i
                      WHERE i.product = a.product AND i.variety = a.variety AND i.days_max IS NOT NULL)
)
SELECT farm_id, product, count(*) OVER (PARTITION BY farm_id) AS n_products FROM missing
