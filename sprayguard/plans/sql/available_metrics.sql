-- uses: protection_status
SELECT farm_id, 'days' AS metric, count(days_since) > 0 AS present, count(days_since) AS n_values
FROM protection_status GROUP BY farm_id
UNION ALL
SELECT farm_id, 'rain', count(rain_since) > 0, count(rain_since) FROM protection_status GROUP BY farm_id
