-- uses: treatment_rows
SELECT farm_id, farm_name, 'Keine Einträge für das Jahr ' || CAST($year AS VARCHAR) AS notice
FROM farm_stations f
WHERE NOT EXISTS (SELECT 1 FROM treatment_rows t WHERE t.farm_id = f.farm_id)
