-- uses: overview_cells, available_metrics
WITH shown AS (
    SELECT c.* FROM overview_cells c
    JOIN available_metrics a ON a.farm_id = c.farm_id AND a.metric = c.metric AND a.present
)
SELECT farm_id, metric, field, variety, reason,
       CAST(dense_rank() OVER (PARTITION BY farm_id ORDER BY CASE metric WHEN 'rain' THEN 'Niederschlag' ELSE 'Tage' END) AS INTEGER) AS section_pos,
       CAST(dense_rank() OVER (PARTITION BY farm_id ORDER BY field, variety) AS INTEGER) AS row_pos,
       CAST(dense_rank() OVER (PARTITION BY farm_id ORDER BY reason) AS INTEGER) AS col_pos
FROM shown
