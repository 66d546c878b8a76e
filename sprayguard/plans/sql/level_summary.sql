-- uses: overview_cells
SELECT farm_id, metric,
       count(*) FILTER (WHERE level = 'red') AS n_red,
       count(*) FILTER (WHERE level = 'orange') AS n_orange,
       count(*) FILTER (WHERE level = 'none') AS n_none,
       count(*) FILTER (WHERE amount IS NULL) AS n_null
FROM overview_cells GROUP BY farm_id, metric
