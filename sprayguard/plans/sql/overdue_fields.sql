-- uses: overview_cells, protection_status
WITH levels AS (
    SELECT farm_id, field, variety, reason,
           max(level) FILTER (WHERE metric = 'days') AS days_level,
           max(level) FILTER (WHERE metric = 'rain') AS rain_level
    FROM overview_cells GROUP BY ALL
)
SELECT s.farm_id, s.field, s.variety, s.reason, s.product, s.days_since, s.rain_since, l.days_level, l.rain_level,
       CASE WHEN 'red' IN (l.days_level, l.rain_level) THEN 'red' ELSE 'orange' END AS urgency
FROM levels l JOIN protection_status s USING (farm_id, field, variety, reason)
WHERE l.days_level IN ('red', 'orange') OR l.rain_level IN ('red', 'orange')
