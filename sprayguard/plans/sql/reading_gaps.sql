-- uses: weather_series
WITH pairs AS (
    SELECT station_id, ts AS gap_start, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_end
    FROM weather_series
)
SELECT station_id, gap_start, gap_end,
       CAST(floor(epoch(gap_end - gap_start) / 3600) - 1 AS BIGINT) AS missing_hours
FROM pairs WHERE gap_end IS NOT NULL AND epoch(gap_end - gap_start) > $min_gap_hours * 3600
