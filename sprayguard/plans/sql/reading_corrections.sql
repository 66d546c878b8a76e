WITH g AS (
    SELECT station_id, ts, count(*) AS n_deliveries,
           count(DISTINCT COALESCE(CAST(rain_mm AS VARCHAR), 'null')) AS n_values
    FROM rain_readings GROUP BY ALL
), ordered AS (
    SELECT station_id, ts, rain_mm,
           row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at ASC, rain_mm DESC NULLS LAST) AS first_rank,
           row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, rain_mm DESC NULLS LAST) AS final_rank
    FROM rain_readings
)
SELECT g.station_id, g.ts,
       (SELECT o.rain_mm FROM ordered o WHERE o.station_id = g.station_id AND o.ts = g.ts AND o.first_rank = 1) AS first_value,
       (SELECT o.rain_mm FROM ordered o WHERE o.station_id = g.station_id AND o.ts = g.ts AND o.final_rank = 1) AS final_value,
       g.n_deliveries
FROM g WHERE g.n_deliveries > 1 AND g.n_values > 1
