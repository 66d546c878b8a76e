WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, rain_mm DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY station_id, ts) AS n_deliveries
    FROM rain_readings
)
SELECT station_id, ts, rain_mm, received_at, CAST(n_deliveries AS BIGINT) AS n_deliveries FROM ranked WHERE rn = 1
