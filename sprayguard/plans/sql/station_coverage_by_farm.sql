-- uses: weather_series
WITH hours AS (
    SELECT strftime(h, '%Y-%m') AS month, count(*) AS n_hours
    FROM generate_series(TIMESTAMP '$year-01-01 00:00:00', TIMESTAMP '$year-12-31 23:00:00', INTERVAL 1 HOUR) t(h)
    WHERE h < TIMESTAMP '$as_of'
    GROUP BY ALL
), covered AS (
    SELECT station_id, strftime(ts, '%Y-%m') AS month, count(DISTINCT date_trunc('hour', ts)) AS n_covered
    FROM weather_series
    WHERE year(ts) = $year AND ts < TIMESTAMP '$as_of' AND rain_mm IS NOT NULL
    GROUP BY ALL
)
SELECT f.farm_id, f.station_id, h.month, h.n_hours, coalesce(c.n_covered, 0) AS n_covered,
       coalesce(c.n_covered, 0) / h.n_hours AS share
FROM farm_stations f CROSS JOIN hours h
LEFT JOIN covered c ON c.station_id = f.station_id AND c.month = h.month
