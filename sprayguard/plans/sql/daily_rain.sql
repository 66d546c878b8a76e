-- uses: weather_series
SELECT station_id, CAST(ts AS DATE) AS day,
       CAST(sum(CAST(rain_mm AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS rain_mm,
       count(rain_mm) AS n_readings, count(*) - count(rain_mm) AS n_missing
FROM weather_series GROUP BY ALL
