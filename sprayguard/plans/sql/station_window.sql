-- uses: weather_series, weather_demand
SELECT w.station_id, w.ts, w.rain_mm
FROM weather_series w
JOIN (SELECT DISTINCT station_id, first_day FROM weather_demand) d ON d.station_id = w.station_id
WHERE w.ts >= CAST(d.first_day AS TIMESTAMP) AND w.ts < TIMESTAMP '$as_of'
