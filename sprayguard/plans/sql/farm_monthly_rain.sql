-- uses: daily_rain
SELECT f.farm_id, f.station_id, strftime(d.day, '%Y-%m') AS month,
       CAST(sum(d.rain_mm) AS DECIMAL(18,3)) AS rain_mm,
       count(*) FILTER (WHERE d.rain_mm > 0) AS wet_days, count(*) AS n_days
FROM farm_stations f JOIN daily_rain d ON d.station_id = f.station_id
GROUP BY ALL
