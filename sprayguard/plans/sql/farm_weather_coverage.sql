-- uses: protection_status, weather_series
WITH farms AS (
    SELECT farm_id, min(treated_on) AS first_day FROM protection_status
    GROUP BY farm_id HAVING count(rain_since) = 0
)
SELECT a.farm_id, f.station_id,
       CASE WHEN f.station_id IS NULL THEN 'no_station'
            WHEN NOT EXISTS (SELECT 1 FROM weather_series w WHERE w.station_id = f.station_id) THEN 'no_readings'
            ELSE 'no_readings_in_span' END AS cause,
       a.first_day
FROM farms a LEFT JOIN farm_stations f ON f.farm_id = a.farm_id
