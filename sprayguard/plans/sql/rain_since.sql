-- uses: weather_series, weather_demand
-- A direct range join: every reading of the station in [start, as_of).
WITH sums AS (
    SELECT d.station_id, d.treated_on, d.first_day,
           CAST(COALESCE(sum(CAST(w.rain_mm AS DECIMAL(18,3))), 0) AS DECIMAL(18,3)) AS rain_since,
           count(w.rain_mm) AS n_readings
    FROM weather_demand d
    LEFT JOIN weather_series w
      ON w.station_id = d.station_id AND w.ts >= CAST(d.treated_on AS TIMESTAMP) AND w.ts < TIMESTAMP '$as_of'
    GROUP BY d.station_id, d.treated_on, d.first_day
)
SELECT s.station_id, s.treated_on, s.rain_since, s.n_readings,
       EXISTS (SELECT 1 FROM weather_series w WHERE w.station_id = s.station_id
               AND w.ts >= CAST(s.first_day AS TIMESTAMP) AND w.ts < TIMESTAMP '$as_of') AS has_data
FROM sums s
