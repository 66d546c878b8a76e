-- uses: treatment_rows, rainfastness_lookup, weather_series
WITH apps AS (
    SELECT DISTINCT farm_id, field, variety, reason, treated_on, product FROM treatment_rows
    WHERE field IS NOT NULL AND variety IS NOT NULL AND product IS NOT NULL AND reason IN ($tracked)
), per_day AS (
    SELECT a.farm_id, a.field, a.variety, a.reason, a.treated_on, max(COALESCE(r.rain_max, $default_mm)) AS rain_max
    FROM apps a LEFT JOIN rainfastness_lookup r ON r.product = a.product GROUP BY ALL
), spans AS (
    SELECT p.*, lead(p.treated_on) OVER (PARTITION BY p.farm_id, p.field, p.variety, p.reason ORDER BY p.treated_on) AS next_day,
           f.station_id
    FROM per_day p LEFT JOIN farm_stations f ON f.farm_id = p.farm_id
), rain AS (
    SELECT s.farm_id, s.field, s.variety, s.reason, s.treated_on,
           count(w.ts) AS n_any, sum(CAST(w.rain_mm AS DECIMAL(18,3))) AS rain
    FROM spans s LEFT JOIN weather_series w
      ON w.station_id = s.station_id AND w.ts >= CAST(s.treated_on AS TIMESTAMP)
     AND w.ts < COALESCE(CAST(s.next_day AS TIMESTAMP), TIMESTAMP '$as_of')
    GROUP BY ALL
)
SELECT s.farm_id, s.field, s.variety, s.reason, s.treated_on, s.next_day,
       CASE WHEN r.n_any > 0 THEN CAST(COALESCE(r.rain, 0) AS DECIMAL(18,3)) END AS rain_mm,
       s.rain_max,
       CASE WHEN r.n_any > 0 THEN COALESCE(r.rain, 0) >= s.rain_max END AS exceeded
FROM spans s JOIN rain r USING (farm_id, field, variety, reason, treated_on)
