-- uses: governing_treatment, weather_series
WITH cells AS (
    SELECT g.*, f.station_id, min(g.treated_on) OVER (PARTITION BY g.farm_id) AS farm_first
    FROM governing_treatment g LEFT JOIN farm_stations f ON f.farm_id = g.farm_id
), rain AS (
    SELECT c.farm_id, c.field, c.variety, c.reason,
           CAST(COALESCE(sum(CAST(w.rain_mm AS DECIMAL(18,3))), 0) AS DECIMAL(18,3)) AS rain
    FROM cells c
    LEFT JOIN weather_series w
      ON w.station_id = c.station_id AND w.ts >= CAST(c.treated_on AS TIMESTAMP) AND w.ts < TIMESTAMP '$as_of'
    GROUP BY ALL
)
SELECT c.farm_id, c.field, c.variety, c.reason, c.product, c.treated_on,
       CAST(date_diff('day', c.treated_on, CAST(TIMESTAMP '$as_of' AS DATE)) AS INTEGER) AS days_since,
       c.days_min, c.days_max,
       CASE WHEN c.station_id IS NOT NULL AND EXISTS (
                SELECT 1 FROM weather_series w WHERE w.station_id = c.station_id
                AND w.ts >= CAST(c.farm_first AS TIMESTAMP) AND w.ts < TIMESTAMP '$as_of')
            THEN r.rain END AS rain_since,
       c.rain_min, c.rain_max
FROM cells c JOIN rain r USING (farm_id, field, variety, reason)
