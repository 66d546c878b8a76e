-- uses: governing_treatment
WITH d AS (
    SELECT f.station_id, g.treated_on, count(DISTINCT g.farm_id) AS n_farms
    FROM governing_treatment g JOIN farm_stations f ON f.farm_id = g.farm_id
    WHERE f.station_id IS NOT NULL
    GROUP BY f.station_id, g.treated_on
)
SELECT station_id, treated_on, min(treated_on) OVER (PARTITION BY station_id) AS first_day, n_farms FROM d
