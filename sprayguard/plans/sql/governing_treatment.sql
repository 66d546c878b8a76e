-- uses: last_application, rainfastness_lookup, interval_lookup
WITH filled AS (
    SELECT a.farm_id, a.field, a.variety, a.reason, a.product, a.treated_on,
           COALESCE(r.rain_max, $default_mm) AS rain_max,
           COALESCE(r.rain_min, COALESCE(r.rain_max, $default_mm) * $factor) AS rain_min,
           COALESCE(i.days_max, $default_days) AS days_max,
           COALESCE(i.days_min, round_even(COALESCE(i.days_max, $default_days) * $factor, 0)) AS days_min
    FROM last_application a
    LEFT JOIN rainfastness_lookup r ON r.product = a.product
    LEFT JOIN interval_lookup i ON i.product = a.product AND i.variety = a.variety
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY farm_id, field, variety, reason
                                 ORDER BY treated_on DESC, rain_max DESC, days_max DESC, product ASC) AS rn
    FROM filled
)
SELECT farm_id, field, variety, reason, product, treated_on,
       CAST(days_min AS DOUBLE) AS days_min, CAST(days_max AS DOUBLE) AS days_max,
       CAST(rain_min AS DOUBLE) AS rain_min, CAST(rain_max AS DOUBLE) AS rain_max
FROM ranked WHERE rn = 1
