-- uses: treatment_rows, interval_lookup
WITH apps AS (
    SELECT DISTINCT farm_id, field, variety, reason, treated_on, product FROM treatment_rows
    WHERE field IS NOT NULL AND variety IS NOT NULL AND product IS NOT NULL AND reason IN ($tracked)
), per_day AS (
    SELECT a.farm_id, a.field, a.variety, a.reason, a.treated_on,
           max(COALESCE(i.days_max, $default_days)) AS allowed
    FROM apps a LEFT JOIN interval_lookup i ON i.product = a.product AND i.variety = a.variety
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('day', treated_on, lead(treated_on) OVER (PARTITION BY farm_id, field, variety, reason ORDER BY treated_on)) AS gap
    FROM per_day
)
SELECT farm_id, field, variety, reason, count(*) AS n_applications, count(gap) AS n_gaps,
       count(*) FILTER (WHERE gap > allowed) AS n_overdue, CAST(max(gap) AS INTEGER) AS max_gap
FROM gaps GROUP BY ALL
