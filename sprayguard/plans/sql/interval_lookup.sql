-- uses: interval_rules_long
SELECT r.product, v.sorte AS variety,
       max(r.days) FILTER (WHERE r.bound = 'min') AS days_min,
       max(r.days) FILTER (WHERE r.bound = 'max') AS days_max
FROM interval_rules_long r
JOIN variety_classes v ON v.mehltauanfaelligkeit = r.class
WHERE r.product NOT IN ($seasonal) OR r.season = '$season'
GROUP BY r.product, v.sorte
