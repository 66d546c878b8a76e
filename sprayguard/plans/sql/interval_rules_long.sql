SELECT mittel AS product, jahreszeit AS season, range_type AS bound, class, CAST(days AS DOUBLE) AS days
FROM interval_rules UNPIVOT INCLUDE NULLS (days FOR class IN (hoch, normal, gering))
