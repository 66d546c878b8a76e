SELECT 'rainfastness' AS catalog, mittel AS key_text, count(*) AS n FROM rainfastness GROUP BY mittel HAVING count(*) > 1
UNION ALL
SELECT 'variety_classes', sorte, count(*) FROM variety_classes GROUP BY sorte HAVING count(*) > 1
UNION ALL
SELECT 'interval_rules', concat_ws('|', mittel, jahreszeit, range_type), count(*)
FROM interval_rules GROUP BY mittel, jahreszeit, range_type HAVING count(*) > 1
UNION ALL
SELECT 'interval_rules', concat_ws('|', mittel, range_type), count(*)
FROM interval_rules WHERE mittel NOT IN ($seasonal) GROUP BY mittel, range_type HAVING count(*) > 1
