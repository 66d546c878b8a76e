WITH names AS (SELECT mittel AS log_name, count(*) AS n_rows FROM spray_log GROUP BY mittel),
catalog AS (
    SELECT DISTINCT 'rainfastness' AS catalog, mittel AS catalog_name FROM rainfastness
    UNION ALL
    SELECT DISTINCT 'interval_rules', mittel FROM interval_rules
)
SELECT n.log_name, c.catalog, c.catalog_name, n.n_rows
FROM names n JOIN catalog c
  ON lower(regexp_replace(n.log_name, '^\s+|\s+$$', '', 'g')) = lower(regexp_replace(c.catalog_name, '^\s+|\s+$$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM catalog x WHERE x.catalog = c.catalog AND x.catalog_name = n.log_name)
