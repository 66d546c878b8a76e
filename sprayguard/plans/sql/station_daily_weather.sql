-- uses: station_export_parsed
SELECT wst_codice, CAST(datetime AS DATE) AS day, sum(niederschl) AS rain_mm, min(t_2m) AS t_min, max(t_2m) AS t_max,
       avg(luftfeucht) AS humidity, count(*) AS n_rows
FROM station_export_parsed WHERE datetime IS NOT NULL GROUP BY ALL
