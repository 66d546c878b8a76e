-- uses: weather_series, station_export_parsed, weather_page_rows
WITH feed AS (
    SELECT station_id, date_trunc('hour', ts) AS h, sum(CAST(rain_mm AS DECIMAL(18,3))) AS mm
    FROM weather_series WHERE rain_mm IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), export AS (
    SELECT wst_codice AS station_id, date_trunc('hour', datetime) AS h, sum(CAST(niederschl AS DECIMAL(18,3))) AS mm
    FROM station_export_parsed WHERE niederschl IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT station_id, CAST(h AS DATE) AS day, sum(coalesce(f.mm, e.mm)) AS mm, count(*) AS n_hours
    FROM feed f FULL JOIN export e USING (station_id, h) GROUP BY ALL
), pages AS (
    SELECT r.station_id, r.day, r.rain_mm AS page_rain
    FROM weather_page_rows r JOIN weather_pages w ON w.page_id = r.page_id
    WHERE r.day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.station_id, r.day ORDER BY w.fetched_at DESC, r.page_id DESC) = 1
)
SELECT station_id, day,
       CAST(CASE WHEN n_hours IS DISTINCT FROM 24 AND page_rain IS NOT NULL THEN page_rain ELSE mm END AS DECIMAL(18,3)) AS rain_mm,
       CAST(coalesce(n_hours, 0) AS INTEGER) AS n_hours,
       CASE WHEN n_hours = 24 THEN 'hourly' WHEN page_rain IS NOT NULL THEN 'page' ELSE 'partial' END AS source
FROM daily FULL JOIN (SELECT * FROM pages WHERE page_rain IS NOT NULL) USING (station_id, day)
