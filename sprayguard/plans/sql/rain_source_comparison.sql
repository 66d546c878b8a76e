-- uses: weather_page_rows, station_daily_weather
WITH p AS (
    SELECT r.station_id, r.day, r.rain_mm,
           row_number() OVER (PARTITION BY r.station_id, r.day ORDER BY w.fetched_at DESC, r.page_id DESC) AS rn
    FROM weather_page_rows r JOIN weather_pages w ON w.page_id = r.page_id
)
SELECT p.station_id, p.day, p.rain_mm AS page_rain, d.rain_mm AS export_rain, d.rain_mm - p.rain_mm AS diff
FROM p JOIN station_daily_weather d ON d.wst_codice = p.station_id AND d.day = p.day
WHERE p.rn = 1
