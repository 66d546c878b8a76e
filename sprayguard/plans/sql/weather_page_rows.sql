-- Pages cut into rows and cells with regular expressions; headers located by name.
WITH t AS (
    SELECT page_id, station_id, jahr, monat, fetched_at,
           regexp_extract_all(regexp_extract(html, '(?s)<table[^>]*class="searchResults maintable"[^>]*>(.*?)</table>', 1),
                              '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs
    FROM weather_pages
), r AS (
    SELECT page_id, station_id, jahr, monat, fetched_at,
           list_transform(regexp_extract_all(trs[2], '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1), lambda x: trim(x)) AS hdr,
           unnest(trs) AS tr, generate_subscripts(trs, 1) AS i, len(trs) AS n
    FROM t WHERE len(trs) > 0
), c AS (
    SELECT page_id, station_id, jahr, monat, fetched_at, hdr,
           list_transform(regexp_extract_all(tr, '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1), lambda x: trim(x)) AS cells
    FROM r WHERE i >= 4 AND i < n
), v AS (
    SELECT page_id, station_id, jahr, monat, fetched_at,
           cells[list_position(hdr, 'Tag')] AS tag,
           cells[list_position(hdr, 'T. min')] AS t_min, cells[list_position(hdr, 'T. max')] AS t_max,
           cells[list_position(hdr, 'T. mittel')] AS t_mean, cells[list_position(hdr, 'Rel. F.')] AS rel_humidity,
           cells[list_position(hdr, 'Nied.')] AS rain_mm, cells[list_position(hdr, 'Globalstr.')] AS radiation,
           cells[list_position(hdr, 'Windricht.')] AS wind_dir, cells[list_position(hdr, 'Windg.')] AS wind_speed
    FROM c
)
SELECT page_id, station_id, try_strptime(printf('%d-%d-%d', jahr, monat, TRY_CAST(tag AS INTEGER)), '%Y-%m-%d')::DATE AS day,
       TRY_CAST(replace(replace(t_min, '.', ''), ',', '.') AS DOUBLE) AS t_min,
       TRY_CAST(replace(replace(t_max, '.', ''), ',', '.') AS DOUBLE) AS t_max,
       TRY_CAST(replace(replace(t_mean, '.', ''), ',', '.') AS DOUBLE) AS t_mean,
       TRY_CAST(replace(replace(rel_humidity, '.', ''), ',', '.') AS DOUBLE) AS rel_humidity,
       TRY_CAST(replace(replace(rain_mm, '.', ''), ',', '.') AS DOUBLE) AS rain_mm,
       TRY_CAST(replace(replace(radiation, '.', ''), ',', '.') AS DOUBLE) AS radiation,
       CASE WHEN wind_dir IN ('', '-') THEN NULL ELSE wind_dir END AS wind_dir,
       TRY_CAST(replace(replace(wind_speed, '.', ''), ',', '.') AS DOUBLE) AS wind_speed
FROM v
