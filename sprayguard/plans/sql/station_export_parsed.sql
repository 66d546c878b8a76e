-- Station export rows with time, station and scaled measurements.
SELECT try_strptime(e.wet_data || ' ' || e.wet_ora, '%Y-%m-%d %S:%H:%M') AS datetime,
       e.wet_wst_codice AS wst_codice,
       (SELECT min(s.station_id) FROM stations s WHERE replace(s.station_name, ' ', '_') || '.csv' = e.file_name) AS station_id,
       TRY_CAST(replace(e.wet_bt_10, ',', '.') AS DOUBLE) / 10 AS bt_10,
       TRY_CAST(replace(e.wet_luftfeucht, ',', '.') AS DOUBLE) AS luftfeucht,
       TRY_CAST(replace(e.wet_niederschl, ',', '.') AS DOUBLE) / 10 AS niederschl,
       TRY_CAST(replace(e.wet_t_2m, ',', '.') AS DOUBLE) / 10 AS t_2m,
       TRY_CAST(replace(e.wet_tt_2m, ',', '.') AS DOUBLE) / 10 AS tt_2m,
       TRY_CAST(replace(e.wet_v_wind, ',', '.') AS DOUBLE) AS v_wind
FROM station_exports e
