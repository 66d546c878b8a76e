-- uses: station_export_parsed
SELECT datetime, wst_codice, station_id, bt_10, luftfeucht, niederschl, t_2m, tt_2m, v_wind FROM station_export_parsed
