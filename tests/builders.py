"""Small input tables built by the tests, written in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import os

SCHEMAS = {
    "farm_stations": "farm_id bigint, farm_name string, station_id string, registered_at timestamp_ntz",
    "stations": "station_id string, station_name string, altitude_m int, opened_on date",
    "export_files": "file_id bigint, farm_id bigint, path string, size_bytes bigint, ctime timestamp_ntz",
    "spray_log": "file_id bigint, farm_id bigint, row_no int, datum string, anlage string, mittel string, grund string, menge string, einheit string, bemerkung string",
    "rainfastness": "mittel string, regenbestaendigkeit double",
    "variety_classes": "sorte string, mehltauanfaelligkeit string",
    "interval_rules": "mittel string, jahreszeit string, range_type string, hoch double, normal double, gering double",
    "rain_readings": "station_id string, ts timestamp_ntz, rain_mm double, received_at timestamp_ntz",
    "station_exports": "file_name string, line_no int, wet_data string, wet_ora string, wet_wst_codice string, wet_status string, wet_niederschl string, wet_t_2m string, wet_t_2m_min string, wet_t_2m_max string, wet_luftfeucht string, wet_luftfeucht_min string, wet_luftfeucht_max string, wet_v_wind string, wet_v_wind_max string, wet_bt_10 string, wet_tt_2m string, wet_tf_2m string",
    "weather_pages": "page_id bigint, station_id string, jahr int, monat int, fetched_at timestamp_ntz, html string",
}


def write_tables(spark, folder: str, **tables) -> str:
    """Write each given list of row tuples as ``<folder>/<name>.parquet``; missing tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def log_row(row_no, datum, anlage, mittel, grund, file_id=1, farm_id=1):
    return (file_id, farm_id, row_no, datum, anlage, mittel, grund, "1,0", "kg/ha", None)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
