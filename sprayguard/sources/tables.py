"""Access to the input tables of one data folder, stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sprayguard.session import expect_compressed_files

# Input tables and their columns, as landed.
TABLE_COLUMNS = {
    "farm_stations": ("farm_id", "farm_name", "station_id", "registered_at"),
    "stations": ("station_id", "station_name", "altitude_m", "opened_on"),
    "export_files": ("file_id", "farm_id", "path", "size_bytes", "ctime"),
    "spray_log": ("file_id", "farm_id", "row_no", "datum", "anlage", "mittel", "grund", "menge", "einheit", "bemerkung"),
    "csv_logs": ("csv_id", "farm_id", "jahr", "line_no", "line"),
    "rainfastness": ("mittel", "regenbestaendigkeit"),
    "variety_classes": ("sorte", "mehltauanfaelligkeit"),
    "interval_rules": ("mittel", "jahreszeit", "range_type", "hoch", "normal", "gering"),
    "rain_readings": ("station_id", "ts", "rain_mm", "received_at"),
    "station_exports": (
        "file_name", "line_no", "wet_data", "wet_ora", "wet_wst_codice", "wet_status", "wet_niederschl",
        "wet_t_2m", "wet_t_2m_min", "wet_t_2m_max", "wet_luftfeucht", "wet_luftfeucht_min",
        "wet_luftfeucht_max", "wet_v_wind", "wet_v_wind_max", "wet_bt_10", "wet_tt_2m", "wet_tf_2m",
    ),
    "weather_pages": ("page_id", "station_id", "jahr", "monat", "fetched_at", "html"),
}

# Timestamps are naive local wall time; they are read as timestamp_ntz.
NTZ_COLUMNS = {
    "farm_stations": ("registered_at",),
    "export_files": ("ctime",),
    "rain_readings": ("ts", "received_at"),
    "weather_pages": ("fetched_at",),
}



class OrchardTables:
    """Lazily reads the tables of one folder (``<base_dir>/<name>.parquet``).

    Every accessor returns a fresh DataFrame over the Parquet files, so Catalyst prunes
    columns and pushes filters into each scan. Scans are split by the files' row groups;
    nothing is repartitioned before the first shuffle a job needs anyway.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        expect_compressed_files(spark)
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        ntz = set(NTZ_COLUMNS.get(name, ()))
        cols = [
            df[c].cast("timestamp_ntz").alias(c) if c in ntz else df[c]
            for c in TABLE_COLUMNS.get(name, tuple(df.columns))
            if c in df.columns
        ]
        return df.select(*cols)

    def farm_stations(self) -> DataFrame:
        return self.table("farm_stations")

    def stations(self) -> DataFrame:
        return self.table("stations")

    def export_files(self) -> DataFrame:
        return self.table("export_files")

    def spray_log(self) -> DataFrame:
        return self.table("spray_log")

    def csv_logs(self) -> DataFrame:
        return self.table("csv_logs")

    def rainfastness(self) -> DataFrame:
        return self.table("rainfastness")

    def variety_classes(self) -> DataFrame:
        return self.table("variety_classes")

    def interval_rules(self) -> DataFrame:
        return self.table("interval_rules")

    def rain_readings(self) -> DataFrame:
        return self.table("rain_readings")

    def station_exports(self) -> DataFrame:
        return self.table("station_exports")

    def weather_pages(self) -> DataFrame:
        return self.table("weather_pages")
