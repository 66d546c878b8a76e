"""Daily rain per station kept current from the reading feed, corrections included.

The stream's state holds the deliveries of each station day, so a reading that arrives late,
however late, or a correction still updates its day. There is no watermark: a day's state is
bounded by its deliveries. All of it is built-in aggregation; no Python runs per row.

Each batch appends the days that it changed to a ``BatchLog``, which counts every batch once;
readers take the latest version of a day. Nothing is rewritten in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.operators.weather import RAIN_DECIMAL, rain_decimal
from sprayguard.sources.io import BatchLog

READINGS_SCHEMA = "station_id string, ts timestamp_ntz, rain_mm double, received_at timestamp_ntz"
# Folders that readers of the days open at most.
OPEN_BATCHES = 20


def reading_stream(spark: SparkSession, readings_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(READINGS_SCHEMA).option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(readings_dir)


def bucket_rain(readings: DataFrame, *bucket: Column) -> DataFrame:
    """Rain per station and bucket: ``rain`` (0 if nothing is known), ``n_values`` and ``n_any``.

    Of a reading's deliveries the latest counts, and of equally late ones the largest value. Works
    on streams, where each batch gives the buckets that it changed.
    """
    deliveries = F.collect_set(F.struct("ts", "received_at", "rain_mm"))
    held = readings.groupBy("station_id", *bucket).agg(F.sort_array(deliveries).alias("held"))
    is_latest = lambda delivery, at: ~delivery["ts"].eqNullSafe(F.get("held", at + 1)["ts"])
    names = [name for name in held.columns if name != "held"]
    latest = held.select(*names, F.filter("held", is_latest).alias("latest"))
    values = latest.select(*names, F.size("latest").cast("long").alias("n_any"), F.filter("latest", lambda d: d["rain_mm"].isNotNull()).alias("values"))
    total = F.aggregate("values", F.lit(0).cast(RAIN_DECIMAL), lambda so_far, d: (so_far + rain_decimal(d["rain_mm"])).cast(RAIN_DECIMAL))
    return values.select(*names, total.alias("rain"), F.size("values").cast("long").alias("n_values"), "n_any")


def newest_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of rows with the same keys, the one of the latest batch (one aggregate, combined map-side)."""
    columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select(*keys, "row.*")


def start_daily_rain(readings: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps per-day totals; each batch appends the days it changed."""
    log, keys = BatchLog(readings.sparkSession, out_path), ["station_id", "day"]

    def append(days: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):  # written before a crash; running it again only brings the state up to date
            days.write.format("noop").mode("overwrite").save()
        log.write(days, batch_id)
        log.compact(lambda rows: newest_versions(rows, keys), after=OPEN_BATCHES)

    daily = bucket_rain(readings, F.to_date("ts").alias("day"))
    writer = daily.writeStream.foreachBatch(append).outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_daily_rain(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest version of every station day written so far; no rows before the first batch."""
    rows = BatchLog(spark, out_path).read()
    if rows is None:
        return spark.createDataFrame([], f"station_id string, day date, rain_mm {RAIN_DECIMAL}, n_readings bigint")
    rain = F.when(F.col("n_values") > 0, F.col("rain")).cast(RAIN_DECIMAL)
    return newest_versions(rows, ["station_id", "day"]).select("station_id", "day", rain.alias("rain_mm"), F.col("n_values").alias("n_readings"))
