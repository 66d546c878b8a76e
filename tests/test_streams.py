"""Streams: each landed file once across restarts; daily rain equal to the batch result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import SCHEMAS, ts
from compare import normalised
from sprayguard.plans import jobs
from sprayguard.operators.weather import daily_rain, weather_series
from sprayguard.sources.exports import current_exports
from sprayguard.streaming.ingest import RAW_COLUMNS, ingest_landed_exports, landed_files
from sprayguard.streaming.rain_daily import current_daily_rain, reading_stream, start_daily_rain


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def test_landed_exports_are_ingested_once(spark, tmp_path):
    landing = str(tmp_path / "listing")
    first = [
        (1, 7, "landing/farm_id=7/Behandlungen_2025_a.xlsx", 10, ts("2025-05-01 08:00:00")),
        (2, 7, "landing/farm_id=7/Behandlungen_2025_b.xlsx", 10, ts("2025-05-02 08:00:00")),
        (3, 7, "landing/farm_id=7/Behandlungen_2025_c.xlsx.part", 10, ts("2025-05-03 08:00:00")),
        (4, 7, "landing/farm_id=7/Behandlungen_2025_b.csv", 10, ts("2025-05-03 09:00:00")),
    ]
    _write(spark, first, SCHEMAS["export_files"], os.path.join(landing, "part1"))
    log = spark.createDataFrame(
        [(f, 7, n, "01/05/2025", "Hof Gala 2015", "Kontakt", "Apfelschorf", "1", "kg", None) for f in (1, 2, 3, 4, 5) for n in (1, 2)],
        SCHEMAS["spray_log"],
    ).drop("farm_id")
    raw, checkpoint = str(tmp_path / "raw"), str(tmp_path / "checkpoint")

    def run():
        ingest_landed_exports(landed_files(spark, landing, "*.parquet"), log, raw, checkpoint).awaitTermination()
        return spark.read.parquet(raw).select(*RAW_COLUMNS)

    assert sorted(r.file_id for r in run().collect()) == [1, 1, 2, 2]
    assert sorted(r.file_id for r in run().collect()) == [1, 1, 2, 2]
    _write(spark, [(5, 7, "landing/farm_id=7/Behandlungen_2025_d.xlsx", 10, ts("2025-05-04 08:00:00"))],
           SCHEMAS["export_files"], os.path.join(landing, "part2"))
    rows = run()
    assert sorted(r.file_id for r in rows.collect()) == [1, 1, 2, 2, 5, 5]
    _write(spark, [first[1], (6, 7, "landing/farm_id=7/Behandlungen_2025_e.xlsx", 10, ts("2025-05-05 08:00:00"))],
           SCHEMAS["export_files"], os.path.join(landing, "relisted"))  # file 2 comes again in a later batch
    assert sorted(r.file_id for r in run().collect()) == [1, 1, 2, 2, 5, 5]
    listing = rows.select("file_id", F.lit(7).cast("bigint").alias("farm_id"), "path", F.lit(10).cast("bigint").alias("size_bytes"), "ctime").distinct()
    newest = current_exports(listing.where(F.col("file_id") != 5)).first()
    assert newest.file_id == 2


def test_daily_rain_stream_matches_batch_after_restart(spark, tmp_path):
    feed = str(tmp_path / "feed")
    schema = SCHEMAS["rain_readings"]
    day1 = [("101", ts(f"2025-05-01 {h:02d}:00:00"), 0.1 * h, ts(f"2025-05-01 {h:02d}:10:00")) for h in range(24)]
    corrections = [
        ("101", ts("2025-05-01 03:00:00"), 9.9, ts("2025-05-02 10:00:00")),
        ("101", ts("2025-05-01 04:00:00"), None, ts("2025-05-02 10:00:00")),
        ("101", ts("2025-05-01 05:00:00"), 2.0, ts("2025-05-01 05:10:00")),
        ("202", ts("2025-05-02 00:00:00"), None, ts("2025-05-02 00:10:00")),
    ]
    late = [
        ("101", ts("2025-04-30 23:00:00"), 1.25, ts("2025-05-20 00:00:00")),
        ("202", ts("2025-05-02 01:00:00"), 0.3, ts("2025-05-02 01:10:00")),
        ("202", ts("2025-05-02 01:00:00"), 0.2, ts("2025-05-02 01:10:00")),
    ]
    out, checkpoint = str(tmp_path / "daily"), str(tmp_path / "checkpoint")
    _write(spark, day1, schema, os.path.join(feed, "a"))
    _write(spark, corrections, schema, os.path.join(feed, "b"))
    start_daily_rain(reading_stream(spark, feed, "*.parquet", 1), out, checkpoint).awaitTermination()
    _write(spark, late, schema, os.path.join(feed, "c"))
    start_daily_rain(reading_stream(spark, feed, "*.parquet", 1), out, checkpoint).awaitTermination()
    streamed = current_daily_rain(spark, out)
    all_rows = spark.createDataFrame(day1 + corrections + late, schema)
    batch = daily_rain(weather_series(all_rows)).select("station_id", "day", "rain_mm", "n_readings")
    cols = ["station_id", "day", "rain_mm", "n_readings"]
    assert normalised(cols, [tuple(r) for r in streamed.collect()], cols) == normalised(
        cols, [tuple(r) for r in batch.collect()], cols
    )
    by_day = {(r.station_id, r.day): r for r in streamed.collect()}
    assert by_day[("202", dt.date(2025, 5, 2))].n_readings == 1


def test_stream_jobs_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name.split(".")[0] in SCHEMAS:
            spark.read.parquet(os.path.join(small_dir, name)).write.parquet(str(tmp_path / name))
    for job in (jobs.landed_export_ingest, jobs.rain_stream_daily, jobs.status_incremental_refresh):
        file, folder = job(spark, small_dir), job(spark, str(tmp_path))
        assert file.count() == folder.count() > 0
        assert file.exceptAll(folder).isEmpty()
