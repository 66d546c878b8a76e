"""Incremental status refresh over two rounds of landed data equals the status at once."""

import datetime as dt
import os

from builders import SCHEMAS, log_row, ts, write_tables
from compare import normalised
from sprayguard.plans import jobs
from sprayguard.settings import Settings
from sprayguard.streaming import refresh
from sprayguard.streaming.refresh import StatusRefresh
from sprayguard.streaming.ingest import landed_files
from sprayguard.streaming.rain_daily import reading_stream

AS_OF = Settings(as_of=dt.datetime(2025, 5, 20, 12, 0))
FARMS = [(1, "Hof", "103", ts("2020-01-01 00:00:00")), (2, "Berg", "103", ts("2020-01-01 00:00:00")),
         (3, "Tal", None, ts("2020-01-01 00:00:00"))]
CATALOGS = dict(
    rainfastness=[("Kontakt", 25.0), ("Tandem", 50.0)],
    variety_classes=[("Gala", "hoch"), ("Fuji", "normal")],
    interval_rules=[("Kontakt", "Vorblüte", "min", 5.0, 6.0, 7.0), ("Kontakt", "Vorblüte", "max", 7.0, 8.0, 9.0)],
)
FILES_1 = [
    (1, 1, "landing/farm_id=1/Behandlungen_2025_1.xlsx", 10, ts("2025-05-10 08:00:00")),
    (3, 2, "landing/farm_id=2/Behandlungen_2025_3.xlsx", 10, ts("2025-05-10 08:00:00")),
    (5, 3, "landing/farm_id=3/Behandlungen_2025_5.xlsx", 10, ts("2025-05-10 08:00:00")),
]
FILES_2 = [
    (2, 1, "landing/farm_id=1/Behandlungen_2025_2.xlsx", 10, ts("2025-05-18 08:00:00")),
    (4, 2, "landing/farm_id=2/Behandlungen_2025_4.xlsx.part", 10, ts("2025-05-19 08:00:00")),
]
LOG = [
    log_row(1, "01/05/2025", "Hofwiese Gala 2015", "Kontakt", "Apfelschorf", 1, 1),
    log_row(1, "01/05/2025", "Hofwiese Gala 2015", "Kontakt", "Apfelschorf", 2, 1),
    log_row(2, "15/05/2025", "Hofwiese Gala 2015", "Tandem", "Apfelschorf, Apfelmehltau", 2, 1),
    log_row(1, "03/05/2025", "Berg Fuji 2010", "Kontakt", "Apfelschorf", 3, 2),
    log_row(1, "09/05/2025", "Berg Fuji 2010", "Tandem", "Apfelschorf", 4, 2),
    log_row(1, "04/05/2025", "Tal Gala 2011", "Kontakt", "Apfelmehltau", 5, 3),
]
READINGS_1 = [("103", ts(f"2025-05-{d:02d} 06:00:00"), 1.5, ts(f"2025-05-{d:02d} 06:10:00")) for d in range(1, 12)]
READINGS_2 = [
    ("103", ts("2025-05-03 06:00:00"), 4.0, ts("2025-05-19 09:00:00")),
    ("103", ts("2025-05-16 06:00:00"), 2.5, ts("2025-05-16 06:10:00")),
]


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def test_two_rounds_equal_status_at_once(spark, tmp_path, monkeypatch):
    landing, feed = str(tmp_path / "landing"), str(tmp_path / "feed")
    _write(spark, FILES_1, SCHEMAS["export_files"], os.path.join(landing, "round1"))
    _write(spark, READINGS_1, SCHEMAS["rain_readings"], os.path.join(feed, "round1"))
    static = write_tables(spark, str(tmp_path / "static"), farm_stations=FARMS, spray_log=LOG, **CATALOGS)
    read = lambda name: spark.read.parquet(os.path.join(static, f"{name}.parquet"))

    audit = []

    def run():
        job = StatusRefresh(
            spark, str(tmp_path / "work"), read("spray_log").drop("farm_id"), read("farm_stations"),
            read("rainfastness"), read("variety_classes"), read("interval_rules"), AS_OF,
        )
        job.start(landed_files(spark, landing, "*.parquet"), reading_stream(spark, feed, "*.parquet")).awaitTermination()
        audit.append({(r.batch_id, r.farm_id): tuple(r)[2:] for r in job.changes().collect()})
        return job.status_table()

    first = {(r.farm_id, r.reason): r.product for r in run().collect()}
    assert first[(1, "Apfelschorf")] == "Kontakt"
    _write(spark, FILES_2, SCHEMAS["export_files"], os.path.join(landing, "round2"))
    _write(spark, READINGS_2, SCHEMAS["rain_readings"], os.path.join(feed, "round2"))
    refreshed = run()
    once = write_tables(
        spark, str(tmp_path / "once"), farm_stations=FARMS, spray_log=LOG,
        export_files=FILES_1 + FILES_2, rain_readings=READINGS_1 + READINGS_2, **CATALOGS,
    )
    expected = jobs.protection_status(spark, once, AS_OF)
    cols = expected.columns
    assert normalised(cols, [tuple(r) for r in refreshed.select(*cols).collect()], cols) == normalised(
        cols, [tuple(r) for r in expected.collect()], cols
    )
    assert run().count() == expected.count()
    # The first farm got an export and rain, the second rain only; the third has no station.
    assert audit[0] == {(0, 1): (True, True, 1), (0, 2): (True, True, 1), (0, 3): (True, False, 1)}
    assert audit[1] == audit[0] | {(1, 1): (True, True, 2), (1, 2): (False, True, 1)}
    # Later readings that change nothing leave every farm's rows as they are.
    _write(spark, [READINGS_2[0]], SCHEMAS["rain_readings"], os.path.join(feed, "round3"))
    monkeypatch.setattr(refresh, "OPEN_BATCHES", 1)
    assert run().count() == expected.count() and audit[-1] == audit[1]
    assert run().exceptAll(expected).isEmpty()
