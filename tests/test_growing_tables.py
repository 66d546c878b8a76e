"""Jobs whose memory and disk must not grow faster than their tables."""

import datetime as dt
import re

from builders import log_row, ts, write_tables
from pyspark.sql import DataFrameWriter
from sprayguard.operators.treatments import export_quality_summary, export_snapshot_diff
from sprayguard.plans import jobs
from sprayguard.settings import Settings
from sprayguard.sources.io import write_table
from sprayguard.sources.tables import OrchardTables
from sprayguard.streaming.ingest import ingest_landed_exports, landed_files

EXPORTS = [(n, 1, f"/land/1/{n}/Behandlungen_2025.xlsx", 10, ts(f"2025-05-0{n} 08:00")) for n in (1, 2)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _log(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, farm_id bigint, row_no int, datum string, anlage string, mittel string, grund string, menge string, einheit string, bemerkung string")


def _files(spark, rows=EXPORTS):
    return spark.createDataFrame(rows, "file_id bigint, farm_id bigint, path string, size_bytes bigint, ctime timestamp_ntz")


def test_compressed_tables_are_not_broadcast_by_file_size(spark, tmp_path):
    path = str(tmp_path / "repetitive")
    spark.range(3_000_000).selectExpr("id DIV 1000 AS k", "'the same text in every row' AS text").coalesce(1).write.parquet(path)
    OrchardTables(spark, str(tmp_path))
    table = spark.read.parquet(path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        assert "BroadcastHashJoin" not in _plan(table.join(table.withColumnRenamed("text", "other"), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_timeline_moves_ranges_and_adds_days_last(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path), export_files=EXPORTS[:1], farm_stations=[(1, "Hof", "s1", ts("2024-01-01"))],
        spray_log=[log_row(1, "02/05/2025", "Feld Gala 2010", "Delan", "Apfelschorf"), log_row(2, "05/05/2025", "Hang Gala 2010", "Delan", "Apfelschorf")],
        rain_readings=[("s1", ts("2025-05-03 10:00"), 2.0, ts("2025-05-03 11:00"))],
    )
    days = Settings(timeline_first_day=dt.date(2025, 5, 2), timeline_last_day=dt.date(2025, 5, 6))
    found = jobs.status_timeline(spark, folder, days)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.find("Generate explode(sequence") < plan.find("Join ")
    levels = {(r.day.day, r.field): r.rain_level for r in found.collect()}
    # No reading since the second field's treatment, but some since the first one's.
    assert sorted(levels) == [(2, "Feld"), (3, "Feld"), (4, "Feld"), (5, "Feld"), (5, "Hang"), (6, "Feld"), (6, "Hang")]
    assert levels[5, "Hang"] is not None and levels[5, "Hang"] == levels[5, "Feld"]


def test_hindsight_moves_ranges_and_compares_days_last(spark, tmp_path):
    feld, hang = ("01/05/2025", "Feld Gala 2010", "Delan", "Apfelschorf"), ("01/05/2025", "Hang Gala 2010", "Delan", "Apfelschorf")
    folder = write_tables(
        spark, str(tmp_path), export_files=EXPORTS, farm_stations=[(1, "Hof", "s1", ts("2024-01-01"))],
        spray_log=[log_row(1, *feld), log_row(1, *feld, file_id=2), log_row(2, *hang, file_id=2)],
        rain_readings=[("s1", ts("2025-05-01 10:00"), 40.0, ts("2025-05-03 09:00"))],
    )
    days = Settings(timeline_first_day=dt.date(2025, 4, 30), timeline_last_day=dt.date(2025, 5, 4))
    found = jobs.report_hindsight(spark, folder, days)
    moved = [line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any(re.search(r"\bday#", line) for line in moved)
    # The second field was entered a day late, and the rain came in for the third day's report.
    assert {(r.day.day, r.field, r.metric, r.level_then, r.level_now) for r in found.collect()} == {
        (1, "Feld", "rain", "none", "red"), (1, "Hang", "days", None, "none"), (1, "Hang", "rain", None, "red"),
        (2, "Feld", "rain", "none", "red"), (2, "Hang", "rain", "none", "red"),
    }


def test_snapshot_diff_moves_lines_once(spark):
    rows = [log_row(1, "02/05/2025", "Feld Gala 2010", "Delan", "Apfelschorf", file_id=1), log_row(1, "02/05/2025", "Feld Gala 2010", "Delan", "Apfelschorf", file_id=2)]
    found = export_snapshot_diff(_log(spark, [*rows, log_row(2, "03/05/2025", None, "Delan", None, file_id=2)]), _files(spark))
    moved = [line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line and "mittel" in line]
    assert len(moved) == 1
    assert [(r.file_id, r.prev_file_id, r.change, r.datum, r.n) for r in found.collect()] == [(2, 1, "added", "03/05/2025", 1)]


def test_ingest_does_not_sort_the_log(spark, tmp_path):
    _files(spark).write.parquet(str(tmp_path / "listing"))
    log = _log(spark, [log_row(1, "02/05/2025", "Feld Gala 2010", "Delan", "Apfelschorf")]).drop("farm_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = ingest_landed_exports(landed_files(spark, str(tmp_path / "listing")), log, str(tmp_path / "raw"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in query._jsq.explainInternal(False) and spark.read.parquet(str(tmp_path / "raw")).count() == 1


def test_quality_summary_groups_many_lines_together(spark):
    rows = [log_row(n, "02/05/2025", "Feld Gala 2010", "Delan", None if n == 1 else "Apfelschorf") for n in (1, 1, 2, 64, 200)]
    found = export_quality_summary(_log(spark, rows), _files(spark))
    assert "row_no#" not in "".join(line for line in _plan(found).splitlines() if "Exchange" in line)
    assert {r.file_id: (r.n_rows, r.null_reason, r.exact_repeats, r.years) for r in found.collect()} == {1: (5, 2, 1, [2025]), 2: (0, 0, 0, [])}


def test_history_joins_a_log_without_sorting_it(spark, monkeypatch):
    from sprayguard.operators import catalogs
    from sprayguard.operators.treatments import current_log_rows

    monkeypatch.setattr(catalogs.bounded_broadcast, "__defaults__", (0,))
    found = current_log_rows(_log(spark, [log_row(1, "02/05/2025", "Feld Gala 2010", "Delan", "Apfelschorf", file_id=2)]), _files(spark), 2025)
    assert "ShuffledHashJoin" in _plan(found) and found.count() == 1


def test_partitioned_tables_are_written_without_sorting(spark, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(int(spark.conf.get(name))), write(self, *a, **k)))
    found = write_table(spark.range(10).selectExpr("id", "id % 2 AS part"), "parts", partition_by=["part"])
    assert seen[0] >= 2 and spark.conf.get(name) == before
    assert found.where("part = 1").count() == 5
