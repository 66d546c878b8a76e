"""Readings that were delivered more than once, and treatment rows kept apart from unusable ones."""

from builders import log_row, ts, write_tables

from sprayguard.operators.weather import reading_corrections
from sprayguard.plans.protection import ProtectionPlan


def test_larger_value_counts_among_deliveries_at_one_time(spark):
    at, early, late = ts("2025-05-01 10:00"), ts("2025-05-01 11:00"), ts("2025-05-01 12:00")
    rows = [("a", at, v, early) for v in (None, 0.2, 0.5)] + [("a", at, v, late) for v in (0.1, None)]
    rows += [("b", at, None, early), ("b", at, 0.3, late), ("c", at, 0.3, early), ("c", at, 0.3, late)]
    readings = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, rain_mm double, received_at timestamp_ntz")
    found = {r.station_id: (r.first_value, r.final_value, r.n_deliveries) for r in reading_corrections(readings).collect()}
    assert found == {"a": (0.5, 0.1, 5), "b": (None, 0.3, 2)}


def test_written_log_gives_the_same_rows_and_rejects(spark, tmp_path):
    log = [
        log_row(1, "1/5/2025", "Field Gala 2010", "Delan", "Schorf, Mehltau"),
        log_row(2, "31/2/2025", "Field Gala 2010", "Delan", "Schorf"),
        log_row(3, "2/5/2025", "Field Gala 2010", "Delan", None),
        log_row(4, "2/5/2024", "Field Gala 2010", None, "Schorf"),
    ]
    folder = write_tables(spark, str(tmp_path), export_files=[(1, 1, "/in/Behandlungen_2025.xlsx", 9, ts("2025-06-01 08:00"))], spray_log=log)
    parsed, written = ProtectionPlan(spark, folder), ProtectionPlan(spark, folder)
    written.log = parsed.log.limit(0)
    written.write_log()
    assert written.treatments.count() == written.rejects.count() == 0
    written = ProtectionPlan(spark, folder)
    written.write_log()
    for name in ("treatments", "rejects"):
        expected, found = (getattr(plan, name) for plan in (parsed, written))
        assert found.schema == expected.schema
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert {(r.row_no, r.reject_reason) for r in written.rejects.collect()} == {(2, "bad_date"), (3, "missing_key")}
    assert sorted(r.row_no for r in written.treatments.collect()) == [1, 1, 3]
