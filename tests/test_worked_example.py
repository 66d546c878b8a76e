"""The worked example: one farm on one station, every rule of the status exercised."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import log_row, ts, write_tables
from sprayguard.plans import jobs
from sprayguard.settings import Settings

AS_OF = Settings(as_of=dt.datetime(2025, 5, 20, 12, 0))


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked_example"))
    log = [
        log_row(1, "01/05/2025", "Hofwiese Gala 2015", "Kontakt", "Apfelschorf"),
        log_row(2, "10/05/2025", "Hofwiese Gala 2015", "Kontakt", "Apfelschorf"),
        log_row(3, "10/05/2025", "Hofwiese Gala 2015", "Tandem", "Apfelschorf, Apfelmehltau"),
        log_row(4, "5/5/2025", "Hofwiese Gala 2015", "YaraVita STOPIT", "Blattdüngung"),
        log_row(5, "14/05/2025", "Neuacker Klein Golden Delicious 2009", "Nimrod 250 EW", "Apfelmehltau"),
        log_row(6, "20/05/2025", "Neuacker Golden Delicious 2018", "Zeta", "Apfelschorf"),
        log_row(7, "20/05/2025", "Neuacker Golden Delicious 2018", "Alpha", "Apfelschorf"),
        log_row(8, "12/05/2025", "Hofwiese Gala 2015", "ATS", "Blattdüngung"),
        log_row(9, "15/05/2025", "Junganlage", "Kontakt", "Apfelschorf"),
        log_row(10, "16/05/2025", "Hofwiese Gala 2015", "Kontakt", None),
        log_row(11, "17/05/2025", "Hofwiese Gala 2015", "Falter", "Apfelwickler"),
    ]
    rules = [
        ("Kontakt", "Vorblüte", "min", 5.0, None, 6.0),
        ("Kontakt", "Vorblüte", "max", 7.0, None, 8.0),
        ("Tandem", "Sommer", "min", 8.0, None, 10.0),
        ("Tandem", "Sommer", "max", 12.0, None, 14.0),
        ("Nimrod 250 EW", "Vorblüte", "min", 4.0, None, 5.0),
        ("Nimrod 250 EW", "Vorblüte", "max", 5.0, None, 6.0),
        ("Nimrod 250 EW", "Sommer", "min", 8.0, None, 10.0),
        ("Nimrod 250 EW", "Sommer", "max", 10.0, None, 14.0),
    ]
    readings = [
        ("103", ts("2025-05-04 23:55:00"), 9.0, ts("2025-05-05 00:10:00")),
        ("103", ts("2025-05-05 00:00:00"), 5.0, ts("2025-05-05 00:10:00")),
        ("103", ts("2025-05-10 00:00:00"), 7.0, ts("2025-05-10 00:10:00")),
        ("103", ts("2025-05-12 06:00:00"), None, ts("2025-05-12 06:10:00")),
        ("103", ts("2025-05-14 08:00:00"), 18.2, ts("2025-05-14 08:10:00")),
        ("103", ts("2025-05-20 12:00:00"), 4.0, ts("2025-05-20 12:10:00")),
    ]
    return write_tables(
        spark,
        folder,
        farm_stations=[(1, "Hof", "103", ts("2020-01-01 00:00:00"))],
        export_files=[(1, 1, "landing/farm_id=1/Behandlungen_2025_1.xlsx", 100, ts("2025-05-20 08:00:00"))],
        spray_log=log,
        rainfastness=[("Kontakt", 25.0), ("Tandem", 50.0), ("Nimrod 250 EW", 25.0)],
        variety_classes=[("Gala", "hoch"), ("Golden Delicious", "gering")],
        interval_rules=rules,
        rain_readings=readings,
    )


EXPECTED = {
    ("Hofwiese", "Gala", "Apfelmehltau"): ("Tandem", 10, 8, 12, 83, "orange", "25.2", 37, 50, 50, "none"),
    ("Hofwiese", "Gala", "Apfelschorf"): ("Tandem", 10, 8, 12, 83, "orange", "25.2", 37, 50, 50, "none"),
    ("Hofwiese", "Gala", "Ca-Düngung"): ("YaraVita STOPIT", 15, 10, 14, 107, "red", "30.2", 22, 30, 101, "red"),
    ("Neuacker", "Golden Delicious", "Apfelmehltau"): ("Nimrod 250 EW", 6, 5, 6, 100, "red", "18.2", 18, 25, 73, "orange"),
    ("Neuacker", "Golden Delicious", "Apfelschorf"): ("Alpha", 0, 10, 14, 0, "none", "0.0", 22, 30, 0, "none"),
}


def test_status_and_overview(spark, example_dir):
    status = {(r.field, r.variety, r.reason): r for r in jobs.protection_status(spark, example_dir, AS_OF).collect()}
    cells = {(r.field, r.variety, r.reason, r.metric): r for r in jobs.overview_cells(spark, example_dir, AS_OF).collect()}
    assert set(status) == set(EXPECTED)
    for key, (product, days, dlo, dhi, dpct, dlevel, rain, rlo, rhi, rpct, rlevel) in EXPECTED.items():
        s = status[key]
        assert s.product == product
        assert s.days_since == days
        assert s.rain_since == Decimal(rain)
        d, r = cells[key + ("days",)], cells[key + ("rain",)]
        assert (d.lo, d.hi, d.percent, d.level) == (dlo, dhi, dpct, dlevel)
        assert (r.lo, r.hi, r.percent, r.level) == (rlo, rhi, rpct, rlevel)


def test_labels(spark, example_dir):
    cells = jobs.overview_cells(spark, example_dir, AS_OF)
    first = cells.where((F.col("reason") == "Apfelmehltau") & (F.col("field") == "Hofwiese"))
    labels = {r.metric: r.label for r in first.collect()}
    assert labels == {"days": "10.0/12 (Tandem)", "rain": "25.2/50 (Tandem)"}


def test_missing_catalog_entries(spark, example_dir):
    rain = {r.product for r in jobs.missing_rainfastness(spark, example_dir, AS_OF).collect()}
    days = {r.product for r in jobs.missing_intervals(spark, example_dir, AS_OF).collect()}
    assert rain == days == {"Alpha", "YaraVita STOPIT", "Zeta"}


def test_rain_rewrite_matches_range_join(spark, example_dir):
    rows = {r.treated_on: (r.rain_since, r.n_readings, r.has_data) for r in jobs.rain_since(spark, example_dir, AS_OF).collect()}
    assert rows[dt.date(2025, 5, 5)] == (Decimal("30.200"), 3, True)
    assert rows[dt.date(2025, 5, 10)] == (Decimal("25.200"), 2, True)
    assert rows[dt.date(2025, 5, 20)] == (Decimal("0.000"), 0, True)


def test_report_has_both_sections(spark, example_dir):
    (report,) = jobs.protection_reports(spark, example_dir, AS_OF).collect()
    assert report.metrics == ["Niederschlag", "Tage"]
    assert report.header_time == "2025-05-20 12:00"
    assert report.n_cells == 5
    assert "25.2/50 (Tandem)" in report.html
    assert 'style="background-color: red">15.0/14 (YaraVita STOPIT)' in report.html
