"""Report content: blank absent cells, escaped text, colours, sections."""

import datetime as dt
import html

import pytest
from builders import log_row, ts, write_tables
from pyspark.errors import AnalysisException
from sprayguard.operators.reports import export_overview, overview_matrix
from sprayguard.plans import jobs
from sprayguard.settings import Settings


def test_sparse_grid_escaping_and_days_only(spark, tmp_path):
    # Product names with markup characters are made up for the test.
    folder = write_tables(
        spark,
        str(tmp_path),
        farm_stations=[(1, "Hof", None, ts("2020-01-01 00:00:00"))],
        export_files=[(1, 1, "landing/farm_id=1/Behandlungen_2025_1.xlsx", 100, ts("2025-05-20 08:00:00"))],
        spray_log=[
            log_row(1, "10/05/2025", "Hofwiese Gala 2015", "A<B", "Apfelschorf"),
            log_row(2, "12/05/2025", "Berg Fuji 2010", "Kontakt", "Apfelmehltau"),
        ],
        variety_classes=[("Gala", "hoch")],
    )
    (report,) = jobs.protection_reports(spark, folder, Settings(as_of=dt.datetime(2025, 5, 20, 12))).collect()
    assert report.metrics == ["Tage"]
    assert report.n_cells == 2
    assert "A&lt;B" in report.html and "A<B" not in report.html
    assert "<td></td>" in report.html
    assert "Niederschlag" not in html.unescape(report.html).split("<h1>")[1]


def test_overview_matrix_and_its_export(spark, tmp_path):
    cells = spark.createDataFrame(
        [
            (2, "days", "Berg", "Fuji", "Apfelschorf", "3 (Öl)"),
            (1, "days", "Hof", "Gala", "Apfelschorf", "5, neu"),
            (1, "days", "Hof", "Gala", "Bittersalz", "7"),
            (1, "rain", "Hof", "Gala", "Other", "9"),
        ],
        "farm_id long, metric string, field string, variety string, reason string, label string",
    )
    reasons = ["Bittersalz", "Apfelschorf", "Apfelmehltau"]
    matrix = overview_matrix(cells, reasons)
    assert matrix.columns == ["farm_id", "metric", "field", "variety", *reasons]
    rows = {tuple(r) for r in matrix.collect()}
    assert rows == {
        (1, "days", "Hof", "Gala", "7", "5, neu", None),
        (2, "days", "Berg", "Fuji", None, "3 (Öl)", None),
        (1, "rain", "Hof", "Gala", None, None, None),
    }
    path = str(tmp_path / "overview")
    export_overview(cells, path, reasons)
    written = spark.read.option("header", True).csv(path)
    assert written.columns == matrix.columns
    assert {(int(r[0]), *r[1:]) for r in written.collect()} == rows
    with pytest.raises(AnalysisException):
        export_overview(cells, path, reasons)
