"""Per-farm HTML reports and the wide overview matrix.

A report is built from the long-form overview cells with grouped aggregates: cells to
table rows, rows to one table per metric, tables to one page per farm. Only one farm's
cells meet in one task, never the whole data set, and nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprayguard.functions import html_escape, wall_clock_text
from sprayguard.operators.overview import METRICS, available_metrics, metric_title, overview_cells

# Row header captions of the report tables: field and variety.
ROW_HEADERS = ("Wiese", "Sorte")


def _td(label: Column, level: Column) -> Column:
    style = F.when(level.isin("red", "orange"), F.concat(F.lit(' style="background-color: '), level, F.lit('"')))
    return F.concat(F.lit("<td"), F.coalesce(style, F.lit("")), F.lit(">"), html_escape(label), F.lit("</td>"))


def render_reports(status: DataFrame, as_of: dt.datetime, subject: str, metrics=METRICS) -> DataFrame:
    """One row per farm with status rows: subject, header time, metrics shown, cell count, HTML.

    Sections are the metrics with at least one value, in name order; rows are fields and
    varieties; columns are the farm's reasons in name order. Absent cells are blank, text
    is escaped, and a cell's colour is its traffic-light level.
    """
    cells = overview_cells(status, metrics=metrics)
    present = available_metrics(status, metrics).where("present").select("farm_id", "metric")
    shown = cells.join(present, ["farm_id", "metric"], "left_semi").withColumn(
        "title", metric_title(F.col("metric"), metrics)
    )
    farm_facts = status.groupBy("farm_id").agg(
        F.array_sort(F.collect_set("reason")).alias("reasons"), F.count(F.lit(1)).alias("n_cells")
    )
    rows = (
        shown.groupBy("farm_id", "title", "field", "variety")
        .agg(F.map_from_entries(F.collect_list(F.struct("reason", _td(F.col("label"), F.col("level"))))).alias("cells"))
        .join(farm_facts.select("farm_id", "reasons"), "farm_id")
    )
    filled = F.transform(F.col("reasons"), lambda r: F.coalesce(F.try_element_at(F.col("cells"), r), F.lit("<td></td>")))
    row_html = F.concat(
        F.lit("<tr><th>"), html_escape(F.col("field")), F.lit("</th><th>"), html_escape(F.col("variety")),
        F.lit("</th>"), F.array_join(filled, ""), F.lit("</tr>"),
    )
    header = F.concat(
        F.lit("<tr>"),
        *[F.lit(f"<th>{h}</th>") for h in ROW_HEADERS],
        F.array_join(F.transform(F.col("reasons"), lambda r: F.concat(F.lit("<th>"), html_escape(r), F.lit("</th>"))), ""),
        F.lit("</tr>"),
    )
    tables = (
        rows.select("farm_id", "title", "reasons", "field", "variety", row_html.alias("row_html"))
        .groupBy("farm_id", "title")
        .agg(
            F.first("reasons").alias("reasons"),
            F.array_sort(F.collect_list(F.struct("field", "variety", "row_html"))).alias("rows"),
        )
        .select(
            "farm_id",
            "title",
            F.concat(
                F.lit("<h2>"), F.col("title"), F.lit('</h2>\n<table class="tb" style="border-collapse: collapse">'),
                F.lit("<thead>"), header, F.lit("</thead><tbody>"),
                F.array_join(F.transform(F.col("rows"), lambda r: r["row_html"]), ""),
                F.lit("</tbody></table>"),
            ).alias("table_html"),
        )
    )
    header_time = wall_clock_text(as_of)
    pages = tables.groupBy("farm_id").agg(F.array_sort(F.collect_list(F.struct("title", "table_html"))).alias("sections"))
    html = F.concat(
        F.lit('<!DOCTYPE html>\n<html lang="de">\n<head><meta charset="utf-8"><title>'),
        F.lit(_escape_text(subject)),
        F.lit("</title></head>\n<body>\n<h1>"),
        F.lit(_escape_text(subject)),
        F.lit(f"</h1>\n<p>Datum: {header_time}</p>\n<hr>\n"),
        F.array_join(F.transform(F.col("sections"), lambda s: s["table_html"]), "\n<hr>\n"),
        F.lit("\n</body>\n</html>\n"),
    )
    return pages.join(farm_facts.select("farm_id", "n_cells"), "farm_id").select(
        "farm_id",
        F.lit(subject).alias("subject"),
        F.lit(header_time).alias("header_time"),
        F.transform(F.col("sections"), lambda s: s["title"]).alias("metrics"),
        "n_cells",
        html.alias("html"),
    )


def _escape_text(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def overview_matrix(cells: DataFrame, reasons: list[str]) -> DataFrame:
    """The label matrix in wide form: one row per farm, metric, field and variety,
    one column per reason (the given, bounded list), as sent to a spreadsheet."""
    return (
        cells.groupBy("farm_id", "metric", "field", "variety")
        .pivot("reason", reasons)
        .agg(F.first("label"))
    )


def export_overview(cells: DataFrame, path: str, reasons: list[str]) -> None:
    """Write the label matrix to the new folder ``path`` as CSV files with a header, sorted by farm.

    A farm's rows lie together in one file, which holds many farms. An existing ``path`` is an
    error, so an earlier export is never replaced or removed.
    """
    matrix = overview_matrix(cells, reasons).repartitionByRange("farm_id")
    ordered = matrix.sortWithinPartitions("farm_id", "metric", "field", "variety")
    ordered.write.mode("errorifexists").option("header", True).csv(path)
