"""Overview cells: the status in long form, one row per cell and metric.

Each metric has a value and two thresholds. The amount is the value rounded half to
even to one decimal; thresholds are truncated to whole numbers and the traffic light
compares the two (so 18.2 mm against 18.75 is already orange). Everything is computed
per row in long form and pivoted, if at all, only when a report is rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.operators.status import CELL


@dataclass(frozen=True)
class Metric:
    name: str
    title: str
    value: str
    low: str
    high: str


# Reported metrics: name, section title, value column and threshold columns.
METRICS = (
    Metric("days", "Tage", "days_since", "days_min", "days_max"),
    Metric("rain", "Niederschlag", "rain_since", "rain_min", "rain_max"),
)


def amount(value: Column) -> Column:
    return F.bround(value, 1).cast("double")


def threshold(metric: Metric, kind: str) -> Column:
    """A metric's 'min' or 'max' threshold, truncated toward zero to a whole number."""
    if kind == "min":
        col = metric.low
    elif kind == "max":
        col = metric.high
    else:
        raise ValueError(f"threshold type {kind!r} not supported; use 'min' or 'max'")
    return F.col(col).cast("bigint")


def level(amount_col: Column, lo: Column, hi: Column) -> Column:
    """'red' from the maximum on, 'orange' from the minimum on, else 'none' (also for NULL)."""
    return F.when(amount_col >= hi, F.lit("red")).when(amount_col >= lo, F.lit("orange")).otherwise(F.lit("none"))


def percent(amount_col: Column, hi: Column) -> Column:
    """Share of the maximum used, in percent, rounded half to even; NULL for a zero maximum."""
    return F.bround(F.try_divide(amount_col, hi) * F.lit(100.0), 0)


def label(amount_col: Column, hi: Column, product: Column) -> Column:
    """Cell text 'amount/max (product)', e.g. '10.0/12 (Tandem)'; a missing amount is blank."""
    shown = F.coalesce(amount_col.cast("decimal(18,1)").cast("string"), F.lit(""))
    return F.concat(shown, F.lit("/"), hi.cast("string"), F.lit(" ("), product, F.lit(")"))


def metric_level(metric: Metric) -> Column:
    return level(amount(F.col(metric.value)), threshold(metric, "min"), threshold(metric, "max"))


def overview_cells(status: DataFrame, index=CELL, metrics=METRICS) -> DataFrame:
    """Two rows per status row (one per metric) with amount, thresholds, percent, label, level."""
    per_metric = []
    for m in metrics:
        a = amount(F.col(m.value))
        lo = threshold(m, "min")
        hi = threshold(m, "max")
        per_metric.append(
            F.struct(
                F.lit(m.name).alias("metric"),
                a.alias("amount"),
                lo.alias("lo"),
                hi.alias("hi"),
                percent(a, hi).alias("percent"),
                label(a, hi, F.col("product")).alias("label"),
                level(a, lo, hi).alias("level"),
            )
        )
    return status.select(*index, "product", F.inline(F.array(*per_metric))).select(
        *index, "metric", "product", "amount", "lo", "hi", "percent", "label", "level"
    )


def available_metrics(status: DataFrame, metrics=METRICS) -> DataFrame:
    """Per farm and metric: whether any status row has a value, and how many do."""
    counts = status.groupBy("farm_id").agg(*[F.count(m.value).alias(m.name) for m in metrics])
    pairs = F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.name).alias("n_values")) for m in metrics])
    return counts.select("farm_id", F.inline(pairs)).select(
        "farm_id", "metric", (F.col("n_values") > 0).alias("present"), "n_values"
    )


def metric_title(metric_col: Column, metrics=METRICS) -> Column:
    out = F.lit(None).cast("string")
    for m in metrics:
        out = F.when(metric_col == m.name, F.lit(m.title)).otherwise(out)
    return out


def report_order(cells: DataFrame, available: DataFrame, metrics=METRICS) -> DataFrame:
    """Positions of sections, rows and columns in each farm's report.

    Ranks are taken over the distinct sections, plots and reasons of a farm, which are
    far fewer than its cells, and joined back.
    """
    present = available.where("present").select("farm_id", "metric")
    sections = present.select(
        "farm_id",
        "metric",
        F.dense_rank().over(Window.partitionBy("farm_id").orderBy(metric_title(F.col("metric"), metrics))).alias("section_pos"),
    )
    shown = cells.join(present, ["farm_id", "metric"], "left_semi")
    rows = shown.select("farm_id", "field", "variety").distinct().select(
        "farm_id", "field", "variety",
        F.dense_rank().over(Window.partitionBy("farm_id").orderBy("field", "variety")).alias("row_pos"),
    )
    cols = shown.select("farm_id", "reason").distinct().select(
        "farm_id", "reason",
        F.dense_rank().over(Window.partitionBy("farm_id").orderBy("reason")).alias("col_pos"),
    )
    return (
        shown.join(sections, ["farm_id", "metric"])
        .join(rows, ["farm_id", "field", "variety"])
        .join(cols, ["farm_id", "reason"])
        .select(
            "farm_id", "metric", "field", "variety", "reason",
            F.col("section_pos").cast("int"), F.col("row_pos").cast("int"), F.col("col_pos").cast("int"),
        )
    )


def level_summary(cells: DataFrame) -> DataFrame:
    """Per farm and metric: cells by traffic-light level, and cells without an amount."""
    return cells.groupBy("farm_id", "metric").agg(
        F.count_if(F.col("level") == "red").alias("n_red"),
        F.count_if(F.col("level") == "orange").alias("n_orange"),
        F.count_if(F.col("level") == "none").alias("n_none"),
        F.count_if(F.col("amount").isNull()).alias("n_null"),
    )


def overdue_fields(status: DataFrame, metrics=METRICS) -> DataFrame:
    """Cells whose days or rain reached a threshold, with the more urgent level."""
    days, rain = metrics
    flagged = status.select(
        *CELL,
        "product",
        "days_since",
        "rain_since",
        metric_level(days).alias("days_level"),
        metric_level(rain).alias("rain_level"),
    ).where(F.col("days_level").isin("red", "orange") | F.col("rain_level").isin("red", "orange"))
    urgency = F.when((F.col("days_level") == "red") | (F.col("rain_level") == "red"), F.lit("red")).otherwise(F.lit("orange"))
    return flagged.select(
        *CELL, "product", "days_since", "rain_since", "days_level", "rain_level", urgency.alias("urgency")
    )
