"""Hourly rain feed of the weather service: cleaning and station-level summaries.

A station's series has at most one row per reading time after cleaning, so per-station
windows hold a bounded number of rows (one per hour or per day of the covered span),
however many deliveries or farms a station has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.functions import naive_timestamp

RAIN_DECIMAL = "decimal(18,3)"


def rain_decimal(value):
    """Rain as an exact decimal, so sums do not depend on partitioning."""
    return value.cast(RAIN_DECIMAL)


def seconds_between(start, end):
    """Seconds from ``start`` to ``end`` on local wall-clock timestamps, free of time zones."""
    return F.timestamp_diff("SECOND", start, end)


def weather_series(rain_readings: DataFrame) -> DataFrame:
    """One value per station and reading time: the latest delivery wins.

    On equal delivery time the larger value wins and NULL is lowest, which is exactly the
    ordering of ``max`` over the struct (received_at, rain_mm).
    """
    latest = F.max(F.struct("received_at", "rain_mm"))
    return (
        rain_readings.groupBy("station_id", "ts")
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("n_deliveries"))
        .select(
            "station_id",
            "ts",
            F.col("latest.rain_mm").alias("rain_mm"),
            F.col("latest.received_at").alias("received_at"),
            "n_deliveries",
        )
    )


def delivery_changes(rain_readings: DataFrame) -> DataFrame:
    """What each delivery changed in the cleaned series: ``rain`` to add, and 1 in ``n_any`` for a new reading.

    Summed over the deliveries up to any time, these give the series as it was known then.
    """
    in_turn = Window.partitionBy("station_id", "ts").orderBy("received_at")
    value = F.coalesce(rain_decimal(F.col("rain_mm")), F.lit(0).cast(RAIN_DECIMAL))
    deliveries = rain_readings.groupBy("station_id", "ts", "received_at").agg(F.max("rain_mm").alias("rain_mm"))
    return deliveries.select(
        "station_id",
        "ts",
        "received_at",
        (value - F.coalesce(F.lag(value).over(in_turn), F.lit(0))).cast(RAIN_DECIMAL).alias("rain"),
        F.lag("ts").over(in_turn).isNull().cast("long").alias("n_any"),
    )


def daily_rain(series: DataFrame) -> DataFrame:
    """Daily rain per station: decimal sum of the values, NULL if every value is missing."""
    return series.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.sum(rain_decimal(F.col("rain_mm"))).cast(RAIN_DECIMAL).alias("rain_mm"),
        F.count("rain_mm").alias("n_readings"),
        F.count_if(F.col("rain_mm").isNull()).alias("n_missing"),
    )


def late_readings(rain_readings: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per station and month of reading time: rows, late rows and the largest delay in hours."""
    delay = seconds_between(F.col("ts"), F.col("received_at"))
    return rain_readings.groupBy("station_id", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(late_hours * 3600)).alias("n_late"),
        (F.max(delay) / F.lit(3600.0)).alias("max_delay_hours"),
    )


def reading_corrections(rain_readings: DataFrame) -> DataFrame:
    """Readings delivered more than once whose value changed between deliveries.

    Of deliveries at the same time, the larger value counts, and any value before none.
    """
    larger_first = F.struct("received_at", F.col("rain_mm").isNull().alias("none"), (-F.col("rain_mm")).alias("order"), "rain_mm")
    grouped = rain_readings.groupBy("station_id", "ts").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.countDistinct("rain_mm").alias("n_values"),
        F.max(F.col("rain_mm").isNull().cast("int")).alias("has_null"),
        F.min(larger_first).alias("first"),
        F.max(F.struct("received_at", "rain_mm")).alias("final"),
    )
    return grouped.where((F.col("n_deliveries") > 1) & (F.col("n_values") + F.col("has_null") > 1)).select(
        "station_id",
        "ts",
        F.col("first.rain_mm").alias("first_value"),
        F.col("final.rain_mm").alias("final_value"),
        "n_deliveries",
    )


def reading_gaps(series: DataFrame, min_hours: int = 6) -> DataFrame:
    """Outages: consecutive reading times of a station further apart than ``min_hours``."""
    order = Window.partitionBy("station_id").orderBy("ts")
    seconds = seconds_between(F.col("gap_start"), F.col("gap_end"))
    return (
        series.select("station_id", F.col("ts").alias("gap_start"), F.lead("ts").over(order).alias("gap_end"))
        .where(F.col("gap_end").isNotNull())
        .where(seconds > F.lit(min_hours * 3600))
        .select("station_id", "gap_start", "gap_end", (F.floor(seconds / 3600) - 1).cast("bigint").alias("missing_hours"))
    )


def farm_monthly_rain(farms: DataFrame, daily: DataFrame) -> DataFrame:
    """Monthly rain at each farm through its station.

    Days are rolled up to station months before the farm join, so a station shared by
    many farms multiplies months, not days.
    """
    monthly = daily.groupBy("station_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("rain_mm").cast(RAIN_DECIMAL).alias("rain_mm"),
        F.count_if(F.col("rain_mm") > 0).alias("wet_days"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return farms.where(F.col("station_id").isNotNull()).select("farm_id", "station_id").join(
        monthly, "station_id"
    ).select("farm_id", "station_id", "month", "rain_mm", "wet_days", "n_days")


def rain_intensity_quantiles(series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of wet-hour rain per station and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is combined on
    the map side; with the default accuracy the rank error is at most 1/accuracy of n.
    """
    wet = series.where(F.col("rain_mm") > 0)
    q = F.percentile_approx("rain_mm", [0.5, 0.9, 0.99], accuracy)
    return (
        wet.groupBy("station_id", F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_wet"), q.alias("q"))
        .select(
            "station_id",
            "month",
            "n_wet",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def month_hours(year: int, as_of: dt.datetime) -> dict[str, int]:
    """Clock hours of each month of ``year`` that begin before ``as_of``; months without any are left out."""
    starts = [dt.datetime(year, m, 1) for m in range(1, 13)] + [dt.datetime(year + 1, 1, 1)]
    hour = dt.timedelta(hours=1)
    counts = {a.strftime("%Y-%m"): -((a - min(b, as_of)) // hour) for a, b in zip(starts, starts[1:])}
    return {month: n for month, n in counts.items() if n > 0}


def station_coverage_by_farm(farms: DataFrame, series: DataFrame, year: int, as_of: dt.datetime) -> DataFrame:
    """Share of each month's hours up to ``as_of`` in which the farm's station has a rain value.

    Hours are counted per station, so farms that share one add a row a month each, not readings.
    ``series`` may be limited to ``year``.
    """
    hours = month_hours(year, as_of)
    farm = farms.select("farm_id", "station_id")
    if not hours:
        return farm.selectExpr("*", "'' AS month", "0L AS n_hours", "0L AS n_covered", "0D AS share").where(F.lit(False))
    day = F.to_date("ts")
    covered = (
        series.where(F.col("rain_mm").isNotNull() & (F.year("ts") == year) & (F.col("ts") < naive_timestamp(as_of)))
        .groupBy("station_id", F.date_format(day, "yyyy-MM").alias("month"))
        .agg(F.countDistinct(day, F.hour("ts")).alias("n_covered"))
    )
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(n).cast("long").alias("n_hours")) for m, n in hours.items()])
    n_covered = F.coalesce("n_covered", F.lit(0)).cast("long")
    return farm.select("*", F.inline(months)).join(covered, ["station_id", "month"], "left").select(
        "farm_id", "station_id", "month", "n_hours", n_covered.alias("n_covered"), (n_covered / F.col("n_hours")).alias("share")
    )
