"""Rain over many time ranges of many stations, without a range join.

Every range starts at midnight and ends at midnight or at the reporting instant, so the
readings are cut into buckets at those instants (days, split at the reporting time of day).
A per-station running sum over the buckets then answers any range as the difference of
two prefix sums, looked up with equi-joins. A station's window holds one row per bucket,
however dense its readings or however many farms and ranges use it.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.operators.weather import RAIN_DECIMAL, rain_decimal


def time_of_day_seconds(instant: dt.datetime) -> decimal.Decimal:
    """Seconds since midnight, to the microsecond."""
    return instant.hour * 3600 + instant.minute * 60 + instant.second + decimal.Decimal(instant.microsecond) / 1_000_000


def bucket_part(ts, cut_seconds: int | decimal.Decimal):
    """0 before the daily cut, 1 from it on; always 0 when the cut is at midnight."""
    if cut_seconds == 0:
        return F.lit(0)
    tod = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)
    return F.when(tod >= F.lit(cut_seconds), F.lit(1)).otherwise(F.lit(0))


def instant_bound(instant: dt.datetime, cut_seconds: int | decimal.Decimal) -> tuple[dt.date, int]:
    """The (day, part) bucket that starts at ``instant``, which must be a midnight or the cut."""
    tod = time_of_day_seconds(instant)
    if tod == 0:
        return instant.date(), 0
    if tod != cut_seconds:
        raise ValueError("a range may only end at midnight or at the daily cut")
    return instant.date(), 1


def range_totals(series: DataFrame, ranges: DataFrame, cut_seconds: int | decimal.Decimal) -> DataFrame:
    """Rain of each range [lo, hi) of a station.

    ``ranges`` has ``station_id, lo_day, lo_part, hi_day, hi_part`` and any other columns,
    which are kept. Adds ``rain`` (decimal sum of the non-null values, 0 when there are
    none), ``n_values`` (readings with a value) and ``n_any`` (readings, NULL ones too).
    An empty or reversed range gives 0 readings.
    """
    bounds = ranges.groupBy("station_id").agg(F.min("lo_day").alias("first_day"), F.max("hi_day").alias("last_day"))
    start = F.col("first_day").cast("timestamp_ntz")
    stop = F.date_add("last_day", 1).cast("timestamp_ntz")
    in_span = series.join(bounds, "station_id").where((F.col("ts") >= start) & (F.col("ts") < stop))
    return bucket_totals(reading_buckets(in_span, cut_seconds), ranges)


def reading_buckets(series: DataFrame, cut_seconds: int | decimal.Decimal) -> DataFrame:
    """The bucket of every reading, with its ``rain`` and what it counts for."""
    return series.select(
        "station_id",
        F.to_date("ts").alias("day"),
        bucket_part(F.col("ts"), cut_seconds).alias("part"),
        rain_decimal(F.col("rain_mm")).alias("rain"),
        F.col("rain_mm").isNotNull().cast("long").alias("n_values"),
        F.lit(1).cast("long").alias("n_any"),
    )


def bucket_totals(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """As ``range_totals``, from buckets: ``station_id, day, part, rain, n_values, n_any``, one or more rows each."""
    ends = F.array(
        F.struct(F.col("lo_day").alias("day"), F.col("lo_part").alias("part")),
        F.struct(F.col("hi_day").alias("day"), F.col("hi_part").alias("part")),
    )
    points = ranges.select("station_id", F.inline(ends)).distinct()
    zero = [F.lit(0).cast(RAIN_DECIMAL).alias("rain"), F.lit(0).cast("long").alias("n_values"), F.lit(0).cast("long").alias("n_any")]
    points = points.select("station_id", "day", "part", *zero)
    buckets = (
        readings.unionByName(points)
        .groupBy("station_id", "day", "part")
        .agg(
            F.coalesce(F.sum("rain"), F.lit(0).cast(RAIN_DECIMAL)).alias("rain"),
            F.sum("n_values").alias("n_values"),
            F.sum("n_any").alias("n_any"),
        )
    )
    running = Window.partitionBy("station_id").orderBy("day", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = buckets.select(
        "station_id",
        "day",
        "part",
        (F.sum("rain").over(running) - F.col("rain")).alias("rain_before"),
        (F.sum("n_values").over(running) - F.col("n_values")).alias("values_before"),
        (F.sum("n_any").over(running) - F.col("n_any")).alias("any_before"),
    )
    lo = prefix.select(
        "station_id",
        F.col("day").alias("lo_day"),
        F.col("part").alias("lo_part"),
        F.col("rain_before").alias("lo_rain"),
        F.col("values_before").alias("lo_values"),
        F.col("any_before").alias("lo_any"),
    )
    hi = prefix.select(
        "station_id",
        F.col("day").alias("hi_day"),
        F.col("part").alias("hi_part"),
        F.col("rain_before").alias("hi_rain"),
        F.col("values_before").alias("hi_values"),
        F.col("any_before").alias("hi_any"),
    )
    joined = ranges.join(lo, ["station_id", "lo_day", "lo_part"]).join(hi, ["station_id", "hi_day", "hi_part"])
    empty = (F.col("lo_day") > F.col("hi_day")) | (
        (F.col("lo_day") == F.col("hi_day")) & (F.col("lo_part") >= F.col("hi_part"))
    )
    out = [c for c in ranges.columns]
    return joined.select(
        *out,
        F.when(empty, F.lit(0).cast(RAIN_DECIMAL)).otherwise(F.col("hi_rain") - F.col("lo_rain")).cast(RAIN_DECIMAL).alias("rain"),
        F.when(empty, F.lit(0)).otherwise(F.col("hi_values") - F.col("lo_values")).cast("long").alias("n_values"),
        F.when(empty, F.lit(0)).otherwise(F.col("hi_any") - F.col("lo_any")).cast("long").alias("n_any"),
    )


def changes_from(asked: DataFrame, changes: DataFrame, by: list[str]) -> DataFrame:
    """``asked`` with the sums of ``rain`` and ``n_any`` over the changes from ``lo_day`` on, within ``by``.

    ``changes`` has at most a row for each day within ``by``. One running sum answers all
    rows of ``asked``, without a range join.
    """
    zero = {"rain": F.lit(0).cast(RAIN_DECIMAL), "n_any": F.lit(0).cast("long"), "asked": F.lit(True)}
    onward = Window.partitionBy(*by).orderBy(F.desc("lo_day"))
    rows = asked.withColumns(zero).unionByName(changes, allowMissingColumns=True)
    rows = rows.withColumns({"rain": F.sum("rain").over(onward).cast(RAIN_DECIMAL), "n_any": F.sum("n_any").over(onward)})
    return rows.where("asked").drop("asked")


def until_as_of(day_col: str, as_of: dt.datetime):
    """Range columns from midnight of ``day_col`` up to ``as_of``."""
    hi_day, hi_part = instant_bound(as_of, time_of_day_seconds(as_of))
    return [
        F.col(day_col).alias("lo_day"),
        F.lit(0).alias("lo_part"),
        F.lit(hi_day).alias("hi_day"),
        F.lit(hi_part).alias("hi_part"),
    ]
