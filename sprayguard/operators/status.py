"""Protection status: the governing treatment of each cell, with days and rain since.

A cell is (farm, field, variety, reason). The status of a cell is its latest tracked
treatment, with the rain and interval thresholds of the product, after catalog defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.functions import days_between, naive_timestamp
from sprayguard.operators.catalogs import bounded_broadcast
from sprayguard.operators.rain import bucket_totals, instant_bound, range_totals, time_of_day_seconds, until_as_of
from sprayguard.operators.treatments import tracked, usable
from sprayguard.operators.weather import RAIN_DECIMAL
from sprayguard.settings import Settings
from sprayguard.sources.io import materialize

CELL = ["farm_id", "field", "variety", "reason"]
STATUS_COLUMNS = (
    "farm_id", "field", "variety", "reason", "product", "treated_on", "days_since",
    "days_min", "days_max", "rain_since", "rain_min", "rain_max",
)


def with_thresholds(
    rows: DataFrame, rain_lookup: DataFrame, intervals: DataFrame, settings: Settings, by: tuple[str, ...] = ()
) -> DataFrame:
    """Attach rain and interval thresholds by exact product (and variety), then fill defaults.

    Intervals may also depend on the columns ``by``.

    Missing maxima take the defaults; missing minima become maximum x factor, for days
    rounded half to even. Catalog values are never changed.
    """
    joined = rows.join(bounded_broadcast(rain_lookup), "product", "left").join(
        bounded_broadcast(intervals), ["product", "variety", *by], "left"
    )
    rain_max = F.coalesce(F.col("rain_max"), F.lit(float(settings.default_mm)))
    days_max = F.coalesce(F.col("days_max"), F.lit(float(settings.default_days)))
    return joined.withColumns(
        {
            "rain_max": rain_max,
            "rain_min": F.coalesce(F.col("rain_min"), rain_max * F.lit(settings.factor)),
            "days_max": days_max,
            "days_min": F.coalesce(F.col("days_min"), F.rint(days_max * F.lit(settings.factor))),
        }
    )


def governing_treatment(
    last: DataFrame, rain_lookup: DataFrame, intervals: DataFrame, settings: Settings, snapshot: tuple[str, ...] = ()
) -> DataFrame:
    """Per cell, and per value of the ``snapshot`` columns, the treatment that currently protects the crop.

    Latest date first, then the highest rain and interval maxima after defaults, then the
    smallest product name. ``row_number() == 1`` lets Spark cut each window group early.
    """
    rows = with_thresholds(last, rain_lookup, intervals, settings)
    order = Window.partitionBy(*snapshot, *CELL).orderBy(
        F.col("treated_on").desc(), F.col("rain_max").desc(), F.col("days_max").desc(), F.col("product").asc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") == 1)
        .select(*snapshot, *CELL, "product", "treated_on", "days_min", "days_max", "rain_min", "rain_max")
    )


def _per_farm_count(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("n_products", F.count(F.lit(1)).over(Window.partitionBy("farm_id")))


def missing_rainfastness(last: DataFrame, rainfastness: DataFrame) -> DataFrame:
    """Products of tracked treatments with no rain threshold, per farm (exact names)."""
    known = rainfastness.where(F.col("regenbestaendigkeit").isNotNull()).select(F.col("mittel").alias("product"))
    pairs = last.select("farm_id", "product").distinct().join(known, "product", "left_anti")
    return _per_farm_count(pairs).select("farm_id", "product", "n_products")


def missing_intervals(last: DataFrame, intervals: DataFrame) -> DataFrame:
    """Products lacking an interval for at least one variety they were used on, per farm."""
    known = intervals.where(F.col("days_max").isNotNull()).select("product", "variety")
    pairs = last.join(known, ["product", "variety"], "left_anti").select("farm_id", "product").distinct()
    return _per_farm_count(pairs).select("farm_id", "product", "n_products")


def weather_demand(governing: DataFrame, farms: DataFrame) -> DataFrame:
    """Distinct governing dates per station, with the station's earliest one."""
    stations = farms.where(F.col("station_id").isNotNull()).select("farm_id", "station_id")
    per_date = governing.select("farm_id", "treated_on").join(stations, "farm_id").groupBy("station_id", "treated_on").agg(
        F.countDistinct("farm_id").alias("n_farms")
    )
    return per_date.select(
        "station_id",
        "treated_on",
        F.min("treated_on").over(Window.partitionBy("station_id")).alias("first_day"),
        "n_farms",
    )


def station_window(series: DataFrame, demand: DataFrame, settings: Settings) -> DataFrame:
    """Readings each station must supply: from its earliest governing date up to as_of."""
    firsts = demand.select("station_id", "first_day").distinct()
    return (
        series.join(firsts, "station_id")
        .where((F.col("ts") >= F.col("first_day").cast("timestamp_ntz")) & (F.col("ts") < naive_timestamp(settings.as_of)))
        .select("station_id", "ts", "rain_mm")
    )


def rain_since(series: DataFrame, demand: DataFrame, settings: Settings) -> DataFrame:
    """Rain at each station from each governing start date until as_of.

    ``has_data`` tells whether the station has any reading from its earliest governing
    date on; the range from that date contains every other, so it is the station maximum.
    """
    ranges = demand.select("station_id", "treated_on", *until_as_of("treated_on", settings.as_of))
    totals = range_totals(series, ranges, time_of_day_seconds(settings.as_of))
    return totals.select(
        "station_id",
        "treated_on",
        F.col("rain").alias("rain_since"),
        F.col("n_values").alias("n_readings"),
        (F.max("n_any").over(Window.partitionBy("station_id")) > 0).alias("has_data"),
    )


def protection_status(
    governing: DataFrame, farms: DataFrame, series: DataFrame | None, settings: Settings, buckets: DataFrame | None = None
) -> DataFrame:
    """Governing treatments with days and rain since them.

    Rain comes from the cleaned ``series``, or from ``buckets`` that end at the reporting time of day.

    Rain is NULL when the farm has no station, or when its station has no reading from
    the farm's own earliest governing date up to as_of; so farms sharing a station never
    affect each other. Otherwise it is the sum since the treatment, 0 if nothing fell.
    """
    stations = farms.select("farm_id", "station_id")
    cells = governing.join(stations, "farm_id", "left")
    farm_first = cells.groupBy("farm_id", "station_id").agg(F.min("treated_on").alias("first_day"))
    starts = cells.where(F.col("station_id").isNotNull()).select("station_id", "treated_on").distinct()
    ranges = starts.select("station_id", "treated_on", *until_as_of("treated_on", settings.as_of))
    cut = time_of_day_seconds(settings.as_of)
    totals = range_totals(series, ranges, cut) if buckets is None else bucket_totals(buckets, ranges)
    totals = totals.select("station_id", "treated_on", "rain", "n_any")
    farm_data = farm_first.join(
        totals.select("station_id", F.col("treated_on").alias("first_day"), F.col("n_any").alias("farm_any")),
        ["station_id", "first_day"],
        "left",
    ).select("farm_id", (F.coalesce(F.col("farm_any"), F.lit(0)) > 0).alias("has_data"))
    status = cells.join(totals, ["station_id", "treated_on"], "left").join(farm_data, "farm_id", "left")
    rain = F.when(F.col("station_id").isNotNull() & F.col("has_data"), F.coalesce(F.col("rain"), F.lit(0).cast(RAIN_DECIMAL)))
    return status.select(
        *CELL,
        "product",
        "treated_on",
        days_between(settings.as_of, F.col("treated_on")).alias("days_since"),
        "days_min",
        "days_max",
        rain.cast(RAIN_DECIMAL).alias("rain_since"),
        "rain_min",
        "rain_max",
    )


def farm_weather_coverage(status: DataFrame, farms: DataFrame, readings: DataFrame) -> DataFrame:
    """Farms whose report lacks rain, and why: no station, no readings, or none in the span.

    ``readings`` is the raw feed or the cleaned series: only which stations have any
    reading matters, so the raw feed saves cleaning every reading first.
    """
    no_rain = (
        status.groupBy("farm_id")
        .agg(F.count("rain_since").alias("n_rain"), F.min("treated_on").alias("first_day"))
        .where(F.col("n_rain") == 0)
    )
    fed = readings.select("station_id").distinct().select("station_id", F.lit(True).alias("fed"))
    joined = no_rain.join(farms.select("farm_id", "station_id"), "farm_id", "left").join(fed, "station_id", "left")
    cause = (
        F.when(F.col("station_id").isNull(), F.lit("no_station"))
        .when(F.col("fed").isNull(), F.lit("no_readings"))
        .otherwise(F.lit("no_readings_in_span"))
    )
    return joined.select("farm_id", "station_id", cause.alias("cause"), "first_day")


def _application_days(treatments: DataFrame, settings: Settings) -> DataFrame:
    return tracked(usable(treatments), settings).select(*CELL, "treated_on", "product").distinct()


def interval_compliance(treatments: DataFrame, intervals: DataFrame, settings: Settings) -> DataFrame:
    """How often each cell went longer between applications than the allowed maximum.

    The allowed gap after a date is the highest interval maximum (after defaults) among
    that date's products.
    """
    days_max = F.coalesce(F.col("days_max"), F.lit(float(settings.default_days)))
    per_day = (
        _application_days(treatments, settings)
        .join(bounded_broadcast(intervals.select("product", "variety", "days_max")), ["product", "variety"], "left")
        .groupBy(*CELL, "treated_on")
        .agg(F.max(days_max).alias("allowed"))
    )
    order = Window.partitionBy(*CELL).orderBy("treated_on")
    gaps = per_day.withColumn("gap", F.datediff(F.lead("treated_on").over(order), F.col("treated_on")))
    return gaps.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count("gap").alias("n_gaps"),
        F.count_if(F.col("gap") > F.col("allowed")).alias("n_overdue"),
        F.max("gap").cast("int").alias("max_gap"),
    )


def application_exposure(
    treatments: DataFrame, rain_lookup: DataFrame, farms: DataFrame, series: DataFrame, settings: Settings
) -> DataFrame:
    """Rain each application received until the next one of the same cell, or until as_of."""
    rain_max = F.coalesce(F.col("rain_max"), F.lit(float(settings.default_mm)))
    per_day = (
        _application_days(treatments, settings)
        .join(bounded_broadcast(rain_lookup.select("product", "rain_max")), "product", "left")
        .groupBy(*CELL, "treated_on")
        .agg(F.max(rain_max).alias("rain_max"))
    )
    order = Window.partitionBy(*CELL).orderBy("treated_on")
    apps = materialize(
        per_day.withColumn("next_day", F.lead("treated_on").over(order)).join(
            farms.select("farm_id", "station_id"), "farm_id", "left"
        ),
        "applications",
    )
    cut = time_of_day_seconds(settings.as_of)
    end_day, end_part = instant_bound(settings.as_of, cut)
    bounds = ["station_id", "lo_day", "lo_part", "hi_day", "hi_part"]
    apps = apps.select(
        "*",
        F.col("treated_on").alias("lo_day"),
        F.lit(0).alias("lo_part"),
        F.coalesce(F.col("next_day"), F.lit(end_day)).alias("hi_day"),
        F.when(F.col("next_day").isNotNull(), F.lit(0)).otherwise(F.lit(end_part)).alias("hi_part"),
    )
    # Farms at one station share most ranges, so each is looked up once.
    ranges = apps.where(F.col("station_id").isNotNull()).select(*bounds).distinct()
    out = apps.join(range_totals(series, ranges, cut).select(*bounds, "rain", "n_any"), bounds, "left")
    rain = F.when(F.col("n_any") > 0, F.col("rain")).cast(RAIN_DECIMAL)
    return out.select(
        *CELL,
        "treated_on",
        "next_day",
        rain.alias("rain_mm"),
        "rain_max",
        (rain >= F.col("rain_max")).alias("exceeded"),
    )
