"""Protection status replayed day by day over a period.

Rather than rerunning the status once per day, each application of a cell holds from its date
until the cell's next one. Thresholds belong to these ranges; only at the end are the ranges
exploded into days, after all joins. Rain comes from the same prefix sums as the status.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.operators.overview import METRICS, metric_level
from sprayguard.operators.rain import range_totals
from sprayguard.operators.status import CELL, with_thresholds
from sprayguard.operators.treatments import tracked, usable
from sprayguard.operators.weather import RAIN_DECIMAL
from sprayguard.settings import Settings, season_for_month
from sprayguard.sources.io import materialize


def season_spans(settings: Settings) -> list[tuple[str, dt.date, dt.date]]:
    """The replayed period in stretches with one season of the interval catalog each."""
    first, last_day = settings.timeline_days
    spans = []
    while first <= last_day:
        last = min(dt.date(first.year, 6, 30) if first.month <= 6 else dt.date(first.year, 12, 31), last_day)
        spans.append((settings.season or season_for_month(first.month), first, last))
        first = last + dt.timedelta(days=1)
    return spans


def governing_ranges(
    applied: DataFrame,
    rain_lookup: DataFrame,
    intervals_by_season: dict[str, DataFrame],
    settings: Settings,
    snapshot: tuple[str, ...] = (),
) -> DataFrame:
    """The governing treatments of each cell, with thresholds, and the replayed days that each one governs.

    ``applied`` has the cell columns, ``product`` and ``treated_on``. With ``snapshot`` columns,
    every snapshot is replayed by itself.
    """
    spans = F.array(*(
        F.struct(F.lit(season).alias("season"), F.lit(first).alias("span_first"), F.lit(last).alias("span_last"))
        for season, first, last in season_spans(settings)
    ))
    rows = applied.select("*", F.inline(spans)).where("treated_on <= span_last")
    intervals = reduce(DataFrame.unionByName, (rules.withColumn("season", F.lit(season)) for season, rules in intervals_by_season.items()))
    rows = with_thresholds(rows, rain_lookup, intervals, settings, ("season",))
    latest_first = Window.partitionBy(*snapshot, *CELL, "span_first").orderBy(
        F.col("treated_on").desc(), F.col("rain_max").desc(), F.col("days_max").desc(), F.col("product").asc()
    )
    # The first row of a date governs it; the row before that one has the next later date.
    rows = rows.withColumn("later", F.lag("treated_on").over(latest_first)).where("later IS NULL OR later <> treated_on")
    from_day, to_day = F.greatest("treated_on", "span_first"), F.least(F.date_sub("later", 1), "span_last")
    rows = rows.withColumns({"from_day": from_day, "to_day": to_day}).where("from_day <= to_day")
    return rows.select(
        *snapshot, *CELL, "product", "treated_on", "days_min", "days_max", "rain_min", "rain_max", "from_day", "to_day"
    )


def each_day(ranges: DataFrame) -> DataFrame:
    """One row for each ``day`` of the ranges."""
    return ranges.withColumn("day", F.explode(F.sequence("from_day", "to_day"))).drop("from_day", "to_day")


def station_days(series: DataFrame, settings: Settings) -> DataFrame:
    """Running rain of each station and day of the year, up to the end of the period.

    ``rain_before`` fell before the day and ``rain_by`` by its reporting time. ``fed_from`` is the
    first day whose report has a reading of that day or a later one; it is after the period if none has.
    """
    cut, first, last = settings.timeline_hour * 3600, dt.date(settings.year, 1, 1), settings.timeline_days[1]
    ends = F.array(*(F.struct(F.lit(end).alias("end"), F.lit(part).alias("hi_part")) for end, part in (("before", 0), ("by", 1 if cut else 0))))
    days = series.select("station_id").distinct().withColumn("hi_day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    totals = range_totals(series, days.select("*", F.lit(first).alias("lo_day"), F.lit(0).alias("lo_part"), F.inline(ends)), cut)
    at = lambda name, end: F.max(F.when(F.col("end") == end, F.col(name)))
    running = totals.groupBy("station_id", F.col("hi_day").alias("day")).agg(
        at("rain", "before").alias("rain_before"), at("rain", "by").alias("rain_by"),
        at("n_any", "before").alias("n_before"), at("n_any", "by").alias("n_by"),
    )
    # Readings so far only grow in number, so the reports without a new one are the first ones.
    reports = running.groupBy("station_id").agg(F.collect_list("n_by").alias("reports"))
    n_unfed = F.size(F.filter("reports", lambda n: n <= F.col("n_before")))
    return running.join(reports, "station_id").select(
        "station_id", "day", "rain_before", "rain_by", F.date_add(F.lit(first), n_unfed).alias("fed_from")
    )


def fed_days(cells: DataFrame) -> DataFrame:
    """Per farm, the ranges of days on which one of its cells has readings, if another one has none on some day."""
    unfed = cells.where("from_day < fed_from").select("farm_id").distinct()
    fed = cells.withColumn("from_day", F.greatest("from_day", "fed_from")).where("fed_from IS NOT NULL AND from_day <= to_day")
    fed = fed.join(unfed, "farm_id", "left_semi").groupBy("farm_id", "to_day").agg(F.min("from_day").alias("from_day"))
    return fed.groupBy("farm_id").agg(F.collect_list(F.struct("from_day", "to_day")).alias("fed"))


def status_timeline(
    treatments: DataFrame,
    rain_lookup: DataFrame,
    intervals_by_season: dict[str, DataFrame],
    farms: DataFrame,
    series: DataFrame,
    settings: Settings,
) -> DataFrame:
    """One row per replayed day and cell with a treatment by then: product, date, levels."""
    applied = tracked(usable(treatments), settings).select(*CELL, "product", "treated_on").distinct()
    rain = materialize(station_days(series, settings), "timeline_rain")
    cells = governing_ranges(applied, rain_lookup, intervals_by_season, settings).join(farms.select("farm_id", "station_id"), "farm_id", "left")
    starts = rain.select("station_id", F.col("day").alias("treated_on"), "rain_before", "fed_from")
    cells = materialize(cells.join(starts, ["station_id", "treated_on"], "left"), "timeline_cells")

    # Days come last, after every join, so that only ranges are moved.
    reports = rain.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("day", "rain_by"))).alias("reports"))
    daily = each_day(cells.join(fed_days(cells), "farm_id", "left").join(reports, "station_id", "left"))
    has_data = (F.col("fed_from") <= F.col("day")) | F.exists("fed", lambda r: F.col("day").between(r["from_day"], r["to_day"]))
    rain_by = F.get("reports", F.datediff("day", F.lit(dt.date(settings.year, 1, 1))))["rain_by"]
    daily = daily.withColumns({
        "days_since": F.datediff("day", "treated_on"),
        "rain_since": F.when(has_data, rain_by - F.col("rain_before")).cast(RAIN_DECIMAL),
    })
    days_metric, rain_metric = METRICS
    return daily.select(
        "day",
        *CELL,
        "product",
        "treated_on",
        metric_level(days_metric).alias("days_level"),
        metric_level(rain_metric).alias("rain_level"),
    )
