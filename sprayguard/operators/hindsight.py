"""Which reports were wrong in hindsight, because treatments or rain readings came in late.

Every day of the period is replayed twice: from what had arrived by the day's reporting time, and
from all that is known now. Exports are snapshots, so what was known of a farm's treatments is
its newest export of that time. Readings that were still missing are taken off the rain known now.

A cell's days are compared in ranges. Single days come last, after every join, and most are dropped at once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.operators.catalogs import bounded_broadcast
from sprayguard.operators.overview import METRICS, metric_level
from sprayguard.operators.status import CELL
from sprayguard.operators.timeline import governing_ranges
from sprayguard.operators.treatments import dated_rows, tracked, usable
from sprayguard.operators.weather import RAIN_DECIMAL, delivery_changes
from sprayguard.settings import Settings
from sprayguard.sources.exports import complete_exports
from sprayguard.sources.io import materialize

VIEWS = ("then", "now")
GOVERNING = ("product", "treated_on", "days_min", "days_max", "rain_min", "rain_max")


def _first_report_after(instant: str, hour: int, or_at: bool) -> F.Column:
    """The first day whose reporting time is after a timestamp column, or at it."""
    moved = F.col(instant) - F.expr(f"INTERVAL '{hour}' HOUR")
    if or_at:
        moved = moved - F.expr("INTERVAL '0.000001' SECOND")
    return F.date_add(F.to_date(moved), 1)


def export_snapshots(export_files: DataFrame, settings: Settings) -> DataFrame:
    """The exports that reports of the period build on, by ``file_id``.

    Reports from ``valid_from`` to ``valid_to`` built on an export, as the farm's next one wasn't
    there yet. The ``newest`` one is what is known now.
    """
    first_day, last_day = (F.lit(day) for day in settings.timeline_days)
    files = complete_exports(export_files).where(F.col("year") == settings.year)
    by_age = Window.partitionBy("farm_id").orderBy("ctime", "path", "file_id")
    start = _first_report_after("ctime", settings.timeline_hour, or_at=True)
    files = files.withColumn("start", start).withColumn("next_start", F.lead("start").over(by_age))
    return files.select(
        "file_id",
        F.greatest("start", first_day).alias("valid_from"),
        F.least(F.date_sub("next_start", 1), last_day).alias("valid_to"),
        F.col("next_start").isNull().alias("newest"),
    ).where("newest OR valid_from <= valid_to")


def compared_ranges(
    applied: DataFrame, rain_lookup: DataFrame, intervals_by_season: dict[str, DataFrame], settings: Settings
) -> DataFrame:
    """The days of each cell, in ranges with one governing treatment ``then`` and one ``now``.

    ``applied`` has the treatments of the export snapshots. On the side that has no treatment, all
    fields are NULL.
    """
    # Every step finds a cell's rows together after this. They take far more memory than their
    # shuffle files, so the number of tasks is fixed: few large ones would spill.
    n_tasks = int(applied.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    applied = applied.repartition(n_tasks, *CELL)
    snapshot = ("file_id", "valid_from", "valid_to", "newest")
    ranges = governing_ranges(applied, rain_lookup, intervals_by_season, settings, snapshot)
    then = F.struct(F.lit("then").alias("view"), F.greatest("from_day", "valid_from").alias("from_day"), F.least("to_day", "valid_to").alias("to_day"))
    now = F.when(F.col("newest"), F.struct(F.lit("now").alias("view"), "from_day", "to_day"))
    ranges = ranges.select(*CELL, *GOVERNING, F.inline(F.array_compact(F.array(then, now)))).where("from_day <= to_day")

    ends = F.array(
        F.struct(F.col("from_day").alias("day"), F.lit(True).alias("begins")),
        F.struct(F.date_add("to_day", 1).alias("day"), F.lit(False).alias("begins")),
    )
    # Where one treatment follows another, the one that begins is the greater.
    governing = F.struct(*(F.when(F.col("begins"), F.col(name)).alias(name) for name in GOVERNING))
    changes = ranges.select("*", F.inline(ends)).groupBy(*CELL, "day").agg(
        *(F.max(F.when(F.col("view") == view, governing)).alias(view) for view in VIEWS)
    )
    in_turn = Window.partitionBy(*CELL).orderBy("day")
    return changes.select(
        *CELL,
        F.col("day").alias("from_day"),
        F.date_sub(F.lead("day").over(in_turn), 1).alias("to_day"),
        *(F.last(view, ignorenulls=True).over(in_turn).alias(view) for view in VIEWS),
    ).where("to_day IS NOT NULL AND (then.treated_on IS NOT NULL OR now.treated_on IS NOT NULL)")


def station_reports(readings: DataFrame, settings: Settings) -> DataFrame:
    """Running rain of each station and day of the year as known now, and what was known of it at the time.

    ``rain_before`` fell before the day and ``rain_by`` by its reporting time. ``missing`` lists the
    rain that the day's report lacked, as sums from each ``lo_day`` on. ``fed_then`` is the first day
    whose report had a reading of that day or a later one; ``fed_now`` is the same with all readings.
    """
    first_day, last_day = (F.lit(day) for day in settings.timeline_days)
    due, arrived = (_first_report_after(at, settings.timeline_hour, or_at) for at, or_at in (("ts", False), ("received_at", True)))
    # All deliveries of a reading meet in one task, where each gives the change that it made.
    deliveries = delivery_changes(readings.repartition("station_id", "ts")).groupBy(
        "station_id", F.to_date("ts").alias("lo_day"), due.alias("due"), F.greatest(due, arrived).alias("known")
    )
    deliveries = materialize(deliveries.agg(F.sum("rain").cast(RAIN_DECIMAL).alias("rain")), "hindsight_deliveries")

    missed = deliveries.withColumns({"due": F.greatest("due", first_day), "until": F.least(F.date_sub("known", 1), last_day)}).where("due <= until")
    missed = missed.select("station_id", "lo_day", "rain", F.explode(F.sequence("due", "until")).alias("day"))
    missed = missed.groupBy("station_id", "day", "lo_day").agg(F.sum("rain").alias("rain")).where("rain <> 0")
    onward = F.sum("rain").over(Window.partitionBy("station_id", "day").orderBy(F.desc("lo_day"))).cast(RAIN_DECIMAL)
    missed = missed.select("station_id", "day", F.struct("lo_day", onward.alias("rain")).alias("lacked"))
    missed = missed.groupBy("station_id", "day").agg(F.sort_array(F.collect_list("lacked")).alias("missing"))

    year = F.sequence(F.lit(dt.date(settings.year, 1, 1)), last_day)
    days = deliveries.select("station_id").distinct().withColumn("day", F.explode(year))
    fell = deliveries.groupBy("station_id", F.col("lo_day").alias("day")).agg(
        F.sum("rain").alias("fell"), F.min("known").alias("fed_then"), F.min("due").alias("fed_now")
    )
    reported = deliveries.groupBy("station_id", F.col("due").alias("day")).agg(F.sum("rain").alias("reported"))
    for found in (fell, reported, missed):
        days = days.join(found, ["station_id", "day"], "left")
    so_far = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = lambda name: F.sum(F.coalesce(name, F.lit(0).cast(RAIN_DECIMAL))).over(so_far)
    return days.select(
        "station_id", "day", "missing",
        (total("fell") - F.coalesce("fell", F.lit(0))).cast(RAIN_DECIMAL).alias("rain_before"),
        total("reported").cast(RAIN_DECIMAL).alias("rain_by"),
        *(F.min(name).over(onward).alias(name) for name in ("fed_then", "fed_now")),
    )


def farm_reports(cells: DataFrame, farms: DataFrame, rain: DataFrame) -> DataFrame:
    """Farms that had reports, with their station and ranges of days.

    The farm was ``reported`` on days on which a treatment was known then. ``fed_then`` and
    ``fed_now`` are the days on which one of its treatments has readings since.
    """
    sides = F.array(*(F.struct(F.lit(view).alias("view"), F.col(f"{view}.treated_on").alias("treated_on")) for view in VIEWS))
    treated = cells.select("farm_id", "from_day", "to_day", F.inline(sides)).where("treated_on IS NOT NULL")
    treated = treated.groupBy("farm_id", "view", "treated_on", "from_day").agg(F.max("to_day").alias("to_day"))
    fed = rain.select("station_id", F.col("day").alias("treated_on"), "fed_then", "fed_now")
    treated = treated.join(farms.select("farm_id", "station_id"), "farm_id", "left").join(fed, ["station_id", "treated_on"], "left")

    is_then = F.col("view") == "then"
    fed_from = F.when(is_then, F.col("fed_then")).otherwise(F.col("fed_now"))
    kinds = F.array_compact(F.array(
        F.when(is_then, F.struct(F.lit("reported").alias("kind"), F.col("from_day").alias("start"))),
        F.when(fed_from <= F.col("to_day"), F.struct(F.concat(F.lit("fed_"), "view").alias("kind"), F.greatest("from_day", fed_from).alias("start"))),
    ))
    by = ["farm_id", "station_id", "kind"]
    days = treated.select("farm_id", "station_id", "to_day", F.inline(kinds)).groupBy(*by, "start").agg(F.max("to_day").alias("end"))
    # Ranges that overlap or touch become one.
    in_turn = Window.partitionBy(*by).orderBy("start")
    reached = F.max("end").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("apart", F.coalesce(F.col("start") > F.date_add(reached, 1), F.lit(False)).cast("int"))
    days = days.withColumn("stretch", F.sum("apart").over(in_turn)).groupBy(*by, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    of = lambda kind: F.collect_list(F.when(F.col("kind") == kind, F.struct("start", "end"))).alias(kind)
    return days.groupBy("farm_id", "station_id").agg(of("reported"), of("fed_then"), of("fed_now")).where(F.size("reported") > 0)


def daily_levels(cells: DataFrame, rain: DataFrame, settings: Settings) -> DataFrame:
    """Each reported day of the cells, with the level of every metric in both views, NULL without a treatment.

    ``cells`` has the columns of ``farm_reports``.
    """
    reports = rain.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("day", "rain_before", "rain_by", "missing"))).alias("reports"))
    index = lambda day: F.datediff(day, F.lit(dt.date(settings.year, 1, 1)))
    before = lambda view: F.get("reports", index(f"{view}.treated_on"))["rain_before"].alias(f"before_{view}")
    in_range = F.slice("reports", index("from_day") + 1, F.datediff("to_day", "from_day") + 1)
    days = F.arrays_zip(F.sequence("from_day", "to_day").alias("day"), F.coalesce(in_range, F.array()).alias("report"))
    daily = cells.join(reports, "station_id", "left").select(
        *CELL, *VIEWS, *(before(view) for view in VIEWS), "reported", "fed_then", "fed_now", F.inline(days)
    )
    on = lambda ranges: F.exists(ranges, lambda r: F.col("day").between(r["start"], r["end"]))
    lacked = F.get(F.filter("report.missing", lambda m: m["lo_day"] >= F.col("then.treated_on")), F.lit(0))["rain"]
    known = {"then": F.col("report.rain_by") - F.coalesce(lacked, F.lit(0)), "now": F.col("report.rain_by")}
    daily = daily.where(on("reported"))
    for view in VIEWS:
        daily = daily.withColumns({
            f"days_since_{view}": F.datediff("day", f"{view}.treated_on"),
            f"rain_since_{view}": F.when(on(f"fed_{view}"), known[view] - F.col(f"before_{view}")).cast(RAIN_DECIMAL),
        })
    def level(metric, view):
        of_view = replace(metric, value=f"{metric.value}_{view}", low=f"{view}.{metric.low}", high=f"{view}.{metric.high}")
        return F.when(F.col(f"{view}.treated_on").isNotNull(), metric_level(of_view)).alias(f"{metric.name}_{view}")
    return daily.select("day", *CELL, *(F.col(f"{view}.product").alias(f"product_{view}") for view in VIEWS), *(level(m, view) for m in METRICS for view in VIEWS))


def report_hindsight(
    spray_log: DataFrame,
    export_files: DataFrame,
    readings: DataFrame,
    farms: DataFrame,
    rain_lookup: DataFrame,
    intervals_by_season: dict[str, DataFrame],
    settings: Settings,
) -> DataFrame:
    """One row per day, cell and metric whose traffic light now differs from that of the day's report.

    A cell that only one side knows has no product and level on the other. Farms that had no
    report on a day have no rows for it.
    """
    exports = materialize(export_snapshots(export_files, settings), "hindsight_exports")
    applied = tracked(usable(dated_rows(spray_log, settings)), settings).where(F.col("treated_on") <= F.lit(settings.timeline_days[1]))
    applied = applied.select("file_id", *CELL, "product", "treated_on").join(bounded_broadcast(exports), "file_id")
    cells = materialize(compared_ranges(applied, rain_lookup, intervals_by_season, settings), "hindsight_cells")
    rain = materialize(station_reports(readings, settings), "hindsight_rain")

    levels = daily_levels(cells.join(farm_reports(cells, farms, rain), "farm_id"), rain, settings)
    by_metric = F.array(*(
        F.struct(F.lit(m.name).alias("metric"), F.col(f"{m.name}_then").alias("level_then"), F.col(f"{m.name}_now").alias("level_now")) for m in METRICS
    ))
    changed = levels.select("day", *CELL, "product_then", "product_now", F.inline(by_metric)).where("NOT level_then <=> level_now")
    return changed.select("day", *CELL, "metric", "product_then", "product_now", "level_then", "level_now")
