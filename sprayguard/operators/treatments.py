"""Treatment log: from raw export rows to one row per treatment and reason.

All steps are narrow column expressions except the aggregates, which Spark combines on
the map side before shuffling, so a farm holding a large share of the rows does not end
up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprayguard.functions import (
    apply_aliases,
    day_month_year,
    decimal_comma,
    field_of,
    override_reason,
    parsed_in_year,
    planting_year_of,
    round_trips,
    variety_of,
)
from sprayguard.operators.catalogs import bounded_broadcast
from sprayguard.settings import Settings
from sprayguard.sources.exports import complete_exports, current_exports

TREATMENT_COLUMNS = ("farm_id", "file_id", "row_no", "treated_on", "plot", "field", "variety", "product", "reason")
LOG_LINE_COLUMNS = ("datum", "anlage", "mittel", "grund", "menge", "einheit", "bemerkung")


def current_log_rows(spray_log: DataFrame, export_files: DataFrame, year: int) -> DataFrame:
    """Log rows of the newest complete export of each farm for ``year``."""
    chosen = current_exports(export_files, year).select("file_id")
    return spray_log.join(bounded_broadcast(chosen), "file_id", "left_semi")


def parse_log_rows(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add the parsed date, plot, field, variety, product and overridden reason text."""
    plot = apply_aliases(F.col("anlage"), settings.plot_aliases)
    return rows.select(
        "*",
        day_month_year(F.col("datum")).alias("treated_on"),
        plot.alias("plot"),
        field_of(plot).alias("field"),
        variety_of(plot).alias("variety"),
        F.col("mittel").alias("product"),
        override_reason(F.col("mittel"), F.col("grund"), settings.reason_overrides).alias("reason_text"),
    )


def treatment_rows(spray_log: DataFrame, export_files: DataFrame, settings: Settings) -> DataFrame:
    """One row per treatment and reason of the current exports, dated in the year."""
    return dated_rows(current_log_rows(spray_log, export_files, settings.year), settings)


def dated_rows(log_rows: DataFrame, settings: Settings) -> DataFrame:
    """One row per treatment and reason of the given log rows, dated in the year."""
    return by_reason(judged_rows(log_rows, settings))


def treatment_rejects(spray_log: DataFrame, export_files: DataFrame, settings: Settings) -> DataFrame:
    """Current-export rows that cannot be used, with the cause."""
    return rejected(judged_rows(current_log_rows(spray_log, export_files, settings.year), settings))


def judged_rows(log_rows: DataFrame, settings: Settings) -> DataFrame:
    """Every log row, parsed, with ``in_year`` and the ``reject_reason`` of those that cannot be used.

    'bad_date' is for a missing or malformed date; otherwise 'missing_key' for a row dated
    in the year that lacks a field, variety, product or reason. Rows with a good date in another
    year are simply out of scope.
    """
    in_year = parsed_in_year(F.col("datum"), F.col("treated_on"), settings.year)
    missing_key = (
        F.col("field").isNull() | F.col("variety").isNull() | F.col("product").isNull() | F.col("reason_text").isNull()
    )
    cause = F.when(F.col("treated_on").isNull(), F.lit("bad_date")).when(in_year & missing_key, F.lit("missing_key"))
    return parse_log_rows(log_rows, settings).select(
        *("farm_id", "file_id", "row_no", "datum", "anlage", "mittel", "grund"),
        *("treated_on", "plot", "field", "variety", "product", "reason_text"),
        in_year.alias("in_year"),
        cause.alias("reject_reason"),
    )


def by_reason(judged: DataFrame) -> DataFrame:
    """One row per treatment and reason of the judged rows that are dated in the year.

    Reasons are split on exactly ', ' without trimming; a missing reason keeps its row
    with a NULL reason. Case and spaces are kept, and exact repeats stay.
    """
    return judged.where("in_year").select(
        *TREATMENT_COLUMNS[:-1], F.explode_outer(F.split(F.col("reason_text"), ", ")).alias("reason")
    )


def rejected(judged: DataFrame) -> DataFrame:
    """The judged rows that cannot be used, as they are in the log, with the cause."""
    return judged.where(F.col("reject_reason").isNotNull()).select(
        "farm_id", "file_id", "row_no", "datum", "anlage", "mittel", "grund", "reject_reason"
    )


def usable(treatments: DataFrame) -> DataFrame:
    """Treatment rows with every key present."""
    keys = ("field", "variety", "product", "reason")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return treatments.where(cond)


def tracked(treatments: DataFrame, settings: Settings) -> DataFrame:
    return treatments.where(F.col("reason").isin(list(settings.tracked_reasons)))


def last_application(treatments: DataFrame, settings: Settings) -> DataFrame:
    """Latest date per farm, field, variety, product and tracked reason.

    Plots that differ only in planting year merge, as the key has no year.
    """
    return (
        tracked(usable(treatments), settings)
        .groupBy("farm_id", "field", "variety", "product", "reason")
        .agg(F.max("treated_on").alias("treated_on"), F.count(F.lit(1)).alias("n_rows"))
    )


def reason_vocabulary(treatments: DataFrame, settings: Settings) -> DataFrame:
    """Every reason text after the split, with counts and whether it is tracked."""
    return (
        treatments.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("farm_id").alias("n_farms"))
        .select(
            "reason",
            F.coalesce(F.col("reason").isin(list(settings.tracked_reasons)), F.lit(False)).alias("tracked"),
            "n_rows",
            "n_farms",
        )
    )


def plot_registry(treatments: DataFrame) -> DataFrame:
    """Every plot of every farm with field, variety, planting year and treatment span."""
    return (
        treatments.groupBy("farm_id", "plot")
        .agg(
            F.min("treated_on").alias("first_day"),
            F.max("treated_on").alias("last_day"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(
            "farm_id",
            "plot",
            field_of(F.col("plot")).alias("field"),
            variety_of(F.col("plot")).alias("variety"),
            planting_year_of(F.col("plot")).alias("planting_year"),
            "first_day",
            "last_day",
            "n_rows",
        )
    )


def application_counts(treatments: DataFrame) -> DataFrame:
    """Applications per farm, field, variety, reason and month: rows and distinct days."""
    return (
        treatments.where(F.col("field").isNotNull() & F.col("variety").isNotNull() & F.col("reason").isNotNull())
        .groupBy("farm_id", "field", "variety", "reason", F.month("treated_on").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("treated_on").alias("n_days"))
    )


def product_amounts(spray_log: DataFrame, export_files: DataFrame, settings: Settings) -> DataFrame:
    """Total applied amount per product, unit and month over all current exports."""
    rows = current_log_rows(spray_log, export_files, settings.year)
    day = day_month_year(F.col("datum"))
    return (
        rows.where(parsed_in_year(F.col("datum"), day, settings.year))
        .groupBy(
            F.col("mittel").alias("product"),
            F.col("einheit").alias("unit"),
            F.month(day).alias("month"),
        )
        .agg(
            F.sum(decimal_comma(F.col("menge"))).alias("total"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("farm_id").alias("n_farms"),
        )
    )


def date_text_check(spray_log: DataFrame, fmt: str = "dd/MM/yyyy") -> DataFrame:
    """Distinct date texts, with whether each round-trips through ``fmt``."""
    return (
        spray_log.groupBy("datum")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("datum", round_trips(F.col("datum"), fmt).alias("valid"), "n_rows")
    )


def empty_year_notice(farms: DataFrame, treatments: DataFrame, year: int) -> DataFrame:
    """Farms with no usable treatment row in ``year`` get a notice instead of a report."""
    active = treatments.select("farm_id").distinct()  # before the join: one farm may have a tenth of all rows
    return farms.join(active, "farm_id", "left_anti").select(
        "farm_id",
        "farm_name",
        F.lit(f"Keine Einträge für das Jahr {year}").alias("notice"),
    )


def export_quality_summary(spray_log: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per complete export file: rows, bad dates, missing reasons, exact repeats, years.

    Rows sharing (file_id, row_no) are copies, so repeats are rows minus distinct line numbers.
    These are kept as bits, 64 line numbers to a group, so that no task holds a group for each line.
    """
    files = export_files.where(F.col("path").endswith(".xlsx")).select("file_id", "farm_id", "path")
    day = day_month_year(F.col("datum"))
    lines = spray_log.select(
        "file_id",
        F.expr("row_no >> 6").alias("block"),
        F.expr("shiftleft(1L, row_no & 63)").alias("line"),
        F.col("grund").isNull().alias("no_reason"),
        day.isNull().alias("bad"),
        F.year(day).alias("yr"),
    )
    per_year = lines.groupBy("file_id", "block", "yr").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("bad").alias("bad_date"),
        F.count_if("no_reason").alias("null_reason"),
        F.bit_or("line").alias("seen"),
    )
    sums = [F.sum(name).alias(name) for name in ("n_rows", "bad_date", "null_reason")]
    per_block = per_year.groupBy("file_id", "block").agg(*sums, F.bit_or("seen").alias("seen"), F.collect_set("yr").alias("years"))
    # Rows without a line number count as one line.
    n_lines = F.sum(F.coalesce(F.bit_count("seen"), F.lit(1)))
    per_file = per_block.groupBy("file_id").agg(
        *sums,
        (F.sum("n_rows") - n_lines).alias("exact_repeats"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("years")))).alias("years"),
    )
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        "farm_id",
        "path",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("bad_date", F.lit(0)).cast("bigint").alias("bad_date"),
        F.coalesce("null_reason", F.lit(0)).cast("bigint").alias("null_reason"),
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.coalesce("years", F.array().cast("array<int>")).alias("years"),
    )


def export_snapshot_diff(spray_log: DataFrame, export_files: DataFrame) -> DataFrame:
    """Lines added or removed between consecutive complete exports of a farm and year.

    Each line enters with a plus sign for its own export and with a minus sign for the next one;
    one grouped sum then gives every change without a join of the log against itself. Equal lines
    of a farm and year meet before they are doubled, so each text moves only once for it.
    """
    from pyspark.sql import Window

    files = complete_exports(export_files).select("file_id", "farm_id", "year", "ctime", "path")
    order = Window.partitionBy("farm_id", "year").orderBy("ctime", "path")
    chain = files.select(
        "file_id",
        "farm_id",
        "year",
        F.lag("file_id").over(order).alias("prev_file_id"),
        F.lead("file_id").over(order).alias("next_file_id"),
    ).where("prev_file_id IS NOT NULL OR next_file_id IS NOT NULL")
    lines = list(LOG_LINE_COLUMNS)
    line = ["farm_id", "year", *lines]
    rows = spray_log.select("file_id", *lines).join(bounded_broadcast(chain), "file_id").repartition(*line)
    added = F.when(F.col("prev_file_id").isNotNull(), F.struct("file_id", "prev_file_id", F.lit(1).alias("delta")))
    removed = F.when(
        F.col("next_file_id").isNotNull(),
        F.struct(F.col("next_file_id").alias("file_id"), F.col("file_id").alias("prev_file_id"), F.lit(-1).alias("delta")),
    )
    changes = (
        rows.select(*line, F.inline(F.array_compact(F.array(added, removed))))
        .groupBy(*line, "file_id", "prev_file_id")
        .agg(F.sum("delta").alias("delta"))
        .where(F.col("delta") != 0)
    )
    return changes.select(
        "farm_id",
        "year",
        "file_id",
        "prev_file_id",
        F.when(F.col("delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *lines,
        F.abs("delta").cast("bigint").alias("n"),
    )
