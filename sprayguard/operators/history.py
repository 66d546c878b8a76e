"""All treatments of all years: current exports, and CSV logs of years without an export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprayguard.operators.catalogs import bounded_broadcast
from sprayguard.operators.treatments import parse_log_rows
from sprayguard.settings import Settings
from sprayguard.sources.exports import current_exports

HISTORY_COLUMNS = (
    "source", "source_id", "row_no", "farm_id", "year", "treated_on", "plot", "field", "variety", "product", "reason",
)
_LOG_TEXTS = ("datum", "anlage", "mittel", "grund")


def parse_history(spray_log: DataFrame, export_files: DataFrame, csv_rows: DataFrame, settings: Settings) -> DataFrame:
    """One row per treatment and reason, with ``outcome`` 'kept', and log rows of 'bad_date'.

    Both sources follow the rules of the current year's treatment rows, each row against the year
    of its log. A farm's CSV logs count only for years without a complete export. Rows dated
    in another year are dropped; those without a valid date keep the text in ``datum``.
    """
    chosen = current_exports(export_files).select("farm_id", "year", "file_id")
    exported = spray_log.join(bounded_broadcast(chosen.select("file_id", F.col("year").alias("log_year"))), "file_id").select(
        F.lit("export").alias("source"), F.col("file_id").alias("source_id"), "row_no", "farm_id", "log_year", *_LOG_TEXTS
    )
    covered = chosen.select("farm_id", F.col("year").alias("jahr"))
    kept_as_csv = csv_rows.join(bounded_broadcast(covered), ["farm_id", "jahr"], "left_anti").select(
        F.lit("csv").alias("source"),
        F.col("csv_id").alias("source_id"),
        F.col("line_no").alias("row_no"),
        "farm_id",
        F.col("jahr").alias("log_year"),
        *_LOG_TEXTS,
    )
    parsed = parse_log_rows(exported.unionByName(kept_as_csv), settings)
    # A text that parses ends in its year, so the date is parsed once.
    in_year = F.substring("datum", -4, 4).try_cast("int") == F.col("log_year")
    outcome = F.when(F.col("treated_on").isNull(), F.lit("bad_date")).when(in_year, F.lit("kept"))
    reasons = F.when(F.col("treated_on").isNotNull(), F.split("reason_text", ", ")).otherwise(F.array("reason_text"))
    return parsed.withColumns({"year": F.col("log_year"), "outcome": outcome}).where(F.col("outcome").isNotNull()).select(
        *HISTORY_COLUMNS[:-1], F.explode_outer(reasons).alias("reason"), "datum", "outcome"
    )
