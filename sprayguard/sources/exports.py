"""Landing listing of farm exports: which files are complete and which one is current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Year of an export: the four digits right after 'Behandlungen_' in the file name.
EXPORT_YEAR_PATTERN = r"Behandlungen_([0-9]{4})"
# A complete export ends exactly in '.xlsx'; '.part', '.crdownload' and '.csv' never count.
COMPLETE_SUFFIX = ".xlsx"


def file_name(path):
    return F.regexp_extract(path, r"([^/]*)$", 1)


def export_year(path):
    return F.nullif(F.regexp_extract(file_name(path), EXPORT_YEAR_PATTERN, 1), F.lit("")).cast("int")


def complete_exports(export_files: DataFrame) -> DataFrame:
    """Complete exports with their year; files without a year in the name are left out."""
    return (
        export_files.where(F.col("path").endswith(COMPLETE_SUFFIX))
        .withColumn("year", export_year(F.col("path")))
        .where(F.col("year").isNotNull())
    )


def current_exports(export_files: DataFrame, year: int | None = None) -> DataFrame:
    """Per farm and year, the complete export with the latest ctime (ties: greatest path).

    Each export is a snapshot of the farm's whole year, so only the newest one counts.
    The choice is one grouped aggregate with map-side combine; no file row is sorted.
    """
    files = complete_exports(export_files)
    if year is not None:
        files = files.where(F.col("year") == F.lit(year))
    newest = F.max(F.struct("ctime", "path", "file_id"))
    return (
        files.groupBy("farm_id", "year")
        .agg(newest.alias("chosen"), F.count(F.lit(1)).alias("n_complete"))
        .select(
            "farm_id",
            "year",
            F.col("chosen.file_id").alias("file_id"),
            F.col("chosen.path").alias("path"),
            F.col("chosen.ctime").alias("ctime"),
            "n_complete",
        )
    )
