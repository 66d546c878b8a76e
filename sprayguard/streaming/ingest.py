"""Landed exports: each complete export file is ingested once into an append-only raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.sources.exports import COMPLETE_SUFFIX

LISTING_SCHEMA = "file_id bigint, farm_id bigint, path string, size_bytes bigint, ctime timestamp_ntz"
RAW_COLUMNS = (
    "file_id", "path", "ctime", "farm_id", "row_no", "datum", "anlage", "mittel", "grund", "menge", "einheit", "bemerkung",
)


def landed_files(spark: SparkSession, listing_dir: str, listing_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of listing rows of landed files; only complete exports pass.

    Unfinished downloads ('.part', '.crdownload') and other copies never reach the sink.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA).option("pathGlobFilter", listing_glob).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(listing_dir).where(F.col("path").endswith(COMPLETE_SUFFIX))


def ingest_landed_exports(
    files: DataFrame, log_rows: DataFrame, raw_path: str, checkpoint: str, available_now: bool = True
):
    """Append the log rows of each newly landed complete export to the raw table.

    ``log_rows`` holds the decoded rows of every export keyed by ``file_id`` (without a
    farm column; the listing supplies it); each micro-batch's files select theirs with a
    stream-static join by hash, which sorts none of the log. The stream remembers the ids of all files it has taken in, so a file that
    is listed again later, in whatever folder, adds nothing. The Parquet file sink records committed files in its metadata
    log, so a restart neither repeats nor loses a file and readers never see a partial
    batch. Returns the started query.
    """
    once = files.select("file_id", "path", "ctime", "farm_id").dropDuplicates(["file_id"])
    rows = once.hint("shuffle_hash").join(log_rows, "file_id").select(*RAW_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
