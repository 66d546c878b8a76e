"""Keep the status table current as exports land and readings arrive.

One streaming query reads two sources, the landing listing and the reading feed. The feed is
kept as rain per station and day in the stream's state, so a batch brings the totals that its
readings changed, and no refresh reads old readings again. Farms with a new export get their
governing treatments from the log anew; these farms and those whose station's rain changed get
a new status. A batch of readings alone never reads the log.

Governing treatments and status are kept as versions per farm: a batch appends rows of the
farms whose rows differ, lists these farms, and notes in an audit table what changed them. The
current table takes each farm's rows from the last batch that lists it, so other farms are never
rewritten. Every table is a ``BatchLog``, so a replayed batch adds nothing and a restart ends at
the same table. Now and then, what the batches amount to is written as a snapshot.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.functions import naive_timestamp
from sprayguard.operators import catalogs, status, treatments
from sprayguard.operators.rain import bucket_part, time_of_day_seconds
from sprayguard.operators.refresh_history import changes_by_farm
from sprayguard.settings import Settings
from sprayguard.sources.exports import current_exports
from sprayguard.sources.io import BatchLog, materialize
from sprayguard.streaming.ingest import landed_files
from sprayguard.streaming.rain_daily import bucket_rain, newest_versions, reading_stream

EXPORT_COLUMNS = ("file_id", "farm_id", "path", "size_bytes", "ctime")
BUCKET = ("station_id", "day", "part")
RAIN_COLUMNS = (*BUCKET, "rain", "n_values", "n_any")
# Folders of a table that a refresh opens at most.
OPEN_BATCHES = 20


class StatusRefresh:
    """The incremental status job over a work folder.

    ``log_rows`` are the decoded rows of every export (``file_id`` plus the log columns),
    ``farms`` and the three catalogs are static tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        log_rows: DataFrame,
        farms: DataFrame,
        rainfastness: DataFrame,
        variety_classes: DataFrame,
        interval_rules: DataFrame,
        settings: Settings,
    ):
        self.spark = spark
        self.work = work_dir
        self.log_rows = log_rows
        self.farms = farms.select("farm_id", "station_id")
        self.settings = settings
        catalogs.require_unique_keys(catalogs.catalog_key_check(rainfastness, variety_classes, interval_rules, settings))
        self.rain_lookup = catalogs.rainfastness_lookup(rainfastness, settings.factor)
        self.intervals = catalogs.interval_lookup(interval_rules, variety_classes, settings.current_season, settings)

    def log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, os.path.join(self.work, name))

    def events(self, listing: DataFrame, readings: DataFrame) -> DataFrame:
        """New exports, and the rain totals that new readings changed.

        Every rain range starts in the year and ends at ``as_of``, so other readings are never needed.
        """
        year_start = naive_timestamp(dt.datetime(self.settings.year, 1, 1))
        readings = readings.where((F.col("ts") >= year_start) & (F.col("ts") < naive_timestamp(self.settings.as_of)))
        cut = time_of_day_seconds(self.settings.as_of)
        rain = bucket_rain(readings, F.to_date("ts").alias("day"), bucket_part(F.col("ts"), cut).alias("part"))
        return listing.select(*EXPORT_COLUMNS).unionByName(rain, allowMissingColumns=True)

    def _by_farm(self, name: str, before: int | None = None) -> DataFrame | None:
        """Each farm's rows of a versioned table, from the last batch (``before`` another) that lists the farm."""
        farms, rows = self.log(f"{name}_farms").read(), self.log(name).read()
        if farms is None or rows is None:
            return None
        if before is not None:
            farms = farms.where(F.col("batch_id") < before)
        latest = farms.groupBy("farm_id").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["farm_id", "batch_id"], "left_semi").drop("batch_id")

    def _write_by_farm(self, name: str, rows: DataFrame, farms: DataFrame, batch_id: int) -> None:
        self.log(name).write(rows, batch_id)
        self.log(f"{name}_farms").write(farms, batch_id)

    def _compact(self) -> None:
        """Snapshots of tables with many batches; a farm's latest rows are all that readers need."""
        self.log("listing").compact(after=OPEN_BATCHES)
        self.log("changes").compact(after=OPEN_BATCHES)
        self.log("rain").compact(lambda rows: newest_versions(rows, list(BUCKET)), after=OPEN_BATCHES)
        for name in ("governing", "status"):
            latest = self.log(f"{name}_farms").read().groupBy("farm_id").agg(F.max("batch_id").alias("batch_id"))
            self.log(name).compact(lambda rows, latest=latest: rows.join(latest, ["farm_id", "batch_id"], "left_semi"), after=OPEN_BATCHES)
            self.log(f"{name}_farms").compact(lambda _, latest=latest: latest, after=OPEN_BATCHES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.count()  # the stream's state is only complete once every partition was computed
        files = batch.where(F.col("file_id").isNotNull()).select(*EXPORT_COLUMNS)
        rain = batch.where(F.col("file_id").isNull()).select(*RAIN_COLUMNS)
        self.log("listing").write(files, batch_id)
        self.log("rain").write(rain, batch_id)
        exported = files.select("farm_id").distinct()
        if has_exports := not exported.isEmpty() or batch_id == 0:
            self._write_by_farm("governing", self._governing(exported), exported, batch_id)
        if not self.log("changes").has(batch_id):
            self._replace_status(exported if has_exports else None, rain.select("station_id").distinct(), batch_id)
        self._compact()
        batch.unpersist()

    def _replace_status(self, exported: DataFrame | None, stations: DataFrame, batch_id: int) -> None:
        """Write new rows for the farms whose status differs, and why it does."""
        touched = self.farms.join(stations, "station_id").select("farm_id")
        touched = materialize((touched if exported is None else touched.union(exported)).distinct(), "touched_farms")
        new = materialize(self._status(touched), "touched_status")
        old = self._by_farm("status", before=batch_id)
        old = new.limit(0) if old is None else old.join(touched, "farm_id", "left_semi")
        row = F.struct(*(name for name in status.STATUS_COLUMNS if name not in status.CELL))
        state = lambda rows, *names: rows.select(*status.CELL, *(row.alias(name) for name in names))
        if exported is None:
            states = state(old, "old", "exported")
        else:  # what the exports alone change, with the rain of earlier batches
            others = old.join(exported, "farm_id", "left_anti")
            after_exports = self._status(exported, before=batch_id).unionByName(others)
            states = state(old, "old").unionByName(state(after_exports, "exported"), allowMissingColumns=True)
        states = states.unionByName(state(new, "new"), allowMissingColumns=True)
        changes = materialize(changes_by_farm(states), "changed_farms")
        self._write_by_farm("status", new.join(changes, "farm_id", "left_semi"), changes.select("farm_id"), batch_id)
        self.log("changes").write(changes, batch_id)

    def _governing(self, exported: DataFrame) -> DataFrame:
        """Governing treatments of the given farms, from the newest of all their exports so far."""
        listing = self.log("listing").read().join(exported, "farm_id", "left_semi")
        newest = current_exports(listing, self.settings.year).select("file_id", "farm_id")
        log = self.log_rows.join(catalogs.bounded_broadcast(newest), "file_id")
        last = treatments.last_application(treatments.dated_rows(log, self.settings), self.settings)
        return status.governing_treatment(last, self.rain_lookup, self.intervals, self.settings)

    def _status(self, touched: DataFrame, before: int | None = None) -> DataFrame:
        """The status of the given farms, from their governing treatments and the rain totals so far."""
        farms = self.farms.join(touched, "farm_id", "left_semi")
        stations = farms.where(F.col("station_id").isNotNull()).select("station_id").distinct()
        versions = self.log("rain").read().join(stations, "station_id", "left_semi")
        if before is not None:
            versions = versions.where(F.col("batch_id") < before)
        governing = self._by_farm("governing").join(touched, "farm_id", "left_semi")
        totals = newest_versions(versions, list(BUCKET)).select(*RAIN_COLUMNS)
        return status.protection_status(governing, farms, None, self.settings, totals)

    def start(self, listing: DataFrame, readings: DataFrame, available_now: bool = True):
        writer = self.events(listing, readings).writeStream.foreachBatch(self.process).outputMode("update").option(
            "checkpointLocation", os.path.join(self.work, "checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def status_table(self) -> DataFrame:
        """The current status; an error before the first batch."""
        current = self._by_farm("status")
        if current is None:
            raise ValueError("no batch has been processed yet")
        return current.select(*status.STATUS_COLUMNS)

    def changes(self) -> DataFrame:
        """The audit table: per batch, the farms whose status changed, and whether exports or readings did it."""
        return self.log("changes").read().select("batch_id", "farm_id", "new_export", "new_readings", "n_changed")


def refresh_status(
    spark: SparkSession,
    work_dir: str,
    listing_dir: str,
    listing_glob: str,
    readings_dir: str,
    readings_glob: str,
    log_rows: DataFrame,
    farms: DataFrame,
    rainfastness: DataFrame,
    variety_classes: DataFrame,
    interval_rules: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Run the refresh over everything available now and return the status table."""
    job = StatusRefresh(spark, work_dir, log_rows, farms, rainfastness, variety_classes, interval_rules, settings)
    listing = landed_files(spark, listing_dir, listing_glob)
    readings = reading_stream(spark, readings_dir, readings_glob)
    job.start(listing, readings).awaitTermination()
    return job.status_table()
