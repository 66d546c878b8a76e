"""The protection pipeline, from landed tables to status, overview and reports.

``ProtectionPlan`` builds each intermediate once, lazily, so a job that needs several
of them shares one logical plan and Spark can reuse the exchanges between them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.functions import naive_timestamp
from sprayguard.operators import catalogs, overview, status, treatments, weather
from sprayguard.sources.io import materialize, write_table
from sprayguard.settings import Settings
from sprayguard.sources.tables import OrchardTables


class ProtectionPlan:
    def __init__(self, spark: SparkSession, base_dir: str, settings: Settings | None = None):
        self.spark = spark
        self.settings = settings or Settings()
        self.tables = OrchardTables(spark, base_dir)
        self._validated = False

    def validate_catalogs(self) -> None:
        """Fail on duplicate catalog keys before any lookup is used (one small action)."""
        if not self._validated:
            catalogs.require_unique_keys(self.catalog_key_check)
            self._validated = True

    @cached_property
    def catalog_key_check(self) -> DataFrame:
        t = self.tables
        return catalogs.catalog_key_check(t.rainfastness(), t.variety_classes(), t.interval_rules(), self.settings)

    @cached_property
    def rain_lookup(self) -> DataFrame:
        self.validate_catalogs()
        return catalogs.rainfastness_lookup(self.tables.rainfastness(), self.settings.factor)

    def intervals_for(self, season: str) -> DataFrame:
        self.validate_catalogs()
        t = self.tables
        return catalogs.interval_lookup(t.interval_rules(), t.variety_classes(), season, self.settings)

    @cached_property
    def intervals(self) -> DataFrame:
        return self.intervals_for(self.settings.current_season)

    @cached_property
    def log(self) -> DataFrame:
        """Every row of the current exports, parsed and judged."""
        rows = treatments.current_log_rows(self.tables.spray_log(), self.tables.export_files(), self.settings.year)
        return treatments.judged_rows(rows, self.settings)

    def write_log(self) -> None:
        """Write the judged log in one pass, unusable rows in folders of their own.

        Steps that are built after this read what was written instead of parsing the log again.
        """
        self.log = write_table(self.log, "treatment_log", partition_by=["reject_reason"])

    @cached_property
    def treatments(self) -> DataFrame:
        return treatments.by_reason(self.log)

    @cached_property
    def rejects(self) -> DataFrame:
        return treatments.rejected(self.log)

    @cached_property
    def last(self) -> DataFrame:
        return treatments.last_application(self.treatments, self.settings)

    @cached_property
    def governing(self) -> DataFrame:
        return materialize(
            status.governing_treatment(self.last, self.rain_lookup, self.intervals, self.settings), "governing"
        )

    @cached_property
    def series(self) -> DataFrame:
        return weather.weather_series(self.tables.rain_readings())

    @cached_property
    def season_readings(self) -> DataFrame:
        """Deliveries of readings from the start of the status year on.

        Every rain range of the status, the replay and the exposure starts at a treatment
        date in that year, so earlier readings are never needed. The bound is on the
        grouping key, so Catalyst pushes it into the scan and older files are skipped.
        """
        start = naive_timestamp(dt.datetime(self.settings.year, 1, 1))
        return self.tables.rain_readings().where(F.col("ts") >= start)

    @cached_property
    def season_series(self) -> DataFrame:
        """The cleaned series from the start of the status year on."""
        return weather.weather_series(self.season_readings)

    @cached_property
    def demand(self) -> DataFrame:
        return status.weather_demand(self.governing, self.tables.farm_stations())

    @cached_property
    def status(self) -> DataFrame:
        return materialize(
            status.protection_status(self.governing, self.tables.farm_stations(), self.season_series, self.settings), "protection_status"
        )

    @cached_property
    def cells(self) -> DataFrame:
        return overview.overview_cells(self.status)

    @cached_property
    def available(self) -> DataFrame:
        return overview.available_metrics(self.status)
