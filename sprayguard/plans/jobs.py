"""One job per result table. Each takes a session and the folder of input tables.

Jobs that produce a table other jobs build on (normalised treatments, the cleaned rain
series, the status table, the reports) write it to the run's work folder, under the
shared checkpoint folder, and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprayguard.operators import catalogs, history, overview, stations, status, treatments, weather
from sprayguard.sources import log_csv
from sprayguard.sources.io import stream_source, write_table
from sprayguard.plans.protection import ProtectionPlan
from sprayguard.settings import Settings
from sprayguard.sources.exports import current_exports as choose_current_exports
from sprayguard.sources.tables import OrchardTables

def _plan(spark: SparkSession, base_dir: str, settings: Settings | None) -> ProtectionPlan:
    return ProtectionPlan(spark, base_dir, settings)

# Treatment log

def current_exports(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Newest complete export per farm and year in the landing listing."""
    return choose_current_exports(OrchardTables(spark, base_dir).export_files())

def treatment_rows(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Normalised treatment rows of the current exports, from the log written as a table.

    Unusable rows are kept in that table, apart, so they are quarantined rather than lost.
    """
    plan = _plan(spark, base_dir, settings)
    plan.write_log()
    return plan.treatments

def treatment_rejects(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Current-export rows that cannot be used, with the reason."""
    return _plan(spark, base_dir, settings).rejects

def last_application(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Latest date per farm, field, variety, product and tracked reason."""
    return _plan(spark, base_dir, settings).last

def reason_vocabulary(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Every reason text after splitting, with counts and whether it is tracked."""
    plan = _plan(spark, base_dir, settings)
    return treatments.reason_vocabulary(plan.treatments, plan.settings)

def plot_registry(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Every plot of every farm with field, variety, planting year and treatment span."""
    return treatments.plot_registry(_plan(spark, base_dir, settings).treatments)

def application_counts(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Applications per farm, field, variety, reason and month."""
    return treatments.application_counts(_plan(spark, base_dir, settings).treatments)

def product_amounts(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Total applied amount per product, unit and month over the current exports."""
    plan = _plan(spark, base_dir, settings)
    return treatments.product_amounts(plan.tables.spray_log(), plan.tables.export_files(), plan.settings)

def date_text_check(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Date texts of the log that do not round-trip through the strict date format."""
    s = settings or Settings()
    return treatments.date_text_check(OrchardTables(spark, base_dir).spray_log(), s.date_format)

def empty_year_notice(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Farms that get a 'no entries for this year' notice instead of a report."""
    plan = _plan(spark, base_dir, settings)
    return treatments.empty_year_notice(plan.tables.farm_stations(), plan.treatments, plan.settings.year)

def export_quality_summary(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Rows, unusable rows and repeats per complete export file."""
    t = OrchardTables(spark, base_dir)
    return treatments.export_quality_summary(t.spray_log(), t.export_files())

def export_snapshot_diff(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Treatment lines added or removed between consecutive exports of a farm and year."""
    t = OrchardTables(spark, base_dir)
    return treatments.export_snapshot_diff(t.spray_log(), t.export_files())

def csv_log_rows(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Rows of the logs kept as CSV files; malformed lines are written to the same table, apart."""
    parsed = log_csv.parse_log_lines(OrchardTables(spark, base_dir).csv_logs())
    written = write_table(parsed, "csv_log_rows", partition_by=["outcome"])
    return written.where("outcome = 'read'").select(*log_csv.LOG_ROW_COLUMNS)

def treatment_history(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Treatments of all years, written as a table; rows without a valid date are kept in it, apart."""
    t = OrchardTables(spark, base_dir)
    parsed = history.parse_history(t.spray_log(), t.export_files(), log_csv.log_rows(t.csv_logs()), settings or Settings())
    written = write_table(parsed, "treatment_history", partition_by=["outcome"])
    return written.where("outcome = 'kept'").select(*history.HISTORY_COLUMNS)

# Catalogs

def catalog_key_check(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Duplicate keys in the three catalogs."""
    return _plan(spark, base_dir, settings).catalog_key_check

def rainfastness_lookup(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Rain thresholds per product; fails on duplicate catalog keys."""
    return _plan(spark, base_dir, settings).rain_lookup

def interval_rules_long(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """The wide interval catalog in long form, empty cells kept."""
    return catalogs.interval_rules_long(OrchardTables(spark, base_dir).interval_rules())

def interval_lookup(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Interval bounds per product and variety for the season of as_of; fails on duplicate keys."""
    return _plan(spark, base_dir, settings).intervals

def product_name_variants(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Log product names that miss a catalog only by case or surrounding white space."""
    t = OrchardTables(spark, base_dir)
    return catalogs.product_name_variants(t.spray_log(), t.rainfastness(), t.interval_rules())

def variety_without_class(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Treated varieties without a mildew class."""
    plan = _plan(spark, base_dir, settings)
    return catalogs.variety_without_class(plan.treatments, plan.tables.variety_classes())

# Status

def governing_treatment(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """The treatment that currently protects each cell, with thresholds after defaults."""
    return _plan(spark, base_dir, settings).governing

def missing_rainfastness(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Products of tracked treatments without a rain threshold, per farm."""
    plan = _plan(spark, base_dir, settings)
    return status.missing_rainfastness(plan.last, plan.tables.rainfastness())

def missing_intervals(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Products lacking an interval for some variety they were used on, per farm."""
    plan = _plan(spark, base_dir, settings)
    return status.missing_intervals(plan.last, plan.intervals)

def weather_demand(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Governing start dates per station and the earliest one."""
    return _plan(spark, base_dir, settings).demand

def station_window(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Readings each station must supply, from its earliest governing date to as_of."""
    plan = _plan(spark, base_dir, settings)
    return status.station_window(plan.season_series, plan.demand, plan.settings)

def rain_since(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Rain at each station since each governing start date."""
    plan = _plan(spark, base_dir, settings)
    return status.rain_since(plan.season_series, plan.demand, plan.settings)

def protection_status(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """The status table: catalogs validated, rejects quarantined, status written."""
    plan = _plan(spark, base_dir, settings)
    plan.validate_catalogs()
    plan.write_log()
    return plan.status

def farm_weather_coverage(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Farms whose reports lack rain, and why."""
    plan = _plan(spark, base_dir, settings)
    return status.farm_weather_coverage(plan.status, plan.tables.farm_stations(), plan.tables.rain_readings())

def interval_compliance(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """How often each cell exceeded the allowed interval between applications."""
    plan = _plan(spark, base_dir, settings)
    return status.interval_compliance(plan.treatments, plan.intervals, plan.settings)

def application_exposure(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Rain each application received until the next one, or until as_of."""
    plan = _plan(spark, base_dir, settings)
    return status.application_exposure(
        plan.treatments, plan.rain_lookup, plan.tables.farm_stations(), plan.season_series, plan.settings
    )

# Overview

def overview_cells(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Status in long form: amount, thresholds, percent, label and level per metric."""
    return _plan(spark, base_dir, settings).cells

def available_metrics(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Which metrics each farm's report shows."""
    return _plan(spark, base_dir, settings).available

def report_order(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Positions of sections, rows and columns in each farm's report."""
    plan = _plan(spark, base_dir, settings)
    return overview.report_order(plan.cells, plan.available)

def level_summary(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Cells per farm, metric and traffic-light level."""
    return overview.level_summary(_plan(spark, base_dir, settings).cells)

def overdue_fields(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Cells whose days or rain reached a threshold today."""
    return overview.overdue_fields(_plan(spark, base_dir, settings).status)

# Weather feed

def weather_series(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Cleaned hourly rain series (latest delivery wins), written as a table."""
    series = weather.weather_series(OrchardTables(spark, base_dir).rain_readings())
    return write_table(series, "weather_series")

def daily_rain(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Daily rain per station from the cleaned series."""
    return weather.daily_rain(weather.weather_series(OrchardTables(spark, base_dir).rain_readings()))

def farm_monthly_rain(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Monthly rain at each farm through its station."""
    t = OrchardTables(spark, base_dir)
    return weather.farm_monthly_rain(t.farm_stations(), weather.daily_rain(weather.weather_series(t.rain_readings())))

def reading_gaps(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Outages in each station's hourly series."""
    s = settings or Settings()
    series = weather.weather_series(OrchardTables(spark, base_dir).rain_readings())
    return weather.reading_gaps(series, s.min_gap_hours)

def late_readings(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Late deliveries per station and month."""
    s = settings or Settings()
    return weather.late_readings(OrchardTables(spark, base_dir).rain_readings(), s.late_hours)

def reading_corrections(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Readings whose value changed between deliveries."""
    return weather.reading_corrections(OrchardTables(spark, base_dir).rain_readings())

def rain_intensity_quantiles(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Approximate wet-hour rain quantiles per station and month."""
    series = weather.weather_series(OrchardTables(spark, base_dir).rain_readings())
    return weather.rain_intensity_quantiles(series)

def station_coverage_by_farm(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Share of each month's hours with a rain value at the farm's station."""
    plan = _plan(spark, base_dir, settings)
    s = plan.settings
    return weather.station_coverage_by_farm(plan.tables.farm_stations(), plan.season_series, s.year, s.as_of)

# Station exports and pages

def station_export_tidy(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Typed, tidied station export readings with units scaled."""
    t = OrchardTables(spark, base_dir)
    return stations.tidy_station_export(stations.parsed_station_export(t.station_exports(), t.stations()))

def station_daily_weather(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Daily weather per station from the station exports."""
    t = OrchardTables(spark, base_dir)
    return stations.station_daily_weather(stations.parsed_station_export(t.station_exports(), t.stations()))

def weather_page_rows(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Daily rows of the stored monthly weather pages."""
    rows = stations.weather_page_rows(OrchardTables(spark, base_dir).weather_pages())
    return rows.drop("fetched_at")

def rain_source_comparison(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Daily rain from stored pages against station exports."""
    t = OrchardTables(spark, base_dir)
    pages = stations.weather_page_rows(t.weather_pages())
    daily = stations.station_daily_weather(stations.parsed_station_export(t.station_exports(), t.stations()))
    return stations.rain_source_comparison(pages, daily)

def combined_daily_rain(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Daily rain per station, with outages of the feed filled from station exports and pages."""
    t = OrchardTables(spark, base_dir)
    exports = stations.parsed_station_export(t.station_exports(), t.stations())
    pages = stations.weather_page_rows(t.weather_pages())
    return stations.combined_daily_rain(weather.weather_series(t.rain_readings()), exports, pages)



# Reports


def protection_reports(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """One HTML report per farm, written as a table of reports."""
    from sprayguard.operators.reports import render_reports

    plan = _plan(spark, base_dir, settings)
    reports = render_reports(plan.status, plan.settings.as_of, plan.settings.report_subject)
    return write_table(reports, "protection_reports")


def _season_intervals(plan: ProtectionPlan) -> dict[str, DataFrame]:
    from sprayguard.operators.timeline import season_spans

    return {season: plan.intervals_for(season) for season, _, _ in season_spans(plan.settings)}


def status_timeline(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """The status replayed for every day of the configured period, with levels per day."""
    from sprayguard.operators.timeline import status_timeline as replay

    plan = _plan(spark, base_dir, settings)
    farms = plan.tables.farm_stations()
    return replay(plan.treatments, plan.rain_lookup, _season_intervals(plan), farms, plan.season_series, plan.settings)


def report_hindsight(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Traffic lights of past reports that late treatments or rain readings have since changed."""
    from sprayguard.operators.hindsight import report_hindsight as compare

    plan = _plan(spark, base_dir, settings)
    t = plan.tables
    return compare(
        t.spray_log(), t.export_files(), plan.season_readings, t.farm_stations(), plan.rain_lookup, _season_intervals(plan), plan.settings,
    )


def status_incremental_refresh_changes(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Per day, the farms whose status a refresh with that day's arrivals changed, written as an audit table."""
    from sprayguard.operators.refresh_history import refresh_changes

    plan = _plan(spark, base_dir, settings)
    t = plan.tables
    changes = refresh_changes(
        t.spray_log(), t.export_files(), plan.season_readings, t.farm_stations(), plan.rain_lookup, plan.intervals, plan.settings
    )
    return write_table(changes, "status_changes")


# Streams


def landed_export_ingest(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Stream the landing listing into the append-only raw table and return the table."""
    import os

    from sprayguard.session import new_work_dir
    from sprayguard.streaming.ingest import RAW_COLUMNS, ingest_landed_exports, landed_files

    work = new_work_dir(spark, "landed_export_ingest")
    raw = os.path.join(work, "raw_exports")
    files = landed_files(spark, *stream_source(spark, os.path.join(base_dir, "export_files.parquet")))
    log_rows = OrchardTables(spark, base_dir).spray_log().drop("farm_id")
    ingest_landed_exports(files, log_rows, raw, os.path.join(work, "checkpoint")).awaitTermination()
    return spark.read.parquet(raw).select(*RAW_COLUMNS)


def rain_stream_daily(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Stream the reading feed into daily totals with corrections applied, and return them."""
    import os

    from sprayguard.session import new_work_dir
    from sprayguard.streaming.rain_daily import current_daily_rain, reading_stream, start_daily_rain

    work = new_work_dir(spark, "rain_stream_daily")
    out = os.path.join(work, "daily_rain")
    readings = reading_stream(spark, *stream_source(spark, os.path.join(base_dir, "rain_readings.parquet")))
    start_daily_rain(readings, out, os.path.join(work, "checkpoint")).awaitTermination()
    return current_daily_rain(spark, out)


def overview_matrix(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Cell labels in wide form, one column per tracked reason, as sent to a spreadsheet."""
    from sprayguard.operators.reports import overview_matrix as matrix

    plan = _plan(spark, base_dir, settings)
    return matrix(plan.cells, list(plan.settings.tracked_reasons))


def status_incremental_refresh(spark: SparkSession, base_dir: str, settings: Settings | None = None) -> DataFrame:
    """Keep the status table current from the export and reading streams; return the table."""
    from sprayguard.session import new_work_dir
    from sprayguard.streaming.refresh import refresh_status

    s = settings or Settings()
    t = OrchardTables(spark, base_dir)
    return refresh_status(
        spark,
        new_work_dir(spark, "status_incremental_refresh"),
        *stream_source(spark, t.path("export_files")),
        *stream_source(spark, t.path("rain_readings")),
        t.spray_log().drop("farm_id"),
        t.farm_stations(),
        t.rainfastness(),
        t.variety_classes(),
        t.interval_rules(),
        s,
    )
