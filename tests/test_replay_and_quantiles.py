"""Checks against brute-force versions: the day-by-day replay and the rain quantiles."""

import datetime as dt
import math

from pyspark.sql import functions as F

from sprayguard.operators import overview as O
from sprayguard.operators import status as S
from sprayguard.operators import treatments as T
from sprayguard.operators.weather import rain_intensity_quantiles, weather_series
from sprayguard.plans import jobs
from sprayguard.plans.protection import ProtectionPlan
from sprayguard.settings import Settings
from sprayguard.sources.tables import OrchardTables


def test_replay_equals_status_rerun_per_day(spark, small_dir):
    days = [dt.date(2025, 6, 29), dt.date(2025, 6, 30), dt.date(2025, 7, 1), dt.date(2025, 7, 2)]
    replay = jobs.status_timeline(spark, small_dir, Settings(timeline_first_day=days[0], timeline_last_day=days[-1]))
    replay = replay.cache()
    for day in days:
        s = Settings(as_of=dt.datetime(day.year, day.month, day.day, 12))
        plan = ProtectionPlan(spark, small_dir, s)
        last = T.last_application(plan.treatments.where(F.col("treated_on") <= F.lit(day)), s)
        governing = S.governing_treatment(last, plan.rain_lookup, plan.intervals, s)
        status = S.protection_status(governing, plan.tables.farm_stations(), plan.series, s)
        expected = status.select(
            *S.CELL, "product", "treated_on",
            O.metric_level(O.METRICS[0]).alias("days_level"), O.metric_level(O.METRICS[1]).alias("rain_level"),
        )
        got = replay.where(F.col("day") == F.lit(day)).drop("day")
        assert got.exceptAll(expected).count() == 0
        assert expected.exceptAll(got).count() == 0


def test_quantiles_within_rank_bound(spark, small_dir):
    series = weather_series(OrchardTables(spark, small_dir).rain_readings())
    approx = {(r.station_id, r.month): r for r in rain_intensity_quantiles(series).collect()}
    wet = series.where("rain_mm > 0").select("station_id", F.date_format("ts", "yyyy-MM").alias("month"), "rain_mm")
    groups = {}
    for r in wet.collect():
        groups.setdefault((r.station_id, r.month), []).append(r.rain_mm)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.n_wet == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (key, q, got)
            assert min(abs(rk - q * n) for rk in ranks) <= max(1.0, math.ceil(0.01 * n)), (key, q)
