"""Local wall times mean the same whatever zones Python and the session are in."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from sprayguard.functions import naive_timestamp, parse_station_time
from sprayguard.operators.rain import bucket_part, time_of_day_seconds


@pytest.fixture(params=[("Europe/Berlin", "UTC"), ("UTC", "Europe/Berlin")])
def zones(request, spark):
    python, session = request.param
    before, zone = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    os.environ["TZ"] = python
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", session)
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_reporting_time_and_station_times_keep_their_wall_time(spark, zones):
    as_of = dt.datetime(2025, 3, 30, 2, 30, 0, 500_000)
    row = spark.range(1).select(
        naive_timestamp(as_of).cast("string").alias("as_of"),
        parse_station_time(F.lit("2025-03-30"), F.lit("00:02:30")).cast("string").alias("station"),
    ).first()
    assert row.as_of == "2025-03-30 02:30:00.5"
    assert row.station == "2025-03-30 02:30:00"


def test_readings_before_a_fraction_of_a_second_count(spark):
    cut = time_of_day_seconds(dt.datetime(2025, 5, 1, 12, 0, 0, 500_000))
    at = lambda text: bucket_part(F.lit(text).cast("timestamp_ntz"), cut)
    row = spark.range(1).select(at("2025-05-01 12:00:00"), at("2025-05-01 12:00:00.5")).first()
    assert tuple(row) == (0, 1)
