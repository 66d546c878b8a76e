"""Column functions and single-table rules on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprayguard.functions import (
    day_month_year,
    days_between,
    decimal_comma,
    field_of,
    html_escape,
    override_reason,
    parse_station_time,
    parsed_in_year,
    planting_year_of,
    round_trips,
    season_of,
    station_file_key,
    thousands_decimal,
    variety_of,
)
from sprayguard.settings import REASON_OVERRIDES


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first().out


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/05/2025", dt.date(2025, 5, 5)),
        ("5/5/2025", dt.date(2025, 5, 5)),
        ("31/02/2025", None),
        ("2025-05-05", None),
        ("5/5/25", None),
        (" 5/5/2025", None),
        (None, None),
    ],
)
def test_day_month_year(spark, text, expected):
    assert one(spark, day_month_year(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text, valid", [("01.05.2025", True), ("1.5.2025", False), ("31.02.2025", False), (None, False)]
)
def test_round_trip_validation(spark, text, valid):
    assert one(spark, round_trips(F.col("v"), "dd.MM.yyyy"), text) is valid


@pytest.mark.parametrize(
    "plot, field, variety, year",
    [
        ("Hofwiese Gala 2015", "Hofwiese", "Gala", 2015),
        ("A B C 2001 D 2009", "A", "B C 2001 D", 2009),
        ("Junganlage", "Junganlage", None, None),
        ("Obere Wiese Gala 2015", "Obere", "Wiese Gala", 2015),
        ("Hof  Gala 2015", "Hof", " Gala", 2015),
        ("Hof Gala", "Hof", None, None),
    ],
)
def test_plot_parsing(spark, plot, field, variety, year):
    row = spark.createDataFrame([(plot,)], "v string").select(
        field_of(F.col("v")).alias("f"), variety_of(F.col("v")).alias("s"), planting_year_of(F.col("v")).alias("y")
    ).first()
    assert (row.f, row.s, row.y) == (field, variety, year)


@pytest.mark.parametrize(
    "product, reason, expected",
    [
        ("EPSO Top", "Apfelschorf, Apfelmehltau", "Bittersalz"),
        ("EPSO Top", None, "Bittersalz"),
        ("YaraVita STOPIT", "Blattdüngung", "Ca-Düngung"),
        ("ATS", "Blattdüngung", "Chemisches Ausdünnen"),
        ("ATS ", "Blattdüngung", "Blattdüngung"),
        ("Kontakt", "Apfelschorf", "Apfelschorf"),
    ],
)
def test_reason_override(spark, product, reason, expected):
    df = spark.createDataFrame([(product, reason)], "p string, r string")
    assert df.select(override_reason(F.col("p"), F.col("r"), REASON_OVERRIDES).alias("o")).first().o == expected


def test_days_between_is_negative_for_later_days(spark):
    as_of = dt.datetime(2025, 5, 20, 12, 0)
    assert one(spark, days_between(as_of, F.col("v")), dt.date(2025, 5, 21), "v date") == -1
    assert one(spark, days_between(as_of, F.col("v")), dt.date(2025, 5, 20), "v date") == 0


def test_season_boundary(spark):
    assert one(spark, season_of(F.col("v")), dt.date(2025, 6, 30), "v date") == "Vorblüte"
    assert one(spark, season_of(F.col("v")), dt.date(2025, 7, 1), "v date") == "Sommer"


@pytest.mark.parametrize(
    "time_text, expected",
    [("00:13:05", dt.datetime(2025, 4, 1, 13, 5, 0)), ("13:05:00", dt.datetime(2025, 4, 1, 5, 0, 13)), ("13:30:00", None)],
)
def test_station_time_is_second_hour_minute(spark, time_text, expected):
    df = spark.createDataFrame([("2025-04-01", time_text)], "d string, t string")
    assert df.select(parse_station_time(F.col("d"), F.col("t")).alias("ts")).first().ts == expected


def test_number_formats(spark):
    assert one(spark, decimal_comma(F.col("v")), "81,5") == 81.5
    assert one(spark, decimal_comma(F.col("v")), "") is None
    assert one(spark, thousands_decimal(F.col("v")), "5.432,1") == 5432.1
    assert one(spark, thousands_decimal(F.col("v")), "-") is None


def test_station_file_key_and_escape(spark):
    assert one(spark, station_file_key(F.col("v")), "Kircha 201") == "Kircha_201.csv"
    assert one(spark, html_escape(F.col("v")), "A<B & \"C\"") == "A&lt;B &amp; &quot;C&quot;"


@pytest.mark.parametrize(
    "text, expected",
    [("31/12/2025", True), ("1/1/2025", True), ("01/01/2024", False), ("31/02/2025", False),
     ("2025-05-01", False), (None, False), ("1/1/12025", False), ("5/5/2025 ", False)],
)
def test_parsed_in_year(spark, text, expected):
    day = day_month_year(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(parsed_in_year(F.col("t"), day, 2025).alias("v")).first()
    assert bool(row.v) is expected
