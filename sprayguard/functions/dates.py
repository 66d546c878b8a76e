"""Date and time column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprayguard.settings import SPRING_SEASON, SUMMER_SEASON

# Day/month/year with one- or two-digit day and month, '/' separators and a 4-digit year.
DAY_MONTH_YEAR_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Second, hour and minute.
STATION_TIME = r"^(\d{2}):(\d{2}):(\d{2})$"


def day_month_year(text: Column) -> Column:
    """Parse 'd/M/yyyy' text (zero padding optional) into a date; anything else is NULL.

    Impossible dates such as 31/02/2025, ISO dates, two-digit years and surrounding
    spaces all give NULL rather than an error.
    """
    return F.when(text.rlike(DAY_MONTH_YEAR_TEXT), F.try_to_date(text, "d/M/yyyy"))


def parsed_in_year(text: Column, day: Column, year: int) -> Column:
    """Whether ``day``, parsed from ``text`` by :func:`day_month_year`, falls in ``year``.

    Text that parses ends in its four year digits, so the year is read off the text and
    the date is parsed once per row, in the projection, rather than once per bound.
    """
    return (F.substring(text, -4, 4) == F.lit(f"{year:04d}")) & day.isNotNull()


def round_trips(text: Column, fmt: str) -> Column:
    """True only when the text parses under ``fmt`` and formats back to the same text."""
    parsed = F.try_to_date(text, fmt)
    return F.coalesce(F.date_format(parsed, fmt) == text, F.lit(False))


def naive_timestamp(instant: dt.datetime) -> Column:
    """A local wall time as a literal without a zone, whatever zones Python and the session use."""
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(as_of: dt.datetime | dt.date, day: Column) -> Column:
    """Whole days from ``day`` to the date of ``as_of``; negative for later days."""
    as_of_day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return F.datediff(F.lit(as_of_day), day)


def season_of(instant: Column) -> Column:
    """Interval-catalog season of a date or timestamp: January to June is spring."""
    return F.when(F.month(instant) <= 6, F.lit(SPRING_SEASON)).otherwise(F.lit(SUMMER_SEASON))


def parse_station_time(day_text: Column, time_text: Column) -> Column:
    """Join a station export's date and time text into a local timestamp.

    Station exports write the time as second:hour:minute, so '00:13:05' is 13:05:00.
    Unreadable text gives NULL.
    """
    ordered = F.regexp_replace(time_text, STATION_TIME, "$2:$3:$1")
    readable = day_text.rlike(r"^\d{4}-\d{2}-\d{2}$") & time_text.rlike(STATION_TIME)
    return F.when(readable, F.concat(day_text, F.lit(" "), ordered).try_cast("timestamp_ntz"))


def wall_clock_text(as_of: dt.datetime) -> str:
    """Report header time: the local wall time of ``as_of`` to the minute."""
    return as_of.strftime("%Y-%m-%d %H:%M")
