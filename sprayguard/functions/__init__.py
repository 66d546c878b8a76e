"""Column functions: parsing, text rules and rounding used by the operators."""

from sprayguard.functions.dates import (
    day_month_year,
    days_between,
    naive_timestamp,
    parse_station_time,
    parsed_in_year,
    round_trips,
    season_of,
    wall_clock_text,
)
from sprayguard.functions.text import (
    apply_aliases,
    decimal_comma,
    field_of,
    html_escape,
    override_reason,
    planting_year_of,
    station_file_key,
    thousands_decimal,
    variety_of,
)

__all__ = [
    "apply_aliases",
    "day_month_year",
    "days_between",
    "decimal_comma",
    "field_of",
    "html_escape",
    "override_reason",
    "naive_timestamp",
    "parse_station_time",
    "parsed_in_year",
    "planting_year_of",
    "round_trips",
    "season_of",
    "station_file_key",
    "thousands_decimal",
    "variety_of",
    "wall_clock_text",
]
