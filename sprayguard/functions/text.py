"""Text column functions for plots, products, reasons and numbers written as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variety: from the first space to the last space that is followed by four digits.
VARIETY_PATTERN = r" (.+) [0-9]{4}"
# Planting year: the four digits after the last space that is followed by four digits.
PLANTING_YEAR_PATTERN = r"^.* ([0-9]{4})"


def apply_aliases(plot: Column, aliases: Sequence[tuple[str, str]]) -> Column:
    """Replace every literal occurrence of each alias by its canonical plot name."""
    for old, new in aliases:
        plot = F.replace(plot, F.lit(old), F.lit(new))
    return plot


def field_of(plot: Column) -> Column:
    """Field: plot text before its first space, or the whole text without a space."""
    return F.substring_index(plot, " ", 1)


def variety_of(plot: Column) -> Column:
    """Variety: text between the first space and the last ' dddd' group; NULL if none."""
    return F.nullif(F.regexp_extract(plot, VARIETY_PATTERN, 1), F.lit(""))


def planting_year_of(plot: Column) -> Column:
    """Planting year: the digits of the last ' dddd' group, as int; NULL if none."""
    return F.nullif(F.regexp_extract(plot, PLANTING_YEAR_PATTERN, 1), F.lit("")).cast("int")


def override_reason(product: Column, reason: Column, overrides: Sequence[tuple[Sequence[str], str]]) -> Column:
    """Replace the whole reason text when the lower-cased product matches an override."""
    lowered = F.lower(product)
    out = reason
    for names, new_reason in overrides:
        out = F.when(lowered.isin(list(names)), F.lit(new_reason)).otherwise(out)
    return out


def decimal_comma(text: Column) -> Column:
    """A number written with a decimal comma, as double; empty or unreadable text is NULL."""
    return F.replace(text, F.lit(","), F.lit(".")).try_cast("double")


def thousands_decimal(text: Column) -> Column:
    """A number with '.' thousands and ',' decimals ('5.432,1'); '-' or empty is NULL."""
    cleaned = F.replace(F.replace(F.trim(text), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return cleaned.try_cast("double")


def station_file_key(station_name: Column) -> Column:
    """Export file name of a station: spaces become '_' and '.csv' is appended."""
    return F.concat(F.replace(station_name, F.lit(" "), F.lit("_")), F.lit(".csv"))


def html_escape(text: Column) -> Column:
    """Escape text for HTML element content and attribute values."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
