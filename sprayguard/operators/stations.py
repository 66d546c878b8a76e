"""Station exports and stored monthly weather pages: parsing, tidying and daily totals."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprayguard.functions import decimal_comma, parse_station_time, station_file_key, thousands_decimal
from sprayguard.operators.weather import RAIN_DECIMAL, rain_decimal

EXPORT_PREFIX = "wet_"
# Columns of a station export that are not measurements (after the prefix is stripped).
EXPORT_TEXT_COLUMNS = ("data", "ora", "status", "wst_codice")
# Columns dropped from a tidied export.
EXPORT_DROPPED = ("data", "ora", "status", "t_2m_min", "t_2m_max", "luftfeucht_min", "luftfeucht_max", "v_wind_max")
# Measurements written in tenths: rain and every column starting with these prefixes.
TENTHS_COLUMN = "niederschl"
TENTHS_PREFIXES = ("bt_", "t_", "tf_", "tt_")

# Monthly weather pages: the table, its rows and its cells.
PAGE_TABLE_PATTERN = r'(?s)<table[^>]*class="searchResults maintable"[^>]*>(.*?)</table>'
PAGE_ROW_PATTERN = r"(?s)<tr[^>]*>(.*?)</tr>"
PAGE_CELL_PATTERN = r"(?s)<t[hd][^>]*>(.*?)</t[hd]>"
# Page column headers and our names for them; 'Windricht.' stays text.
PAGE_COLUMNS = (
    ("T. min", "t_min"),
    ("T. max", "t_max"),
    ("T. mittel", "t_mean"),
    ("Rel. F.", "rel_humidity"),
    ("Nied.", "rain_mm"),
    ("Globalstr.", "radiation"),
    ("Windricht.", "wind_dir"),
    ("Windg.", "wind_speed"),
)
PAGE_DAY_HEADER = "Tag"
PAGE_TEXT_HEADERS = ("Windricht.",)


def _is_tenths(name: str) -> bool:
    return name == TENTHS_COLUMN or name.startswith(TENTHS_PREFIXES)


def parsed_station_export(station_exports: DataFrame, stations: DataFrame) -> DataFrame:
    """Typed station export rows: timestamp, station code, station id and every measurement.

    Measurements are the open set of prefixed columns that are not text; decimal commas
    are read and tenths are scaled. Nothing is dropped yet.
    """
    prefixed = [c for c in station_exports.columns if c.startswith(EXPORT_PREFIX)]
    stripped = {c: c[len(EXPORT_PREFIX):] for c in prefixed}
    measures = []
    for raw, name in stripped.items():
        if name in EXPORT_TEXT_COLUMNS:
            continue
        value = decimal_comma(F.col(raw))
        if _is_tenths(name):
            value = value / F.lit(10.0)
        measures.append(value.alias(name))
    keys = stations.select(station_file_key(F.col("station_name")).alias("file_name"), "station_id").groupBy(
        "file_name"
    ).agg(F.min("station_id").alias("station_id"))
    rows = station_exports.select(
        "file_name",
        parse_station_time(F.col(EXPORT_PREFIX + "data"), F.col(EXPORT_PREFIX + "ora")).alias("datetime"),
        F.col(EXPORT_PREFIX + "wst_codice").alias("wst_codice"),
        *measures,
    )
    return rows.join(keys, "file_name", "left").drop("file_name")


def tidy_station_export(parsed: DataFrame) -> DataFrame:
    """Drop the extreme-value columns and any column without a single value.

    Finding the empty columns takes one aggregate row of counts; the kept columns come
    after ``datetime, wst_codice, station_id`` in name order.
    """
    lead = ["datetime", "wst_codice", "station_id"]
    rest = sorted(c for c in parsed.columns if c not in lead and c not in EXPORT_DROPPED)
    counts = parsed.agg(*[F.count(c).alias(c) for c in rest]).first()
    kept = [c for c in rest if counts[c] > 0]
    return parsed.select(*lead, *kept)


def _optional(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("double")


def station_daily_weather(parsed: DataFrame) -> DataFrame:
    """Daily rain, temperature range and mean humidity per station code."""
    return (
        parsed.where(F.col("datetime").isNotNull())
        .groupBy("wst_codice", F.to_date("datetime").alias("day"))
        .agg(
            F.sum(_optional(parsed, "niederschl")).alias("rain_mm"),
            F.min(_optional(parsed, "t_2m")).alias("t_min"),
            F.max(_optional(parsed, "t_2m")).alias("t_max"),
            F.avg(_optional(parsed, "luftfeucht")).alias("humidity"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def _cell(cells, header, name: str):
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.trim(F.element_at(cells, pos.cast("int"))))


def weather_page_rows(pages: DataFrame) -> DataFrame:
    """Daily rows of the stored monthly pages.

    The second table row names the columns; the first three rows are title, header and
    units and the last one holds the sums. Pages without the table give no rows.
    """
    table = F.regexp_extract(F.col("html"), PAGE_TABLE_PATTERN, 1)
    with_rows = pages.select(
        "page_id", "station_id", "jahr", "monat", "fetched_at",
        F.regexp_extract_all(table, F.lit(PAGE_ROW_PATTERN), 1).alias("rows"),
    ).where(F.size("rows") > 0)
    header = F.transform(
        F.regexp_extract_all(F.col("rows")[1], F.lit(PAGE_CELL_PATTERN), 1), lambda c: F.trim(c)
    )
    exploded = with_rows.select(
        "page_id", "station_id", "jahr", "monat", "fetched_at",
        header.alias("header"),
        F.size("rows").alias("n_rows"),
        F.posexplode("rows").alias("pos", "row"),
    ).where((F.col("pos") >= 3) & (F.col("pos") < F.col("n_rows") - 1))
    cells = F.regexp_extract_all(F.col("row"), F.lit(PAGE_CELL_PATTERN), 1)
    with_cells = exploded.select("page_id", "station_id", "jahr", "monat", "fetched_at", "header", cells.alias("cells"))
    hdr, cl = F.col("header"), F.col("cells")
    day_num = _cell(cl, hdr, PAGE_DAY_HEADER).try_cast("int")
    day = F.try_to_date(F.format_string("%d-%d-%d", F.col("jahr"), F.col("monat"), day_num), "yyyy-M-d")
    values = []
    for header_name, name in PAGE_COLUMNS:
        text = _cell(cl, hdr, header_name)
        if header_name in PAGE_TEXT_HEADERS:
            values.append(F.when(~text.isin("", "-"), text).alias(name))
        else:
            values.append(thousands_decimal(text).alias(name))
    return with_cells.select("page_id", "station_id", day.alias("day"), *values, "fetched_at")


def newest_page_rain(page_rows: DataFrame) -> DataFrame:
    """Daily rain of the page that was stored last for a station and day."""
    newest = F.max(F.struct("fetched_at", "page_id", "rain_mm"))
    return page_rows.groupBy("station_id", "day").agg(newest.alias("p")).select(
        "station_id", "day", F.col("p.rain_mm").alias("page_rain")
    )


def rain_source_comparison(page_rows: DataFrame, export_daily: DataFrame) -> DataFrame:
    """Daily rain from the newest stored page against the station export's daily total."""
    exports = export_daily.select(F.col("wst_codice").alias("station_id"), "day", F.col("rain_mm").alias("export_rain"))
    return newest_page_rain(page_rows).join(exports, ["station_id", "day"]).select(
        "station_id", "day", "page_rain", "export_rain", (F.col("export_rain") - F.col("page_rain")).alias("diff")
    )


def _hourly_rain(rows: DataFrame, station: str, time: str, rain, name: str) -> DataFrame:
    known = rows.select(
        F.col(station).alias("station_id"),
        F.to_date(time).alias("day"),
        F.hour(time).alias("hour"),
        rain_decimal(rain).alias(name),
    )
    return known.where(F.col("day").isNotNull() & F.col(name).isNotNull())


def combined_daily_rain(series: DataFrame, parsed_exports: DataFrame, page_rows: DataFrame) -> DataFrame:
    """One daily rain series per station from the feed, the station exports and the stored pages.

    Each clock hour takes the feed's rain, or the station export's where the feed has none. A
    day with all 24 hours is their sum ('hourly'); any other takes the page's value ('page') or,
    failing that, the sum of the hours there are ('partial').
    """
    feed = _hourly_rain(series, "station_id", "ts", F.col("rain_mm"), "feed")
    export = _hourly_rain(parsed_exports, "wst_codice", "datetime", _optional(parsed_exports, "niederschl"), "export")
    hours = feed.unionByName(export, allowMissingColumns=True).groupBy("station_id", "day", "hour").agg(
        F.coalesce(F.sum("feed"), F.sum("export")).alias("rain")
    )
    days = hours.groupBy("station_id", "day").agg(F.sum("rain").alias("rain"), F.count(F.lit(1)).cast("int").alias("hours"))
    pages = newest_page_rain(page_rows.where(F.col("day").isNotNull())).where(F.col("page_rain").isNotNull())
    full = F.coalesce(F.col("hours") == 24, F.lit(False))
    by_page = F.col("page_rain").isNotNull()
    return days.join(pages, ["station_id", "day"], "full").select(
        "station_id",
        "day",
        F.when(~full & by_page, rain_decimal(F.col("page_rain"))).otherwise(F.col("rain")).cast(RAIN_DECIMAL).alias("rain_mm"),
        F.coalesce("hours", F.lit(0)).alias("n_hours"),
        F.when(full, F.lit("hourly")).when(by_page, F.lit("page")).otherwise(F.lit("partial")).alias("source"),
    )


def union_batches(frames: list[DataFrame], order_by: list[str] | None = None) -> DataFrame:
    """Stack batches of weather rows (say, one per month) by column name.

    Duplicates are kept and a column missing from a batch becomes NULL. With
    ``order_by``, rows are sorted within each partition only: a union needs no shuffle,
    and a global sort of every row would add one.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.sortWithinPartitions(*order_by) if order_by else out


