"""Landed CSV files: the three product catalogs and the weather stations' exports.

The catalogs are kept by hand as Latin-1 text with a header row: rainfastness and
variety classes comma-separated, the interval rules tab-separated and wide (one column
per mildew class). Their German headers map to the column names the jobs use, so a
catalog read from CSV is interchangeable with the same catalog stored as a table.

Station exports are semicolon-separated with decimal commas. Every column is read as
text, as in the stored exports, and the station operators type and scale them; the file
name comes from the scan's file metadata, so one reader takes a whole folder of stations.

Spark's CSV reader splits large files across tasks and prunes unused columns; nothing
here collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.settings import MILDEW_CLASSES

CATALOG_ENCODING = "ISO-8859-1"

# Catalog headers as written in the CSV files, and the column names the jobs use.
RAINFASTNESS_HEADERS = (("Mittel", "mittel"), ("Regenbestaendigkeit", "regenbestaendigkeit"))
VARIETY_HEADERS = (("Sorte", "sorte"), ("Mehltauanfälligkeit", "mehltauanfaelligkeit"))
INTERVAL_KEY_HEADERS = (("Mittel", "mittel"), ("Jahreszeit", "jahreszeit"), ("Range", "range_type"))

# Text columns of a station export; every other column is a measurement.
STATION_EXPORT_KEYS = ("wet_data", "wet_ora", "wet_wst_codice", "wet_status")


def _read_text_csv(spark: SparkSession, path: str, sep: str, encoding: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _number(name: str):
    """A catalog number as double; an empty cell or unreadable text is NULL."""
    return F.trim(F.col(name)).try_cast("double")


def _column(df: DataFrame, header: str):
    if header not in df.columns:
        raise ValueError(f"catalog file lacks the column {header!r}; it has {df.columns}")
    return F.col(f"`{header}`")


def read_rainfastness_csv(spark: SparkSession, path: str, encoding: str = CATALOG_ENCODING) -> DataFrame:
    """The rainfastness catalog (product, mm of rain withstood) from its comma CSV."""
    raw = _read_text_csv(spark, path, ",", encoding)
    (product, product_col), (value, value_col) = RAINFASTNESS_HEADERS
    return raw.select(
        _column(raw, product).alias(product_col),
        _column(raw, value).alias("_value"),
    ).select(product_col, _number("_value").alias(value_col))


def read_variety_classes_csv(spark: SparkSession, path: str, encoding: str = CATALOG_ENCODING) -> DataFrame:
    """The variety to mildew-class catalog from its comma CSV."""
    raw = _read_text_csv(spark, path, ",", encoding)
    return raw.select(*[_column(raw, header).alias(name) for header, name in VARIETY_HEADERS])


def read_interval_rules_tsv(spark: SparkSession, path: str, encoding: str = CATALOG_ENCODING) -> DataFrame:
    """The wide interval catalog from its tab-separated file: keys, then days per mildew class."""
    raw = _read_text_csv(spark, path, "\t", encoding)
    keys = [_column(raw, header).alias(name) for header, name in INTERVAL_KEY_HEADERS]
    if unknown := set(raw.columns) - {header for header, _ in INTERVAL_KEY_HEADERS} - set(MILDEW_CLASSES):
        raise ValueError(f"catalog file has unknown mildew classes {sorted(unknown)}")
    classes = [_column(raw, c).alias(f"_{c}") for c in MILDEW_CLASSES]
    return raw.select(*keys, *classes).select(
        *[name for _, name in INTERVAL_KEY_HEADERS], *[_number(f"_{c}").alias(c) for c in MILDEW_CLASSES]
    )


def read_station_exports_csv(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Every semicolon CSV station export under ``folder``, all columns as text.

    ``file_name`` is the name of the file a row came from (the station's file key), so
    rows can be tied to their station by name. Spark reads CSV columns by position, so files are
    read by header and put together by column name; the driver sees one line per file.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).text(folder)
    heads = lines.where(F.col("value").contains(STATION_EXPORT_KEYS[0])).select("value", "_metadata.file_path").distinct()
    layouts: dict[str, list[str]] = {}
    for head, path in heads.collect():
        layouts.setdefault(head, []).append(unquote(path))
    if not layouts:
        raise ValueError(f"no station export under {folder}")
    parts = [_station_exports(spark, sorted(paths), encoding) for _, paths in sorted(layouts.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _station_exports(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """Exports that share one header."""
    reader = spark.read.option("header", True).option("sep", ";").option("encoding", encoding)
    raw = reader.option("inferSchema", False).option("enforceSchema", False).csv(paths)
    measures = [c for c in raw.columns if c.startswith("wet_") and c not in STATION_EXPORT_KEYS]
    keys = [c for c in STATION_EXPORT_KEYS if c in raw.columns]
    return raw.select(F.col("_metadata.file_name").alias("file_name"), *keys, *measures)
