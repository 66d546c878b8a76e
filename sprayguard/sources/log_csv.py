"""Treatment logs kept as CSV files: every file names its columns in its own order.

Lines are taken apart with built-in functions, after one join that brings each file's header to
its lines; so one pass reads any number of files with any number of layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Header names of the log columns.
LOG_HEADERS = ("Datum", "Anlage", "Mittel", "Grund", "Menge", "Einheit", "Bemerkung")
LOG_LINE_KEYS = ("csv_id", "farm_id", "jahr", "line_no")
LOG_ROW_COLUMNS = (*LOG_LINE_KEYS, *(h.lower() for h in LOG_HEADERS))

# A field holds no double quote, or is quoted as a whole with inner quotes doubled. Each field is
# read with a comma in front of it, so that an empty field has a length too.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"\A(?:{_FIELD})++\z"


def _well_formed(line: Column) -> Column:
    return F.concat(F.lit(","), line).rlike(_LINE)


def _fields(line: Column) -> Column:
    """The unquoted texts of a line's fields."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith('"'), inner(f)).otherwise(f))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line after its file's header, with ``outcome`` 'read' or 'malformed'.

    ``lines`` has ``csv_id, farm_id, jahr, line_no, line``; the lowest ``line_no`` of a file is
    its header. Fields go by header name, the first of repeated names counts, and empty or absent
    fields are NULL. A malformed line keeps its text in ``line`` and has no fields; under a
    malformed header all lines are malformed.
    """
    heads = lines.groupBy("csv_id").agg(F.min(F.struct("line_no", "line")).alias("head")).select(
        "csv_id",
        F.col("head.line_no").alias("head_no"),
        _well_formed(F.col("head.line")).alias("head_ok"),
        _fields(F.col("head.line")).alias("names"),
    )
    rows = lines.join(heads, "csv_id").where((F.col("line_no") > F.col("head_no")) & (F.col("line") != ""))
    good = F.col("head_ok") & _well_formed(F.col("line"))
    taken = rows.select(
        *LOG_LINE_KEYS,
        "names",
        F.when(good, F.lit("read")).otherwise(F.lit("malformed")).alias("outcome"),
        F.when(~good, F.col("line")).alias("line"),
        F.when(good, _fields(F.col("line"))).alias("fields"),
    )
    place = lambda header: (F.array_position("names", F.lit(header)) - 1).cast("int")
    values = [F.nullif(F.get("fields", place(h)), F.lit("")).alias(h.lower()) for h in LOG_HEADERS]
    return taken.select(*LOG_LINE_KEYS, *values, "line", "outcome")


def log_rows(lines: DataFrame) -> DataFrame:
    """The readable rows of :func:`parse_log_lines`."""
    return parse_log_lines(lines).where(F.col("outcome") == "read").select(*LOG_ROW_COLUMNS)


def read_log_lines(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Raw lines of every ``.csv`` log under ``folder``, ready for :func:`parse_log_lines`.

    The farm and year come from the path (``farm_id=<id>/...Behandlungen_<year>...csv``), and
    ``csv_id`` is a hash of the path, so it is the same in every run. ``encoding`` is any that
    Spark's ``decode`` knows and that writes line ends as ASCII does. Numbering its lines sorts a
    file in one task, which suits the log of one farm and year.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).text(folder)
    path = F.col("_metadata.file_path")
    raw = files.select(
        F.xxhash64(path).alias("csv_id"),
        F.regexp_extract(path, r"farm_id=([0-9]+)/", 1).try_cast("bigint").alias("farm_id"),
        F.regexp_extract(path, r"Behandlungen_([0-9]{4})[^/]*$", 1).try_cast("int").alias("jahr"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"),
    )
    number = F.row_number().over(Window.partitionBy("csv_id").orderBy("block", "place"))
    return raw.select("csv_id", "farm_id", "jahr", number.alias("line_no"), "line")
