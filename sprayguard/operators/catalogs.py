"""Product catalogs: rainfastness, variety mildew classes and the wide interval rules.

Catalogs are small and of fixed size. They are validated with one action before use,
because Spark joins and pivots would silently accept duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.functions import broadcast

from sprayguard.settings import MILDEW_CLASSES, Settings

# A catalog side is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 200_000


class CatalogError(ValueError):
    """A catalog has duplicate keys, so a lookup would be ambiguous."""


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``limit`` rows; otherwise join it by hash after a shuffle.

    Either way the rows of the other, larger side pass through unsorted.
    """
    n = df.limit(limit + 1).count()
    return broadcast(df) if n <= limit else df.hint("shuffle_hash")


def _duplicates(df: DataFrame, catalog: str, keys: list[str]) -> DataFrame:
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(catalog).alias("catalog"), key_text.alias("key_text"), "n")
    )


def catalog_key_check(
    rainfastness: DataFrame, variety_classes: DataFrame, interval_rules: DataFrame, settings: Settings
) -> DataFrame:
    """Duplicate keys of the three catalogs; empty when the lookups are unambiguous.

    Interval rules are keyed by product, season and bound, and also by product and bound
    for every product whose rules do not change with the season.
    """
    seasonal = list(settings.seasonal_products)
    return (
        _duplicates(rainfastness, "rainfastness", ["mittel"])
        .unionByName(_duplicates(variety_classes, "variety_classes", ["sorte"]))
        .unionByName(_duplicates(interval_rules, "interval_rules", ["mittel", "jahreszeit", "range_type"]))
        .unionByName(
            _duplicates(interval_rules.where(~F.col("mittel").isin(seasonal)), "interval_rules", ["mittel", "range_type"])
        )
    )


def require_unique_keys(problems: DataFrame) -> None:
    """Fail with the offending keys when a catalog check found any."""
    found = problems.limit(20).collect()
    if found:
        listed = ", ".join(f"{r['catalog']}[{r['key_text']}]x{r['n']}" for r in found)
        raise CatalogError(f"duplicate catalog keys: {listed}")


def rainfastness_lookup(rainfastness: DataFrame, factor: float) -> DataFrame:
    """Rain thresholds per product: the catalog value is the maximum, times factor the minimum."""
    return rainfastness.select(
        F.col("mittel").alias("product"),
        (F.col("regenbestaendigkeit") * F.lit(factor)).alias("rain_min"),
        F.col("regenbestaendigkeit").alias("rain_max"),
    )


def interval_rules_long(interval_rules: DataFrame) -> DataFrame:
    """One row per rule row and mildew class, empty cells kept."""
    long = interval_rules.unpivot(
        ["mittel", "jahreszeit", "range_type"], list(MILDEW_CLASSES), "class", "days"
    )
    return long.select(
        F.col("mittel").alias("product"),
        F.col("jahreszeit").alias("season"),
        F.col("range_type").alias("bound"),
        "class",
        F.col("days").cast("double").alias("days"),
    )


def season_rules(interval_rules: DataFrame, season: str, seasonal_products) -> DataFrame:
    """Seasonal products keep only the given season's rows; all others keep every row."""
    return interval_rules.where(~F.col("mittel").isin(list(seasonal_products)) | (F.col("jahreszeit") == season))


def interval_lookup(interval_rules: DataFrame, variety_classes: DataFrame, season: str, settings: Settings) -> DataFrame:
    """Minimum and maximum days between applications per product and variety for a season."""
    rules = interval_rules_long(season_rules(interval_rules, season, settings.seasonal_products))
    classes = variety_classes.select(F.col("sorte").alias("variety"), F.col("mehltauanfaelligkeit").alias("class"))
    return (
        rules.join(classes, "class")
        .groupBy("product", "variety")
        .agg(
            F.max(F.when(F.col("bound") == "min", F.col("days"))).alias("days_min"),
            F.max(F.when(F.col("bound") == "max", F.col("days"))).alias("days_max"),
        )
    )


def product_name_variants(spray_log: DataFrame, rainfastness: DataFrame, interval_rules: DataFrame) -> DataFrame:
    """Log product names that miss a catalog only through case or surrounding white space."""
    names = spray_log.groupBy(F.col("mittel").alias("log_name")).agg(F.count(F.lit(1)).alias("n_rows"))
    out = None
    for catalog, table in (("rainfastness", rainfastness), ("interval_rules", interval_rules)):
        entries = table.select(F.col("mittel").alias("catalog_name")).distinct()
        unmatched = names.join(entries, names["log_name"] == entries["catalog_name"], "left_anti")
        variants = unmatched.join(
            entries, _loose(unmatched["log_name"]) == _loose(entries["catalog_name"])
        ).select("log_name", F.lit(catalog).alias("catalog"), "catalog_name", "n_rows")
        out = variants if out is None else out.unionByName(variants)
    return out


def _loose(name):
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def variety_without_class(treatments: DataFrame, variety_classes: DataFrame) -> DataFrame:
    """Varieties in treated plots that no known mildew class reaches."""
    classed = variety_classes.where(F.col("mehltauanfaelligkeit").isin(list(MILDEW_CLASSES))).select(
        F.col("sorte").alias("variety")
    )
    return (
        treatments.where(F.col("variety").isNotNull())
        .join(classed, "variety", "left_anti")
        .groupBy("variety")
        .agg(F.countDistinct("farm_id").alias("n_farms"), F.count(F.lit(1)).alias("n_rows"))
    )
