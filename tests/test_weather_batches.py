"""Stacking monthly weather batches: equal to parsing all pages at once, duplicates kept."""

from pyspark.sql import functions as F

from sprayguard.operators import stations
from sprayguard.sources.tables import OrchardTables


def test_monthly_batches_stack_to_the_whole(spark, small_dir):
    pages = OrchardTables(spark, small_dir).weather_pages()
    months = [r.monat for r in pages.select("monat").distinct().collect()]
    batches = [stations.weather_page_rows(pages.where(F.col("monat") == m)) for m in months]
    # A batch without the wind columns, as an older page layout would give.
    batches[0] = batches[0].drop("wind_dir", "wind_speed")
    stacked = stations.union_batches(batches, ["station_id", "day"])
    expected = stations.weather_page_rows(pages)
    assert stacked.count() == expected.count()
    assert set(stacked.columns) == set(expected.columns)
    cols = [c for c in expected.columns if c not in ("wind_dir", "wind_speed")]
    assert stacked.select(*cols).exceptAll(expected.select(*cols)).isEmpty()
    assert expected.select(*cols).exceptAll(stacked.select(*cols)).isEmpty()
    dropped = stacked.join(pages.where(F.col("monat") == months[0]).select("page_id"), "page_id")
    assert dropped.where(F.col("wind_dir").isNotNull() | F.col("wind_speed").isNotNull()).isEmpty()


def test_batches_keep_duplicates(spark, small_dir):
    rows = stations.weather_page_rows(OrchardTables(spark, small_dir).weather_pages())
    assert stations.union_batches([rows, rows]).count() == 2 * rows.count()
