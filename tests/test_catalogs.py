"""Catalog validation and lookups on small catalogs built here."""

import datetime as dt

import pytest

from builders import write_tables
from sprayguard.operators.catalogs import CatalogError
from sprayguard.plans import jobs
from sprayguard.settings import Settings


def test_product_listed_for_two_seasons_fails(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        rainfastness=[("Kontakt", 25.0)],
        variety_classes=[("Gala", "hoch")],
        interval_rules=[
            ("Kontakt", "Vorblüte", "max", 7.0, 8.0, 9.0),
            ("Kontakt", "Sommer", "max", 9.0, 10.0, 11.0),
        ],
    )
    keys = {(r.catalog, r.key_text, r.n) for r in jobs.catalog_key_check(spark, folder).collect()}
    assert keys == {("interval_rules", "Kontakt|max", 2)}
    with pytest.raises(CatalogError):
        jobs.interval_lookup(spark, folder)


def test_seasonal_product_may_have_both_seasons(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        rainfastness=[("Nimrod 250 EW", 25.0)],
        variety_classes=[("Gala", "hoch"), ("Topaz", None)],
        interval_rules=[
            ("Nimrod 250 EW", "Vorblüte", "min", 4.0, 5.0, 6.0),
            ("Nimrod 250 EW", "Vorblüte", "max", 5.0, 6.0, 7.0),
            ("Nimrod 250 EW", "Sommer", "max", 10.0, 12.0, 14.0),
        ],
    )
    spring = {(r.product, r.variety): (r.days_min, r.days_max) for r in jobs.interval_lookup(
        spark, folder, Settings(as_of=dt.datetime(2025, 6, 30, 12))).collect()}
    summer = {(r.product, r.variety): (r.days_min, r.days_max) for r in jobs.interval_lookup(
        spark, folder, Settings(as_of=dt.datetime(2025, 7, 1, 12))).collect()}
    assert spring == {("Nimrod 250 EW", "Gala"): (4.0, 5.0)}
    assert summer == {("Nimrod 250 EW", "Gala"): (None, 10.0)}


def test_duplicate_rainfastness_fails(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), rainfastness=[("Kontakt", 25.0), ("Kontakt", 30.0)])
    with pytest.raises(CatalogError):
        jobs.rainfastness_lookup(spark, folder)
