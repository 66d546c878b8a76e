"""CSV sources: catalogs and station exports read back exactly as they were written."""

import csv
import os

import duckdb
import pytest

from compare import compare
from sprayguard.operators import stations
from sprayguard.sources.landed_csv import (
    read_interval_rules_tsv,
    read_rainfastness_csv,
    read_station_exports_csv,
    read_variety_classes_csv,
)
from sprayguard.sources.tables import OrchardTables


def _table(folder, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')").fetchall()


def _text(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _write(path, header, rows, sep=",", encoding="latin-1"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        w = csv.writer(fh, delimiter=sep, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow([_text(v) for v in r])


@pytest.fixture(scope="module")
def catalog_files(small_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("catalog_csv")
    # Made-up rows for the test: a comma inside a quoted name, an umlaut, an empty value.
    extra_rain = [("Mittel, mit Komma", 12.5), ("Kupfer Flüssig", None)]
    extra_class = [("Grüner Apfel", "gering")]
    _write(out / "rain.csv", ["Mittel", "Regenbestaendigkeit"], _table(small_dir, "rainfastness") + extra_rain)
    _write(out / "classes.csv", ["Sorte", "Mehltauanfälligkeit"], _table(small_dir, "variety_classes") + extra_class)
    _write(
        out / "intervals.tsv",
        ["Mittel", "Jahreszeit", "Range", "hoch", "normal", "gering"],
        _table(small_dir, "interval_rules"),
        sep="\t",
    )
    return out, extra_rain, extra_class


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rainfastness_csv_round_trip(spark, catalog_files, small_dir):
    out, extra, _ = catalog_files
    got = _rows(read_rainfastness_csv(spark, str(out / "rain.csv")))
    assert got == sorted(_table(small_dir, "rainfastness") + extra, key=repr)


def test_variety_classes_csv_round_trip(spark, catalog_files, small_dir):
    out, _, extra = catalog_files
    got = _rows(read_variety_classes_csv(spark, str(out / "classes.csv")))
    assert got == sorted(_table(small_dir, "variety_classes") + extra, key=repr)


def test_interval_rules_tsv_round_trip(spark, catalog_files, small_dir):
    out, _, _ = catalog_files
    got = _rows(read_interval_rules_tsv(spark, str(out / "intervals.tsv")))
    assert got == sorted(_table(small_dir, "interval_rules"), key=repr)


def test_missing_catalog_column_is_an_error(spark, catalog_files):
    out, _, _ = catalog_files
    with pytest.raises(ValueError):
        read_rainfastness_csv(spark, str(out / "classes.csv"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_station_export_csv_round_trip(spark, data_root, tmp_path, tables):
    folder = os.path.join(data_root, tables)
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/station_exports.parquet') ORDER BY file_name, line_no")
    cols = [d[0] for d in cur.description]
    by_file = {}
    for row in cur.fetchall():
        rec = dict(zip(cols, row))
        by_file.setdefault(rec["file_name"], {})[rec["line_no"]] = rec
    header = [c for c in cols if c not in ("file_name", "line_no")]
    for name, lines in by_file.items():
        _write(tmp_path / name, header, [[rec[c] for c in header] for rec in lines.values()], sep=";", encoding="utf-8")
    got = read_station_exports_csv(spark, str(tmp_path))
    expected_sql = f"""
        SELECT DISTINCT ON (file_name, line_no) {', '.join(['file_name'] + header)}
        FROM read_parquet('{folder}/station_exports.parquet')
    """
    ok, msg = compare(got.select("file_name", *header), folder, expected_sql)
    assert ok, msg
    t = OrchardTables(spark, folder)
    from_csv = stations.parsed_station_export(got, t.stations())
    from_table = stations.parsed_station_export(t.station_exports().dropDuplicates(["file_name", "line_no"]), t.stations())
    assert from_csv.exceptAll(from_table.select(*from_csv.columns)).isEmpty()
    assert from_table.select(*from_csv.columns).exceptAll(from_csv).isEmpty()


def test_station_exports_with_other_headers_keep_their_columns(spark, tmp_path):
    keys = ["2025-05-01", "00:10:00", "1", "M"]
    _write(tmp_path / "a.csv", ["wet_data", "wet_ora", "wet_wst_codice", "wet_status", "wet_niederschl", "wet_t_2m"], [[*keys, "5", "120"]], sep=";", encoding="utf-8")
    _write(tmp_path / "bü.csv", ["wet_t_2m", "wet_x", "wet_data", "wet_ora", "wet_wst_codice", "wet_status", "wet_niederschl"], [["120", "7", *keys, "5"]], sep=";", encoding="utf-8")
    rows = read_station_exports_csv(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.wet_niederschl, r.wet_t_2m, r.wet_x) for r in rows) == [("a.csv", "5", "120", None), ("bü.csv", "5", "120", "7")]
