"""Treatment logs from CSV: layouts, quoting, encodings, and the history they feed.

All log lines here are made up for the test; some are malformed on purpose.
"""

import datetime as dt

from sprayguard.operators.history import parse_history
from sprayguard.operators.weather import month_hours
from sprayguard.settings import Settings
from sprayguard.sources.log_csv import log_rows, parse_log_lines, read_log_lines

LINES = "csv_id long, farm_id long, jahr int, line_no int, line string"


def parsed(spark, *lines):
    rows = [(1, 7, 2022, n, line) for n, line in enumerate(lines, 3)]
    return {r.line_no: r for r in parse_log_lines(spark.createDataFrame(rows, LINES)).collect()}


def test_fields_go_by_header_name(spark):
    got = parsed(spark, 'Menge,Fläche,Datum,"Grund",Menge', '"1,5",3,01/05/2022,"a ""b"", c",9,surplus', ",,,", "", '""')
    assert (got[4].menge, got[4].datum, got[4].grund, got[4].mittel) == ("1,5", "01/05/2022", 'a "b", c', None)
    assert got[5].menge is None and got[6 + 1].menge is None and 6 not in got
    assert {r.outcome for r in got.values()} == {"read"}


def test_malformed_lines_are_set_apart(spark):
    got = parsed(spark, "Datum,Mittel", 'a,b"c', '"a"b,c', '"a', ' "a",b', "a,b")
    assert [got[n].outcome for n in range(4, 9)] == ["malformed"] * 4 + ["read"]
    assert got[4].line == 'a,b"c' and got[4].datum is None and got[8].line is None
    assert parsed(spark, 'Datum,"Mittel', "a,b")[4].outcome == "malformed"


def test_very_long_fields(spark):
    note = 'x"",' * 50_000
    assert parsed(spark, "Bemerkung,Datum", f'"{note}",d')[4].bemerkung == note.replace('""', '"')


def test_files_round_trip_into_the_history(spark, tmp_path):
    folder = tmp_path / "farm_id=7"
    folder.mkdir()
    text = 'Mittel,Datum,Anlage,Grund,Menge\r\nKupfer,1/5/2022,Hügel Gala 2019,"Apfelschorf, Läuse","1,5"\r\nKupfer,31/02/2022,,,\r\n'
    (folder / "Behandlungen_2022.csv").write_bytes(text.encode("latin-1"))
    (folder / "Behandlungen_2023_ä.csv").write_bytes("Datum,Mittel\n2/6/2023,Öl\n3/6/2022,Öl\n".encode("latin-1"))
    rows = log_rows(read_log_lines(spark, str(tmp_path)))
    assert {(r.jahr, r.line_no, r.anlage, r.menge) for r in rows.collect() if r.menge} == {(2022, 2, "Hügel Gala 2019", "1,5")}
    exports = spark.createDataFrame([], "file_id long, farm_id long, path string, ctime timestamp_ntz")
    log = spark.createDataFrame([], "file_id long, farm_id long, row_no int, datum string, anlage string, mittel string, grund string")
    found = parse_history(log, exports, rows, Settings()).collect()
    kept = {(r.farm_id, r.treated_on, r.field, r.variety, r.product, r.reason) for r in found if r.outcome == "kept"}
    day = dt.date(2022, 5, 1)
    assert kept == {
        (7, day, "Hügel", "Gala", "Kupfer", "Apfelschorf"),
        (7, day, "Hügel", "Gala", "Kupfer", "Läuse"),
        (7, dt.date(2023, 6, 2), None, None, "Öl", None),
    }
    assert [r.datum for r in found if r.outcome == "bad_date"] == ["31/02/2022"]


def test_hours_of_a_month_that_begin_before_an_instant():
    assert month_hours(2025, dt.datetime(2025, 2, 1, 0, 30)) == {"2025-01": 744, "2025-02": 1}
    assert month_hours(2025, dt.datetime(2025, 1, 1)) == {}
    assert sum(month_hours(2024, dt.datetime(2026, 1, 1)).values()) == 366 * 24
