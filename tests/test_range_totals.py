"""Rain over time ranges from prefix sums, against a brute-force sum over the readings."""

import datetime as dt
import decimal
import random

from sprayguard.operators.rain import range_totals

CUT = 12 * 3600
STATIONS = ("101", "102", "103")
START = dt.date(2025, 5, 1)


def _instant(day, part):
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=CUT if part else 0)


def _readings(rng):
    rows = []
    for station in STATIONS[:2]:
        for hour in range(10 * 24):
            if rng.random() < 0.15:
                continue  # an outage hour: no reading at all
            ts = dt.datetime.combine(START, dt.time()) + dt.timedelta(hours=hour)
            value = None if rng.random() < 0.1 else round(rng.random() * 3, 3)
            rows.append((station, ts, value))
    return rows


def _ranges(rng):
    rows = []
    for i in range(300):
        station = rng.choice(STATIONS)
        lo = START + dt.timedelta(days=rng.randint(-2, 11))
        hi = START + dt.timedelta(days=rng.randint(-2, 11))
        rows.append((i, station, lo, rng.randint(0, 1), hi, rng.randint(0, 1)))
    return rows


def _brute(readings, station, lo, hi):
    inside = [v for s, ts, v in readings if s == station and lo <= ts < hi]
    values = [decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.001")) for v in inside if v is not None]
    return sum(values, decimal.Decimal("0.000")), len(values), len(inside)


def test_range_totals_equal_brute_force(spark):
    rng = random.Random(7)
    readings, ranges = _readings(rng), _ranges(rng)
    series = spark.createDataFrame(readings, "station_id string, ts timestamp_ntz, rain_mm double")
    frame = spark.createDataFrame(
        ranges, "range_id int, station_id string, lo_day date, lo_part int, hi_day date, hi_part int"
    )
    got = {r.range_id: r for r in range_totals(series, frame, CUT).collect()}
    assert sorted(got) == [r[0] for r in ranges]
    for range_id, station, lo_day, lo_part, hi_day, hi_part in ranges:
        lo, hi = _instant(lo_day, lo_part), _instant(hi_day, hi_part)
        rain, n_values, n_any = _brute(readings, station, lo, hi) if lo < hi else (decimal.Decimal(0), 0, 0)
        row = got[range_id]
        assert (row.rain, row.n_values, row.n_any) == (rain, n_values, n_any), (station, lo, hi)
