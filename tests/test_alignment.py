"""Where uploads come from, against a comparison with every place of every series."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from tickcast.operators.alignment import NEAR, best_alignments, possible_places
from tickcast.plans.bar_jobs import to_series
from tickcast.plans.file_jobs import scan_scoring_input
from tickcast.plans.scoring import identify_uploads

VALUES = "request_id long, pos long, value double"
SERIES = "ticker string, bar_date date, value double"


def best_of_all_places(values: list, series: list) -> set:
    bars, runs = {}, {}
    for ticker, day, price in sorted(series, key=lambda r: r[:2]):
        bars.setdefault(ticker, []).append((day, np.nan if price is None else price))
    for request, pos, value in values:
        if value is not None:
            runs.setdefault(request, []).append((pos, value))
    want = set()
    for request, run in runs.items():
        pos, value = (np.array(x) for x in zip(*sorted(run)))
        best = None
        for ticker, rows in bars.items():
            prices = np.array([p for _, p in rows])
            for place in range(-int(pos.max()), len(rows)):
                at = pos + place
                inside = (at >= 0) & (at < len(rows))
                off = np.abs(value[inside] - prices[at[inside]])
                near = off < NEAR
                if near.any():
                    hit = at[inside][near]
                    total = sum(round(Decimal(float(x)), 10) for x in off[near])
                    fit = (-int(near.sum()), total, ticker, place, rows[hit.min()][0], rows[hit.max()][0])
                    best = min(best or fit, fit)
        if best and -2 * best[0] >= len(run):
            want.add((request, best[2], best[4], best[5], len(run), -best[0]))
    return want


@pytest.mark.parametrize("name", ("sf0.001", "odd"))
def test_uploads_of_the_tables(spark, data_root, name):
    folder = f"{data_root}/{name}"
    want = best_of_all_places([tuple(r) for r in scan_scoring_input(spark, folder).collect()], [tuple(r) for r in to_series(spark, folder).collect()])
    got = identify_uploads(spark, folder).drop("named").collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_ties_gaps_and_short_runs(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    rng = np.random.default_rng(3)
    # Made-up prices with many repeats, and two series that are equal.
    prices = {t: [round(float(p), 2) for p in rng.integers(100, 112, 60) / 10] for t in "ABC"}
    prices["D"] = prices["A"]
    series = [(t, day(i), None if i % 17 == 5 else p) for t, row in prices.items() for i, p in enumerate(row)]
    values = []
    for request in range(40):
        size, start, own = int(rng.integers(1, 12)), int(rng.integers(-5, 58)), prices["ABCD"[request % 4]]
        for pos in range(size):
            there = 0 <= start + pos < 60 and rng.random() < 0.75
            value = own[start + pos] + float(rng.integers(-5, 6)) / 1000 if there else 500.0 + request
            values.append((request, pos, None if rng.random() < 0.1 else value))
    values += [(90, 0, None), (91, 0, float("inf")), (92, 0, 1e300), (93, 0, 10.0), (93, 3, 11.1)]
    got = best_alignments(spark.createDataFrame(values, VALUES), spark.createDataFrame(series, SERIES)).collect()
    want = best_of_all_places(values, series)
    assert len(got) == len(want) > 20 and {tuple(r) for r in got} == want
    assert best_alignments(spark.createDataFrame([], VALUES), spark.createDataFrame(series, SERIES)).count() == 0


def test_long_runs_of_common_prices(spark):
    rng = np.random.default_rng(8)
    # Made-up prices: every series has the same few, in another order.
    prices = {f"T{i}": [float(p) for p in rng.integers(100, 130, 80) / 10] for i in range(12)}
    series = [(t, dt.date(2024, 1, 1) + dt.timedelta(i), p) for t, row in prices.items() for i, p in enumerate(row)]
    values = []
    for request in range(24):
        start, size = int(rng.integers(0, 40)), int(rng.integers(17, 40))
        known = [p for p in range(size) if request % 3 or p != size // 2]
        missed = set(known[1::2]) if request % 2 else set(known[:len(known) // 2])
        values += [(request, p, 900.0 if p in missed else prices[f"T{request % 12}"][start + p] + float(rng.integers(-5, 6)) / 1000) for p in known]
    runs, bars = spark.createDataFrame(values, VALUES), spark.createDataFrame(series, SERIES)
    want = best_of_all_places(values, series)
    assert len(want) == 24 and {tuple(r) for r in best_alignments(runs, bars).collect()} == want
    # single prices would leave hundreds of places to compare
    numbered = bars.selectExpr("ticker", "datediff(bar_date, date'2024-01-01') pos", "value")
    assert 24 <= possible_places(runs, numbered).count() < 100
