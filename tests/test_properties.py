"""Properties that hold for any series: checked on generated series with odd values."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickcast.operators import scaling, series
from tickcast.plans.preparation import training_data

D0 = dt.date(2020, 1, 1)
values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
series_lists = st.lists(values, min_size=0, max_size=120)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, tickers_values):
    rows = [(t, D0 + dt.timedelta(days=i), v) for t, vs in tickers_values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "ticker string, bar_date date, value double")


def merged(spark, vs):
    rows = [("T", D0 + dt.timedelta(days=i), v, 1) for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "ticker string, bar_date date, open double, run_id long")


@SETTINGS
@given(a=series_lists, b=series_lists)
def test_splits_partition_rows(spark, a, b):
    df = series.chronological_split(frame(spark, {"A": a, "B": b}))
    counts = {(r["ticker"], r["split"]): r["count"] for r in df.groupBy("ticker", "split").count().collect()}
    for t, vs in (("A", a), ("B", b)):
        n = len(vs)
        want = {"train": int(n * 0.7), "eval": int(n * 0.8) - int(n * 0.7), "test": n - int(n * 0.8)}
        assert {k: counts.get((t, k), 0) for k in want} == want


@SETTINGS
@given(vs=series_lists)
def test_forward_fill_is_idempotent_and_keeps_values(spark, vs):
    df = frame(spark, {"T": vs})
    once = series.forward_fill(df, ["value"])
    twice = series.forward_fill(once, ["value"])
    a = [r["value"] for r in once.orderBy("bar_date").collect()]
    assert a == [r["value"] for r in twice.orderBy("bar_date").collect()]
    assert all(x == y for x, y in zip(vs, a) if x is not None)


@SETTINGS
@given(fit=st.lists(st.floats(-1e5, 1e5, allow_nan=False), min_size=1, max_size=30), vs=series_lists)
def test_inverse_undoes_scaling(spark, fit, vs):
    sc = scaling.minmax_fit(frame(spark, {"T": fit}))
    scaled = scaling.minmax_transform(frame(spark, {"T": vs}), sc)
    back = scaling.minmax_inverse(scaled, sc, value="scaled").orderBy("bar_date").collect()
    for v, r in zip(vs, back):
        if v is None:
            assert r["restored"] is None
        else:
            assert math.isclose(r["restored"], v, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(vs=st.lists(st.floats(0, 1000, allow_nan=False), min_size=10, max_size=160),
       noise=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=160, max_size=160))
def test_eval_and_test_rows_never_change_the_scaler(spark, vs, noise):
    train_n = int(len(vs) * 0.7)
    changed = vs[:train_n] + noise[: len(vs) - train_n]
    a = [(r["data_min"], r["data_max"]) for r in training_data(merged(spark, vs)).scaler.collect()]
    b = [(r["data_min"], r["data_max"]) for r in training_data(merged(spark, changed)).scaler.collect()]
    assert a == b


@SETTINGS
@given(vs=st.lists(st.floats(0, 1000, allow_nan=False), min_size=52, max_size=200), parts=st.integers(1, 7))
def test_windows_ignore_input_order_and_partitions(spark, vs, parts):
    df = merged(spark, vs)
    a = sorted((r["split"], r["pos"], tuple(r["x"]), r["y"]) for r in training_data(df).windows.collect())
    shuffled = df.repartition(parts).orderBy(F.rand(parts))
    b = sorted((r["split"], r["pos"], tuple(r["x"]), r["y"]) for r in training_data(shuffled).windows.collect())
    assert a == b


@SETTINGS
@given(tickers=st.dictionaries(st.sampled_from(["A", "B", "C"]), series_lists, min_size=1, max_size=3),
       lookback=st.integers(1, 6), extra=st.integers(0, 9))
def test_windows_in_runs_equal_windows_over_whole_series(spark, tickers, lookback, extra):
    from tickcast.operators.windows import sliding_windows

    rows = [(t, i, v) for t, vs in tickers.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "ticker string, pos long, value double")
    got = sorted((r["ticker"], r["pos"], tuple(r["x"]), r["y"]) for r in
                 sliding_windows(df, "value", ["ticker"], "pos", lookback, chunk_rows=lookback + extra).collect())
    want = sorted((t, i, tuple(vs[i - lookback:i]), vs[i]) for t, vs in tickers.items()
                  for i in range(lookback, len(vs)))
    assert got == want
