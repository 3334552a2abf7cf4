"""Operator semantics on small frames built here, including odd rows (NULL, NaN, ties)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tickcast.operators import outliers, profile, scaling, series, windows
from tickcast.sources import bars as bar_source
from tickcast.sources import tracking

D0 = dt.date(2024, 1, 1)


def frame(spark, values, column="value", ticker="T"):
    rows = [(ticker, D0 + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"ticker string, bar_date date, {column} double")


def col_values(df, column, order="bar_date"):
    return [r[column] for r in df.orderBy(order).collect()]


def test_forward_fill_leading_gap_and_nan(spark):
    df = series.to_series(frame(spark, [None, 1, None, float("nan"), 4], "open"))
    filled = series.forward_fill(df, ["value"])
    assert col_values(filled, "value") == [None, 1.0, 1.0, 1.0, 4.0]
    assert col_values(series.forward_fill(filled, ["value"]), "value") == [None, 1.0, 1.0, 1.0, 4.0]


def test_forward_fill_one_gap(spark):
    filled = series.forward_fill(frame(spark, [100, None, 300]), ["value"])
    assert col_values(filled, "value") == [100.0, 100.0, 300.0]


def test_split_rounding(spark):
    s = series.chronological_split(frame(spark, range(90)))
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 62, "eval": 10, "test": 18}
    s3 = series.chronological_split(frame(spark, [100, 200, 300]))
    assert col_values(s3, "split") == ["train", "train", "test"]


def test_iqr_fences_example(spark):
    f = outliers.iqr_fences(frame(spark, [1, 2, 3, 4, 100])).collect()[0]
    assert (f["q1"], f["q3"], f["lower"], f["upper"], f["n_values"]) == (2.0, 4.0, -1.0, 7.0, 5)


def test_iqr_filter_drops_real_outlier_and_keeps_fence(spark):
    kept = outliers.iqr_filter(frame(spark, [1, 2, 3, 4, 100]), ["value"])
    assert col_values(kept, "value") == [1.0, 2.0, 3.0, 4.0]
    assert col_values(kept, "pos") == [0, 1, 2, 3]
    on_fence = outliers.iqr_filter(frame(spark, [1, 2, 3, 4, 7]), ["value"])
    assert on_fence.count() == 5


def test_iqr_filter_keeps_spike_inside_fences_and_nulls(spark):
    assert outliers.iqr_filter(frame(spark, [100, 200, 10000]), ["value"]).count() == 3
    assert outliers.iqr_filter(frame(spark, [1, 2, None, 3, 4, 100]), ["value"]).count() == 5


def test_iqr_filter_column_order_matters(spark):
    rows = [("T", D0 + dt.timedelta(days=i), float(a), float(b))
            for i, (a, b) in enumerate(zip([1, 2, 3, 4, 100], [1, 2, 3, 20, 21]))]
    df = spark.createDataFrame(rows, "ticker string, bar_date date, a double, b double")
    assert outliers.iqr_filter(df, ["a", "b"]).count() == 3
    assert outliers.iqr_filter(df, ["b", "a"]).count() == 4


def test_minmax_constant_and_out_of_range(spark):
    const = frame(spark, [5, 5, 5])
    sc = scaling.minmax_fit(const)
    scaled = scaling.minmax_transform(const, sc)
    assert col_values(scaled, "scaled") == [0.0, 0.0, 0.0]
    restored = scaling.minmax_inverse(scaled, sc)
    assert col_values(restored, "restored") == [5.0, 5.0, 5.0]
    fit = scaling.minmax_fit(frame(spark, [0, 10]))
    assert scaling.minmax_transform(frame(spark, [20]), fit).collect()[0]["scaled"] == 2.0


def test_window_edges(spark):
    for n, expected in [(50, 0), (51, 1), (52, 2)]:
        df = frame(spark, range(n)).withColumn("split", F.lit("train"))
        df = series.row_position(df).withColumnRenamed("value", "scaled")
        w = windows.supervised_windows(df)
        assert w.count() == expected
    df = series.row_position(frame(spark, [None] + list(range(51)))).withColumn("split", F.lit("train"))
    first = windows.supervised_windows(df.withColumnRenamed("value", "scaled")).orderBy("pos").collect()[0]
    assert first["x"][0] is None and len(first["x"]) == 50 and first["y"] == 49.0


def test_describe_two_rows(spark):
    d = profile.describe(frame(spark, [100, 200], "open"), ["open"]).collect()[0]
    assert d["count"] == 2 and d["mean"] == 150.0
    assert math.isclose(d["std"], 70.710678, rel_tol=1e-6)
    assert (d["p25"], d["p50"], d["p75"]) == (125.0, 150.0, 175.0)
    empty = profile.describe(frame(spark, [None, None], "open"), ["open"]).collect()[0]
    assert empty["count"] == 0 and empty["mean"] is None


def test_histogram_counts_sum_and_constant(spark):
    h = profile.histogram(frame(spark, [1, 2, 2, 3, 10, None]))
    rows = h.collect()
    assert len(rows) == 30 and sum(r["count"] for r in rows) == 5
    assert max(rows, key=lambda r: r["bin"])["count"] == 1
    c = profile.histogram(frame(spark, [7, 7])).collect()
    assert len(c) == 30 and sum(r["count"] for r in c) == 2


def test_box_stats(spark):
    b = outliers.box_stats(frame(spark, [1, 2, 3, 4, 100])).collect()[0]
    assert (b["q1"], b["median"], b["q3"], b["whisker_lo"], b["whisker_hi"], b["n_fliers"]) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_fingerprint_ignores_order_and_partitions(spark):
    df = frame(spark, [1, 2, 2, 3]).withColumn("split", F.lit("train"))
    a = profile.dataset_fingerprint(df, ["bar_date", "value"], ["ticker", "split"]).collect()[0]
    b = profile.dataset_fingerprint(df.repartition(3).orderBy(F.rand(1)), ["bar_date", "value"],
                                    ["ticker", "split"]).collect()[0]
    assert a["digest"] == b["digest"] and len(a["digest"]) == 16
    changed = frame(spark, [1, 2, 2, 4]).withColumn("split", F.lit("train"))
    c = profile.dataset_fingerprint(changed, ["bar_date", "value"], ["ticker", "split"]).collect()[0]
    assert c["digest"] != a["digest"]


def test_merge_latest_successful_run_wins(spark):
    runs = spark.createDataFrame([
        (1, "training", "T", D0, D0 + dt.timedelta(days=10), dt.datetime(2024, 2, 1), "success"),
        (2, "training", "T", D0, D0 + dt.timedelta(days=10), dt.datetime(2024, 3, 1), "success"),
        (3, "training", "T", D0, D0 + dt.timedelta(days=10), dt.datetime(2024, 4, 1), "failed"),
    ], "run_id bigint, dag_id string, ticker string, start_date date, end_date date, requested_at timestamp_ntz, "
       "status string")
    nan = float("nan")
    bars = spark.createDataFrame([
        (1, "T", D0, 1.0, 1.0, 1.0, 1.0, 1.0, 10),
        (2, "T", D0, 2.0, nan, None, 2.0, 2.0, 20),
        (2, "T", D0, 2.5, nan, None, 1.5, 2.0, None),
        (2, "T", D0, 2.5, nan, None, 1.5, 2.0, None),
        (3, "T", D0, 9.0, 9.0, 9.0, 9.0, 9.0, 90),
        (1, "T", D0 + dt.timedelta(days=5), 5.0, 5.0, 5.0, 5.0, 5.0, 50),  # a Saturday
        (1, "T", D0 + dt.timedelta(days=10), 6.0, 6.0, 6.0, 6.0, 6.0, 60),  # the exclusive end
        (1, "U", D0 + dt.timedelta(days=1), 7.0, 7.0, 7.0, 7.0, 7.0, 70),  # another ticker
    ], "run_id bigint, ticker string, bar_date date, open double, high double, low double, close double, "
       "adj_close double, volume bigint")
    m = bar_source.merge_bar_downloads(bars, runs).collect()
    assert len(m) == 1
    r = m[0]
    assert (r["open"], r["high"], r["low"], r["close"], r["volume"], r["run_id"]) == (2.5, None, None, 2.0, 20, 2)
    drops = {x["reason"]: x["count"] for x in bar_source.merge_drop_counts(bars, runs).collect()}
    assert drops == {"failed_run": 1, "weekend": 1, "out_of_range": 1, "other_ticker": 1}


def test_early_stopping_example(spark):
    losses = [5, 4, 4, 6, 7, 1]
    curves = spark.createDataFrame([(1, 0, i, None, float(v)) for i, v in enumerate(losses)],
                                   "run_id bigint, trial_id int, step int, loss double, val_loss double")
    r = tracking.early_stopping(curves).collect()[0]
    assert (r["n_steps"], r["stop_step"], r["best_step"], r["best_val_loss"]) == (6, 4, 1, 4.0)
    nan_first = spark.createDataFrame([(1, 0, i, None, v) for i, v in enumerate([float("nan"), 3.0, 2.0])],
                                      "run_id bigint, trial_id int, step int, loss double, val_loss double")
    r2 = tracking.early_stopping(nan_first).collect()[0]
    assert (r2["stop_step"], r2["best_step"]) == (None, 2)
