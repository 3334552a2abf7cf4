"""Approximate profiles stay within their stated rank and distinct-count bounds."""

import datetime as dt

import numpy as np

from tickcast.operators import outliers, profile


def test_approx_quartiles_and_distinct_within_bounds(spark):
    rng = np.random.default_rng(4)
    vals = np.round(rng.lognormal(3, 1, 5000), 2)
    rows = [("T", dt.date(2000, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "ticker string, bar_date date, value double")
    a = profile.approx_describe(df, ["value"]).collect()[0]
    s = np.sort(vals)
    m = len(s)
    for p, q in [(0.25, a["p25"]), (0.5, a["p50"]), (0.75, a["p75"])]:
        assert q in set(s)
        assert abs(np.searchsorted(s, q, side="right") - p * m) <= 0.01 * m
    true_distinct = len(set(vals))
    assert abs(a["n_distinct"] - true_distinct) <= 0.05 * true_distinct
    f = outliers.approx_iqr_fences(df).collect()[0]
    assert f["n_values"] == m
    assert abs(f["lower"] - (f["q1"] - 1.5 * (f["q3"] - f["q1"]))) < 1e-9
