"""Folding new download runs into the stored merged table."""

import datetime as dt
import glob
import os

from tickcast.session import run_dir
from tickcast.sources import bars as bar_source

RUNS = "run_id bigint, dag_id string, ticker string, start_date date, end_date date, requested_at timestamp_ntz, status string"
BARS = ("run_id bigint, ticker string, bar_date date, open double, high double, low double, close double, "
        "adj_close double, volume bigint")
D = dt.date(2024, 1, 2)


def test_upsert_rewrites_only_touched_tickers(spark):
    runs1 = spark.createDataFrame([(1, "training", "A", D, D + dt.timedelta(days=3), dt.datetime(2024, 2, 1), "success"),
                                   (2, "training", "B", D, D + dt.timedelta(days=3), dt.datetime(2024, 2, 1), "success")], RUNS)
    bars1 = spark.createDataFrame([(1, "A", D, 1.0, 1.0, 1.0, 1.0, 1.0, 1), (2, "B", D, 2.0, 2.0, 2.0, 2.0, 2.0, 2)], BARS)
    path = run_dir(spark, "merged-test") + "/bars"
    table = bar_source.upsert_merged_bars(spark, bars1, runs1, path)
    b_files = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/ticker=B/*.parquet")}
    runs2 = spark.createDataFrame([(3, "retraining", "A", D, D + dt.timedelta(days=3), dt.datetime(2024, 3, 1), "success")], RUNS)
    bars2 = spark.createDataFrame([(3, "A", D, 5.0, 5.0, 5.0, 5.0, 5.0, 5),
                                   (3, "A", D + dt.timedelta(days=1), 6.0, 6.0, 6.0, 6.0, 6.0, 6)], BARS)
    table = bar_source.upsert_merged_bars(spark, bars2, runs2, path, existing=table)
    got = sorted((r["ticker"], r["bar_date"], r["open"], r["run_id"]) for r in table.collect())
    assert got == [("A", D, 5.0, 3), ("A", D + dt.timedelta(days=1), 6.0, 3), ("B", D, 2.0, 2)]
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{path}/ticker=B/*.parquet")} == b_files


def test_each_ticker_is_written_as_one_file(spark):
    days = [D + dt.timedelta(days=i) for i in range(28)]
    runs = spark.createDataFrame([(i, "training", t, D, D + dt.timedelta(days=28), dt.datetime(2024, 2, 1), "success") for i, t in enumerate("AB")], RUNS)
    bars = spark.createDataFrame([(i, t, d, 1.0, 1.0, 1.0, 1.0, 1.0, 1) for i, t in enumerate("AB") for d in days], BARS)
    path = run_dir(spark, "merged-test") + "/bars"
    # small tables would otherwise end up in one task
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = bar_source.upsert_merged_bars(spark, bars, runs, path)
        assert table.count() == 40 and len(glob.glob(f"{path}/ticker=*/*.parquet")) == 2
        bar_source.upsert_merged_bars(spark, bars, runs, path, existing=table)
        assert len(glob.glob(f"{path}/ticker=*/*.parquet")) == 2
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
