"""Daily bars: merging vendor downloads into one current table, scans and snapshots.

The vendor delivers the same (ticker, day) in every run that covers it, and
runs overlap, fail, or reach outside their requested range.  The merged table
keeps, per (ticker, bar_date), the values of the latest successful run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.columns import BAR_VALUE_COLUMNS, CSV_BAR_HEADER, nan_to_null
from tickcast.session import run_dir

MERGED_COLUMNS = ["ticker", "bar_date", *BAR_VALUE_COLUMNS, "run_id"]


def _clean_values(bars: DataFrame) -> DataFrame:
    return bars.select(
        "run_id", "ticker", "bar_date",
        *[nan_to_null(F.col(c)).alias(c) for c in BAR_VALUE_COLUMNS if c != "volume"],
        F.col("volume"),
    )


def kept_bar_rows(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Bars of successful runs, of the run's own ticker, on weekdays inside its range.

    The run table has about one row per thousand bars; the join is planned by
    adaptive execution, which broadcasts it on measured size.
    """
    r = runs.where(F.col("status") == "success").select(
        "run_id", F.col("ticker").alias("run_ticker"), "start_date", "end_date", "requested_at")
    joined = _clean_values(bars).join(r, "run_id")
    return joined.where(
        (F.col("ticker") == F.col("run_ticker"))
        & (F.col("bar_date") >= F.col("start_date"))
        & (F.col("bar_date") < F.col("end_date"))
        & F.dayofweek("bar_date").between(2, 6)
    ).drop("run_ticker", "start_date", "end_date")


def merge_bar_downloads(bars: DataFrame, runs: DataFrame, keep_requested_at: bool = False) -> DataFrame:
    """One row per (ticker, bar_date): the latest successful run's values.

    A single hash aggregate on (ticker, bar_date) does the work.  For each value
    column it takes ``max(struct(requested_at, run_id, value))``: struct order
    picks the latest run (ties to the larger run_id), then the largest value
    within that run, and NULL sorts below every value, so a column takes NULL
    only when the winning run has no value for it.  Partial aggregation runs
    before the shuffle, so repeated deliveries of one hot key are combined on
    the map side.
    """
    kept = kept_bar_rows(bars, runs)
    order = [F.col("requested_at"), F.col("run_id")]
    aggs = [F.max(F.struct(*order, F.col(c).alias("v"))).alias(c) for c in BAR_VALUE_COLUMNS]
    merged = kept.groupBy("ticker", "bar_date").agg(*aggs)
    cols = [F.col("ticker"), F.col("bar_date"), *[F.col(f"{c}.v").alias(c) for c in BAR_VALUE_COLUMNS],
            F.col("open.run_id").alias("run_id")]
    if keep_requested_at:
        cols.append(F.col("open.requested_at").alias("requested_at"))
    return merged.select(*cols)


def merge_drop_counts(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows left out of the merge, by reason (one pass over the bars)."""
    r = runs.select("run_id", "status", F.col("ticker").alias("run_ticker"), "start_date", "end_date")
    j = bars.select("run_id", "ticker", "bar_date").join(r, "run_id", "left")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != "success"), "failed_run")
        .when(F.col("ticker") != F.col("run_ticker"), "other_ticker")
        .when((F.col("bar_date") < F.col("start_date")) | (F.col("bar_date") >= F.col("end_date")), "out_of_range")
        .when(~F.dayofweek("bar_date").between(2, 6), "weekend")
    )
    return j.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").count()


def upsert_merged_bars(spark: SparkSession, new_bars: DataFrame, new_runs: DataFrame, table_path: str,
                       existing: DataFrame | None = None) -> DataFrame:
    """Fold newly arrived runs into a merged table stored partitioned by ticker.

    Only tickers touched by the new runs are rewritten (dynamic partition
    overwrite), and inside them only keys the new runs win change.  Each stored
    row keeps the winning run's ``requested_at`` so that later runs compare
    against it exactly.  The trading calendar bounds a ticker's bars, so each
    ticker is written by one task: files grow with tickers, not with tasks times tickers.
    """
    fresh = merge_bar_downloads(new_bars, new_runs, keep_requested_at=True)
    if existing is None:
        fresh.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(table_path)
        return spark.read.parquet(table_path)
    touched = fresh.select("ticker").distinct()
    old = existing.join(touched, "ticker", "left_semi").select(*fresh.columns)
    both = old.unionByName(fresh)
    winner = F.max_by(F.struct(*[F.col(c) for c in fresh.columns]),
                      F.struct(F.col("requested_at"), F.col("run_id")))
    resolved = both.groupBy("ticker", "bar_date").agg(winner.alias("w")).select("w.*")
    tmp = run_dir(spark, "merged-bars-staged")
    resolved.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(tmp)
    staged = spark.read.parquet(tmp)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(table_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    return spark.read.parquet(table_path)


def scan_prices(merged: DataFrame, tickers: list[str], start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Merged bars of the given tickers with start <= bar_date < end (end exclusive)."""
    start_d = F.to_date(F.lit(str(start)))
    end_d = F.to_date(F.lit(str(end)))
    return merged.where(
        F.col("ticker").isin(list(tickers)) & (F.col("bar_date") >= start_d) & (F.col("bar_date") < end_d)
    ).select(*MERGED_COLUMNS)


def snapshot_name(ticker, start_date, end_date):
    """'<ticker>_stock_data_<start>_<end>.csv', dates as yyyy-mm-dd."""
    return F.concat_ws("_", ticker, F.lit("stock_data"), F.date_format(start_date, "yyyy-MM-dd"),
                       F.concat(F.date_format(end_date, "yyyy-MM-dd"), F.lit(".csv")))


def download_snapshot(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Per successful run, the bars it delivered inside [start_date, end_date), as delivered."""
    r = runs.where(F.col("status") == "success").select(
        "run_id", F.col("ticker").alias("run_ticker"), "start_date", "end_date")
    j = _clean_values(bars).join(r, "run_id").where(
        (F.col("bar_date") >= F.col("start_date")) & (F.col("bar_date") < F.col("end_date")))
    return j.select(
        "run_id", snapshot_name(F.col("run_ticker"), F.col("start_date"), F.col("end_date")).alias("snapshot"),
        "bar_date", *BAR_VALUE_COLUMNS)


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """One CSV folder per run and snapshot, with the vendor's header names."""
    out = snapshots.select(
        "run_id", "snapshot",
        F.date_format("bar_date", "yyyy-MM-dd").alias(CSV_BAR_HEADER[0]),
        *[F.col(c).alias(h) for c, h in zip(BAR_VALUE_COLUMNS, CSV_BAR_HEADER[1:])],
    )
    out.repartition("run_id").write.mode("overwrite").partitionBy("run_id", "snapshot").option("header", True).csv(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    schema = ("Date string, Open double, High double, Low double, Close double, "
              "`Adj Close` double, Volume bigint, run_id bigint, snapshot string")
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select(
        "run_id", "snapshot", F.to_date("Date").alias("bar_date"),
        *[F.col(f"`{h}`").alias(c) for c, h in zip(BAR_VALUE_COLUMNS, CSV_BAR_HEADER[1:])])
