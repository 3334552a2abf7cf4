"""Jobs over the merged daily bars: ingest, series shaping, cleaning, scaling, windows,
profiles, validation and the forecasting baselines.  Each is (spark, data_dir) -> DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import BAR_VALUE_COLUMNS
from tickcast.operators import long_series, outliers, profile, scaling, series, validate, windows
from tickcast.operators.series import EVAL
from tickcast.plans.preparation import TrainingData, clean_train, raw_split, split_bars, training_data
from tickcast.plans.reports import anomalies_json, profile_json, write_reports
from tickcast.session import run_dir
from tickcast.sources import bars as bar_source
from tickcast.sources import tracking
from tickcast.sources.store import ModelStore
from tickcast.sources.tables import read_table

SCAN_TICKERS = ["ZENT", "QLOR"]
SCAN_START, SCAN_END = "2015-01-01", "2020-01-01"
REPORT_RUN_ID = "profile-1"


def merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bars of all downloads in ``data_dir``."""
    return bar_source.merge_bar_downloads(read_table(spark, data_dir, "bar_downloads"),
                                          read_table(spark, data_dir, "download_runs"))


def merge_bar_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every delivered bar into the current table, written partitioned by ticker.

    Rows dropped as failed, off-ticker, out of range or weekend are counted in
    ``_drops`` beside the table.
    """
    out = run_dir(spark, "merged_bars")
    bars, runs = read_table(spark, data_dir, "bar_downloads"), read_table(spark, data_dir, "download_runs")
    bar_source.merge_drop_counts(bars, runs).write.mode("overwrite").parquet(f"{out}/_drops")
    table = bar_source.upsert_merged_bars(spark, bars, runs, f"{out}/bars")
    return table.select(*bar_source.MERGED_COLUMNS)


def merge_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered bar rows left out of the merge, per reason: failed_run, other_ticker, out_of_range, weekend."""
    return bar_source.merge_drop_counts(read_table(spark, data_dir, "bar_downloads"),
                                        read_table(spark, data_dir, "download_runs"))


def null_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and split, prepared windows holding a NULL in x or y, beside all windows."""
    w = training_data(merged_bars(spark, data_dir)).windows
    return w.groupBy("ticker", "split").agg(
        F.count_if(windows.has_null(F.col("x")) | F.col("y").isNull()).alias("n_null_windows"),
        F.count(F.lit(1)).alias("n_windows"))


def scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_source.scan_prices(merged_bars(spark, data_dir), SCAN_TICKERS, SCAN_START, SCAN_END)


def download_snapshot(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Per successful run, its in-range bars; each snapshot is also written as a CSV folder, and its request is logged."""
    runs = read_table(spark, data_dir, "download_runs")
    snaps = bar_source.download_snapshot(read_table(spark, data_dir, "bar_downloads"), runs)
    bar_source.write_snapshots(snaps, f"{run_dir(spark, 'snapshots')}/csv")
    asked = runs.where(F.col("status") == "success").withColumns({n: F.date_format(n, "yyyy-MM-dd") for n in ("start_date", "end_date")})
    log = tracking.log_rows("download_snapshot", asked, "param", {"ticker_symbol": F.col("ticker"), "start_date": F.col("start_date"), "end_date": F.col("end_date")})
    (store or ModelStore(spark, data_dir)).publish(tracking_log=log)
    return snaps


def to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.to_series(merged_bars(spark, data_dir))


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.row_position(series.to_series(merged_bars(spark, data_dir))).select("ticker", "bar_date", "pos", "n")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    s = series.chronological_split(series.to_series(merged_bars(spark, data_dir)))
    return s.select("ticker", "bar_date", "pos", "split", "value")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    m = merged_bars(spark, data_dir)
    return series.forward_fill(m.select("ticker", "bar_date", *BAR_VALUE_COLUMNS), BAR_VALUE_COLUMNS)


def long_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars of ``forward_fill`` with their positions, block by block, so that no task needs a whole series."""
    m = merged_bars(spark, data_dir).select("ticker", "bar_date", *BAR_VALUE_COLUMNS)
    return long_series.number_and_fill(m, BAR_VALUE_COLUMNS)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_fences(series.to_series(merged_bars(spark, data_dir)))


def large_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact fences of ``iqr_fences`` from counts of value ranges, so that no task needs all values of a ticker."""
    return long_series.large_iqr_fences(series.to_series(merged_bars(spark, data_dir)))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.approx_iqr_fences(series.to_series(merged_bars(spark, data_dir)))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    sb = split_bars(merged_bars(spark, data_dir))
    kept = clean_train(sb, columns=BAR_VALUE_COLUMNS, filter_columns=BAR_VALUE_COLUMNS)
    return kept.select("ticker", "bar_date", "pos", *BAR_VALUE_COLUMNS)


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_data(merged_bars(spark, data_dir)).scaler


def minmax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_data(merged_bars(spark, data_dir)).scaled.select("ticker", "split", "pos", "bar_date", "scaled")


def minmax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    td = training_data(merged_bars(spark, data_dir))
    return scaling.minmax_inverse(td.scaled, td.scaler).select("ticker", "split", "pos", "restored")


def supervised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_data(merged_bars(spark, data_dir)).windows


def prepare_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows written partitioned by ticker and split, with the scaler and NULL-window counts beside them."""
    td = training_data(merged_bars(spark, data_dir))
    out = run_dir(spark, "training_windows")
    td.windows.write.mode("overwrite").partitionBy("ticker", "split").parquet(f"{out}/windows")
    written = spark.read.parquet(f"{out}/windows")
    td.scaler.write.mode("overwrite").partitionBy("ticker").parquet(f"{out}/scaler")
    null_windows = written.groupBy("ticker", "split").agg(
        F.count_if(windows.has_null(F.col("x")) | F.col("y").isNull()).alias("n_null_windows"),
        F.count(F.lit(1)).alias("n_windows"))  # the same counts null_window_counts returns
    null_windows.write.mode("overwrite").parquet(f"{out}/null_windows")
    return written.select("ticker", "split", "pos", "bar_date", "x", "y")


def _baseline(td: TrainingData, forecast: Column, usable: Column) -> DataFrame:
    """RMSE in prices of ``forecast``, over all rows with a full window before them that is ``usable``."""
    rows = td.scaled.select("ticker", "split", "pos", F.col("scaled").alias("y"), forecast.alias("f"), usable.alias("usable"))
    j = rows.where((F.col("pos") >= windows.LOOKBACK) & F.col("usable") & F.col("y").isNotNull()).join(td.scaler, "ticker")
    f, y = (scaling.inverse_expr(F.col(c), F.col("data_min"), F.col("data_max")) for c in ("f", "y"))
    return j.groupBy("ticker", "split").agg(
        F.count(F.lit(1)).alias("n_windows"), F.sqrt(F.avg(F.pow(f - y, 2))).alias("rmse"))


def last_value_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE in prices of forecasting the next open as the window's last value."""
    last = F.lag("scaled").over(Window.partitionBy("ticker", "split").orderBy("pos"))
    return _baseline(training_data(merged_bars(spark, data_dir)), last, last.isNotNull())


def window_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE in prices of forecasting the next open as the mean of the window."""
    before = Window.partitionBy("ticker", "split").orderBy("pos").rowsBetween(-windows.LOOKBACK, -1)
    complete = F.count("scaled").over(before) == windows.LOOKBACK
    return _baseline(training_data(merged_bars(spark, data_dir)), F.avg("scaled").over(before), complete)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.select_numeric(read_table(spark, data_dir, "bar_downloads"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(read_table(spark, data_dir, "bar_downloads"))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(merged_bars(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_describe(merged_bars(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(series.to_series(merged_bars(spark, data_dir)))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.box_stats(series.to_series(merged_bars(spark, data_dir)))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.chart_series(merged_bars(spark, data_dir))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    s = series.chronological_split(series.to_series(merged_bars(spark, data_dir)))
    return profile.dataset_fingerprint(s, ["bar_date", "value"], ["ticker", "split"])


def _drift_profiles(merged: DataFrame):
    sb = split_bars(merged)
    train_clean = clean_train(sb, columns=BAR_VALUE_COLUMNS, filter_columns=["open"])
    eval_raw = raw_split(sb, EVAL)
    return train_clean, eval_raw, profile.describe(train_clean), profile.describe(eval_raw)


def mean_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, tp, ep = _drift_profiles(merged_bars(spark, data_dir))
    return validate.mean_drift(tp, ep)


def std_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, tp, ep = _drift_profiles(merged_bars(spark, data_dir))
    return validate.std_drift(tp, ep)


def list_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    eval_raw = raw_split(split_bars(merged_bars(spark, data_dir)), EVAL)
    return outliers.list_outliers(eval_raw, BAR_VALUE_COLUMNS)


def _anomalies(merged: DataFrame):
    train_clean, eval_raw, tp, ep = _drift_profiles(merged)
    report = validate.anomaly_report(
        eval_raw, outliers.list_outliers(eval_raw, BAR_VALUE_COLUMNS),
        validate.mean_drift(tp, ep), validate.std_drift(tp, ep))
    return train_clean, eval_raw, tp, report


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomalies(merged_bars(spark, data_dir))[3]


def profile_and_validate(spark: SparkSession, data_dir: str, run_id: str = REPORT_RUN_ID,
                         out: str | None = None) -> DataFrame:
    """Profile cleaned train rows and check raw eval rows; both reports written under run_id."""
    train_clean, eval_raw, tp, report = _anomalies(merged_bars(spark, data_dir))
    out = out or run_dir(spark, "reports")
    prof = profile_json(train_clean, tp, run_id)
    anom = anomalies_json(report, eval_raw.select("ticker").distinct(), run_id)
    write_reports(prof, f"{out}/profile")
    write_reports(anom, f"{out}/anomalies")
    return report


def write_profile(spark: SparkSession, data_dir: str, run_id: str = REPORT_RUN_ID) -> DataFrame:
    sb = split_bars(merged_bars(spark, data_dir))
    train_clean = clean_train(sb, columns=BAR_VALUE_COLUMNS, filter_columns=["open"])
    prof = profile_json(train_clean, profile.describe(train_clean), run_id)
    out = run_dir(spark, "profile_reports")
    write_reports(prof, out)
    return prof


def write_anomalies(spark: SparkSession, data_dir: str, run_id: str = REPORT_RUN_ID) -> DataFrame:
    _, eval_raw, _, report = _anomalies(merged_bars(spark, data_dir))
    anom = anomalies_json(report, eval_raw.select("ticker").distinct(), run_id)
    out = run_dir(spark, "anomaly_reports")
    write_reports(anom, out)
    return anom
