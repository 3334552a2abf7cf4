"""The scoring service as a batch job: check uploads, cut windows, predict, write JSON lists.

The production models and their scalers are resolved once per job (one row
per ticker) and joined to the uploads; model tensors reach the tasks through
the co-grouped scoring in ``apply_models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.models.spark_models import forecast_series
from tickcast.operators.alignment import best_alignments
from tickcast.operators.scaling import inverse_expr, scale_expr
from tickcast.operators.series import to_series
from tickcast.operators.windows import LOOKBACK, has_null, sliding_windows
from tickcast.plans.bar_jobs import merged_bars
from tickcast.session import ensure_checkpoint_dir, run_dir
from tickcast.sources import registry, uploads
from tickcast.sources.store import ModelStore
from tickcast.sources.tables import read_table


def accepted_values(lines: DataFrame, production: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """The values of accepted uploads, scaled with the production scaler."""
    checks = uploads.validate_uploads(lines, production, lookback)
    ok = checks.where("accepted").select("request_id", "ticker")
    prod = production.select("ticker", "model_id", F.col("scaler.data_min").alias("data_min"),
                             F.col("scaler.data_max").alias("data_max"))
    vals = uploads.scan_scoring_input(lines).join(ok, "request_id").join(prod, "ticker")
    return vals.withColumn("scaled", scale_expr(F.col("value"), F.col("data_min"), F.col("data_max")))


def accepted_windows(lines: DataFrame, production: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Unlabelled 50-value windows of accepted uploads.

    For every pos i from 50 to n - 1 the window holds pos i-50..i-1, so no
    window ends at the last value.  NULL elements are kept.
    """
    return sliding_windows(accepted_values(lines, production, lookback), "scaled", ["request_id"], "pos", lookback, with_label=False, spread=True) \
        .select("request_id", "pos", "x", "ticker", "model_id", "data_min", "data_max")


def score_uploads(lines: DataFrame, production: DataFrame, tensors: DataFrame, lookback: int = LOOKBACK):
    """(predictions, skipped): price predictions per NULL-free window, and skipped windows per request."""
    ensure_checkpoint_dir(lines.sparkSession)
    values = accepted_values(lines, production, lookback).checkpoint()
    z = forecast_series(values, tensors, ["request_id"], lookback)
    preds = z.select("request_id", "pos", "model_id",
                     inverse_expr(F.col("z"), F.col("data_min"), F.col("data_max")).alias("predicted")).checkpoint()
    windows = values.groupBy("request_id").agg(F.count_if(F.col("pos") >= lookback).alias("n_windows"))
    scored = preds.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_scored"))
    skipped = windows.join(scored, "request_id", "left").select(
        "request_id", (F.col("n_windows") - F.coalesce("n_scored", F.lit(0))).alias("n_skipped"), "n_windows")
    return preds, skipped


def prediction_lists(preds: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted request: the JSON list [[p], ...] in pos order ([] when nothing was scored)."""
    lists = preds.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("pos", "predicted"))).alias("l"))
    j = accepted.select("request_id").join(lists, "request_id", "left")
    arr = F.coalesce(F.transform("l", lambda s: F.array(s["predicted"])), F.array().cast("array<array<double>>"))
    return j.select("request_id", F.size(arr).cast("bigint").alias("n_predictions"), F.to_json(arr).alias("predictions"))


def write_prediction_lists(lists: DataFrame, path: str) -> None:
    """JSON lines {"request_id": .., "predictions": [[..], ..]}, many requests to a file."""
    line = F.concat(F.lit('{"request_id":'), "request_id", F.lit(',"predictions":'), "predictions", F.lit("}"))
    lists.select(line.alias("value")).write.mode("overwrite").text(path)


def _inputs(spark: SparkSession, data_dir: str, store: ModelStore | None = None):
    store = store or ModelStore(spark, data_dir)
    return read_table(spark, data_dir, "score_uploads"), registry.production_models(store.registry()), store.tensors()


def scoring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, prod, _ = _inputs(spark, data_dir)
    return accepted_windows(lines, prod).select("request_id", "pos", "x")


def skipped_scoring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted upload, windows left unscored because they hold a NULL value, beside all windows."""
    lines, prod, _ = _inputs(spark, data_dir)
    w = accepted_windows(lines, prod)
    return w.groupBy("request_id").agg(F.count_if(has_null(F.col("x"))).alias("n_skipped"),
                                       F.count(F.lit(1)).alias("n_windows"))


def scoring_job(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Every accepted upload scored with its ticker's production model; JSON lists and skipped windows are written."""
    lines, prod, tensors = _inputs(spark, data_dir, store)
    preds, skipped = score_uploads(lines, prod, tensors)
    out = run_dir(spark, "scoring")
    preds.write.parquet(f"{out}/predictions")
    skipped.write.parquet(f"{out}/skipped_windows")
    checks = uploads.validate_uploads(lines, prod)
    checks.write.parquet(f"{out}/checks")
    write_prediction_lists(prediction_lists(preds, checks.where("accepted")), f"{out}/json")
    return preds


def write_predictions(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """The JSON list of predictions of every accepted upload, also written as files."""
    lines, prod, tensors = _inputs(spark, data_dir, store)
    lists = prediction_lists(score_uploads(lines, prod, tensors)[0], uploads.validate_uploads(lines, prod).where("accepted"))
    write_prediction_lists(lists, run_dir(spark, "prediction_lists"))
    return lists


def identify_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker and days that each upload's prices come from, beside the ticker that the upload names."""
    ensure_checkpoint_dir(spark)
    lines = read_table(spark, data_dir, "score_uploads")
    found = best_alignments(uploads.scan_scoring_input(lines).checkpoint(), to_series(merged_bars(spark, data_dir)).checkpoint())
    named = lines.where("line_no = 1").groupBy("request_id").agg(F.max("ticker").alias("named"))
    return found.join(named, "request_id", "left").select("request_id", "named", "ticker", "first_date", "last_date", "n_values", "n_matched")
