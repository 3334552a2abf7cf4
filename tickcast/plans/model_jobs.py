"""Jobs that apply, compare, gate, release and retrain forecasters.

Every job takes the ``ModelStore`` whose models it works on and to which it publishes; without one, it works on the
tables of the data folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.models.spark_models import apply_models, forecast_series, train_models
from tickcast.operators import outliers, series
from tickcast.operators.scaling import inverse_expr, scale_expr
from tickcast.operators.windows import LOOKBACK, has_null, sliding_windows
from tickcast.plans.bar_jobs import merged_bars
from tickcast.plans.evaluation import forecasts, gate, roc_auc as auc_of, split_mse
from tickcast.plans.training_jobs import SEED, clean_windows
from tickcast.session import ensure_checkpoint_dir
from tickcast.sources import landing, registry
from tickcast.sources.store import ModelStore
from tickcast.sources.tables import read_table

RETRAIN_LEARNING_RATE = 0.001
HOLDOUT_FRACTION = 0.2


def _split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.chronological_split(series.to_series(merged_bars(spark, data_dir)))


def _models_with_scaler(models: DataFrame) -> DataFrame:
    return models.select("ticker", "model_id", F.col("scaler.data_min").alias("data_min"),
                         F.col("scaler.data_max").alias("data_max"))


def _production_forecasts(spark: SparkSession, data_dir: str, store: ModelStore | None, splits=("test",)) -> DataFrame:
    store = store or ModelStore(spark, data_dir)
    models = _models_with_scaler(registry.production_models(store.registry()))
    return forecasts(_split_series(spark, data_dir), models, store.tensors(), splits)


def predict(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Production-model predictions of each test window's open, in price units."""
    return _production_forecasts(spark, data_dir, store).select("ticker", "model_id", "bar_date", "actual", "predicted")


def mse(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Production-model MSE per split: scaled on train and eval, prices on test."""
    p = _production_forecasts(spark, data_dir, store, ("train", "eval", "test"))
    return split_mse(p).select("ticker", "split", "model_id", F.col("n_windows").cast("bigint"), "mse")


def _both_models(spark: SparkSession, data_dir: str, store: ModelStore) -> DataFrame:
    """Test-window predictions of each ticker's production model and newest challenger."""
    reg = store.registry()
    prod = registry.production_models(reg).select("ticker", F.col("model_id").alias("production_id"))
    chal = registry.challenger_models(reg).select("ticker", F.col("model_id").alias("challenger_id"))
    pairs = chal.join(prod, "ticker", "left")
    models = _models_with_scaler(reg.join(
        pairs.select("ticker", F.explode(F.array("production_id", "challenger_id")).alias("model_id")),
        ["ticker", "model_id"], "left_semi"))
    return forecasts(_split_series(spark, data_dir), models, store.tensors()).join(pairs, "ticker")


def compare_models(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Test MSE in prices of each ticker's production model and newest challenger on the same windows."""
    p = _both_models(spark, data_dir, store or ModelStore(spark, data_dir))
    err = F.pow(F.col("predicted") - F.col("actual"), 2)
    agg = p.groupBy("ticker", "production_id", "challenger_id").agg(
        F.count_if(F.col("model_id") == F.col("challenger_id")).alias("n_windows"),
        F.avg(F.when(F.col("model_id") == F.col("production_id"), err)).alias("production_mse"),
        F.avg(F.when(F.col("model_id") == F.col("challenger_id"), err)).alias("challenger_mse"),
    )
    return agg.where(F.col("n_windows") > 0).select(
        "ticker", "production_id", "challenger_id", F.col("n_windows").cast("bigint"), "production_mse",
        "challenger_mse")


def _verdicts(spark: SparkSession, data_dir: str, store: ModelStore) -> DataFrame:
    """For each challenger, whether it beats the production model; stored, so it is found once."""
    ensure_checkpoint_dir(spark)
    return compare_models(spark, data_dir, store).select(
        "ticker", "challenger_id", gate(F.col("production_mse"), F.col("challenger_mse")).alias("staged")).checkpoint()


def promote(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Stage each challenger whose production error is strictly higher (or absent).

    Staged challengers are published with the stage 'Staging'; nothing is archived and nothing is moved to
    production here.
    """
    store = store or ModelStore(spark, data_dir)
    decided = _verdicts(spark, data_dir, store)
    staged = decided.where("staged").select(F.col("challenger_id").alias("model_id"))
    store.publish(model_registry=store.registry().join(staged, "model_id", "left_semi").withColumn("stage", F.lit(registry.STAGING)))
    return decided


def release_job(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Put challengers that win the comparison into production, and archive the models they replace.

    All stages change in one publication.  The result has every model's stage before and after.
    """
    store = store or ModelStore(spark, data_dir)
    winners = _verdicts(spark, data_dir, store).where("staged").select("ticker", "challenger_id")
    before = store.registry()
    stage = (F.when(F.col("model_id") == F.col("challenger_id"), registry.PRODUCTION)
             .when(F.col("challenger_id").isNotNull() & (F.col("stage") == registry.PRODUCTION), registry.ARCHIVED)
             .otherwise(F.col("stage")))
    stages = before.join(winners, "ticker", "left").withColumn("new_stage", stage)
    changed = stages.where("stage != new_stage").withColumn("stage", F.col("new_stage"))
    store.publish(model_registry=changed.select(*before.columns))
    return stages.select("model_id", "ticker", F.col("stage").alias("old_stage"), "new_stage")


def backtest_job(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Each model's error on the days on which it was its ticker's newest, beside that of the last value.

    Days and registrations of a ticker are put in one order of time, so every day finds the model before it without
    a join of days with models.  A model sees the 50 days before its first one, too.
    """
    ensure_checkpoint_dir(spark)
    store = store or ModelStore(spark, data_dir)
    tensors = store.tensors()
    models = store.registry().join(tensors.select("model_id").distinct(), "model_id", "left_semi").select(
        "ticker", F.col("registered_at").alias("at"), F.lit(1).alias("is_model"), F.struct("model_id", "scaler.data_min", "scaler.data_max").alias("model"))
    days = series.row_position(series.to_series(merged_bars(spark, data_dir)), length=None).withColumns(
        {"at": F.col("bar_date").cast("timestamp_ntz"), "is_model": F.lit(0)})
    # a model registered at midnight comes after that day
    in_time = Window.partitionBy("ticker").orderBy("at", "is_model", "model.model_id")
    known = days.unionByName(models, allowMissingColumns=True).withColumn("model", F.last("model", ignorenulls=True).over(in_time)).where("is_model = 0")
    by_day = Window.partitionBy("ticker").orderBy("pos")
    seen_by = F.array_distinct(F.collect_list("model").over(by_day.rowsBetween(0, LOOKBACK)))
    rows = known.withColumns({"last": F.lag("value").over(by_day), "seen_by": seen_by}).select(
        "ticker", "pos", "bar_date", "value", "last", F.col("model.model_id").alias("own"), F.explode("seen_by").alias("m"))
    rows = rows.select("ticker", "pos", "bar_date", "value", "last", "m.*", F.coalesce(F.col("own") == F.col("m.model_id"), F.lit(False)).alias("asked"),
                       scale_expr(F.col("value"), F.col("m.data_min"), F.col("m.data_max")).alias("scaled")).checkpoint()
    scored = forecast_series(rows, tensors, ["ticker"]).where("value is not null")
    predicted = inverse_expr(F.col("z"), F.col("data_min"), F.col("data_max"))
    rmse = lambda forecast: F.sqrt(F.avg(F.pow(forecast - F.col("value"), 2)))
    return scored.groupBy("ticker", "model_id").agg(
        F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date"), F.count("*").alias("n_days"),
        rmse(predicted).alias("rmse"), rmse(F.col("last")).alias("last_value_rmse"))


def actual_vs_predicted(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Test-window actual opens beside the production and challenger predictions."""
    p = _both_models(spark, data_dir, store or ModelStore(spark, data_dir)).where(F.col("production_id").isNotNull())
    return p.groupBy("ticker", "bar_date").agg(
        F.first("actual").alias("actual"),
        F.max(F.when(F.col("model_id") == F.col("production_id"), F.col("predicted"))).alias("production_pred"),
        F.max(F.when(F.col("model_id") == F.col("challenger_id"), F.col("predicted"))).alias("challenger_pred"),
    ).where(F.col("production_pred").isNotNull() & F.col("challenger_pred").isNotNull())


def next_day_forecast(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """The production model's forecast of the next open after each ticker's last merged bar."""
    store = store or ModelStore(spark, data_dir)
    prod = _models_with_scaler(registry.production_models(store.registry()))
    s = series.row_position(series.to_series(merged_bars(spark, data_dir)))
    j = s.join(prod, "ticker").withColumn("scaled", scale_expr(F.col("value"), F.col("data_min"),
                                                                 F.col("data_max")))
    # only the last LOOKBACK rows of each series are kept before the group, which combines them map-side
    tail = j.where((F.col("n") >= LOOKBACK) & (F.col("pos") >= F.col("n") - LOOKBACK))
    last = tail.groupBy("ticker", "model_id", "data_min", "data_max").agg(
        F.max_by("bar_date", "pos").alias("bar_date"),
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "scaled"))), lambda r: r["scaled"]).alias("x"))
    last = last.where(~has_null(F.col("x")))
    scored = apply_models(last.select("ticker", "model_id", "bar_date", "data_min", "data_max", "x"),
                          store.tensors(), ["ticker", "bar_date", "data_min",
                                                                         "data_max"])
    return scored.select("ticker", "model_id", F.col("bar_date").alias("last_date"),
                         inverse_expr(F.col("z"), F.col("data_min"), F.col("data_max")).alias("predicted"))


def roc_auc(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """ROC AUC of the production model as an up/down classifier on test windows.

    The label is whether the next open rose above the window's last value; the
    score is 0.5 plus the forecast rise in scaled units, clipped to [0, 1].
    """
    last = scale_expr(F.col("last"), F.col("data_min"), F.col("data_max"))
    scored = _production_forecasts(spark, data_dir, store).select(
        "ticker", "model_id", (F.col("y") > last).alias("label"), (F.lit(0.5) + F.col("z") - last).alias("score"))
    return auc_of(scored, ["ticker", "model_id"]).select(
        "ticker", "model_id", (F.col("n_positive") + F.col("n_negative")).cast("bigint").alias("n_windows"), "auc")


def retrain_windows_of(landed: DataFrame, production: DataFrame) -> DataFrame:
    """Landed bars of tickers with a production model: latest delivery per day wins, open forward
    filled, IQR-filtered on open, scaled with the production scaler, 50-step windows with no splits."""
    order = F.struct("arrived_at", "line_no")
    per_day = landed.groupBy("ticker", "bar_date").agg(F.max_by("open", order).alias("open"))
    s = series.forward_fill(per_day, ["open"])
    s = outliers.iqr_filter(s, ["open"])
    prod = _models_with_scaler(production)
    j = s.join(prod, "ticker").withColumn("scaled", scale_expr(F.col("open"), F.col("data_min"), F.col("data_max")))
    w = sliding_windows(j, "scaled", ["ticker"], "pos")
    return w.select("ticker", "pos", "bar_date", "x", "y", "model_id", "data_min", "data_max")


def retrain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = landing.good_rows(landing.ingest_landing(read_table(spark, data_dir, "retrain_landing")))
    prod = registry.production_models(read_table(spark, data_dir, "model_registry"))
    return retrain_windows_of(landed, prod).select("ticker", "pos", "bar_date", "x", "y")


def retrain_models(spark: SparkSession, windows: DataFrame, production: DataFrame, store: ModelStore, seed: int = SEED,
                   holdout: float = HOLDOUT_FRACTION, version: Column | None = None, key: str | None = None) -> DataFrame:
    """Continue each ticker's production model on its windows for one epoch and publish the child.

    Training uses the first 80% of the windows in order, and at least one; both MSEs
    (scaled) are taken on the held-out rest and are NULL if nothing is left.  Only the parent's weights and batch size
    carry over: the optimiser is a fresh Adam at its default rate and no
    dropout is applied.  The child keeps the parent's scaler and gets its parent's version + 1, or ``version``, an
    expression over the columns of ``production``.  A repeated run with the same ``key`` replaces what the first one
    published.
    """
    w = clean_windows(windows)
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("pos")) - 1
    w = w.withColumn("n_windows", n).withColumn("r", rank) \
        .withColumn("held", F.col("r") >= F.greatest(F.lit(1), F.floor(F.col("n_windows") * F.lit(1.0 - holdout)))).checkpoint()
    parents = production.withColumns({"parent_id": F.col("model_id"), "child_version": F.col("version") + 1 if version is None else version})
    cfg = w.select("ticker").distinct().join(parents, "ticker").select(
        "ticker", F.col("ticker").alias("model_key"),
        F.md5(F.concat_ws("#", F.lit(key or uuid.uuid4().hex), "ticker", "parent_id")).alias("model_id"),
        F.col("params.units").alias("units"), F.col("params.num_layers").alias("num_layers"),
        F.lit(0.0).alias("dropout_rate"), F.lit(RETRAIN_LEARNING_RATE).alias("learning_rate"),
        F.col("params.batch_size").alias("batch_size"), F.lit(1).alias("epochs"), F.lit(seed).alias("seed"),
        F.col("parent_id").alias("init_id")).checkpoint()
    # The ids, one for each ticker, go to all tasks: so the weights of other models are neither shuffled nor read again below.
    tensors = store.tensors().join(F.broadcast(cfg.select(F.col("init_id").alias("model_id"))), "model_id", "left_semi").checkpoint()
    fitted = train_models(w.where(~F.col("held")).select(F.col("ticker").alias("model_key"), "pos", "x", "y"), cfg.drop("ticker"), tensors).checkpoint()
    both = w.where("held").join(cfg.select("ticker", F.col("model_id").alias("child_id"), F.col("init_id").alias("parent_id")), "ticker")

    def error(model: str, weights: DataFrame, name: str) -> DataFrame:
        z = apply_models(both.select("ticker", "pos", "y", F.col(model).alias("model_id"), "x"), weights, ["ticker", "pos", "y"])
        return z.groupBy("ticker").agg(F.avg(F.pow(F.col("z") - F.col("y"), 2)).alias(name))

    counts = w.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_windows"))
    res = cfg.select("ticker", "model_id", F.col("init_id").alias("parent_id")).join(counts, "ticker") \
        .join(error("parent_id", tensors, "mse_before"), "ticker", "left").join(error("child_id", fitted, "mse_after"), "ticker", "left").checkpoint()
    child = res.select("model_id", "ticker", "parent_id").join(parents.drop("model_id"), ["ticker", "parent_id"]).select(
        "model_id", "ticker", "run_id", "parent_id", F.col("child_version").cast("bigint").alias("version"),
        F.lit(registry.NO_STAGE).alias("stage"), F.current_timestamp().cast("timestamp_ntz").alias("registered_at"),
        "lookback", F.col("params").withField("learning_rate", F.lit(None).cast("double")).alias("params"), "scaler")
    store.publish(key, model_tensors=fitted, model_registry=child)
    return res


def retrain(spark: SparkSession, data_dir: str, seed: int = SEED, store: ModelStore | None = None) -> DataFrame:
    """Continue each ticker's production model on its landed retraining windows for one epoch."""
    ensure_checkpoint_dir(spark)
    store = store or ModelStore(spark, data_dir)
    landed = landing.good_rows(landing.ingest_landing(read_table(spark, data_dir, "retrain_landing")))
    prod = registry.production_models(store.registry())
    return retrain_models(spark, retrain_windows_of(landed, prod), prod, store, seed)
