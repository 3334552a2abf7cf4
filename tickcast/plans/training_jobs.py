"""Jobs that search hyperparameters and train forecasters on merged bars.

Every job takes the ``ModelStore`` it works on; what it trains and logs is published there, for later jobs to read.
Without one, it reads the tables of the data folder and publishes to a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.models.spark_models import apply_models, drawn_trials, epochs_of, fit_models, tensors_of
from tickcast.operators import profile, series
from tickcast.operators.scaling import inverse_expr
from tickcast.operators.windows import LOOKBACK, has_null
from tickcast.plans.bar_jobs import merged_bars, profile_and_validate
from tickcast.plans.evaluation import forecasts, gate
from tickcast.plans.preparation import TrainingData, training_data
from tickcast.session import ensure_checkpoint_dir, run_dir
from tickcast.sources import registry
from tickcast.sources.store import ModelStore
from tickcast.sources.tables import read_table
from tickcast.sources.tracking import log_rows

# Network of the training job when no tuning result is given.
TRAIN_PARAMS = {"units": 106, "num_layers": 4, "dropout_rate": 0.137, "learning_rate": 0.00085, "batch_size": 75}
PARAMS = list(TRAIN_PARAMS)
MOST_EPOCHS = 6
SEED = 42
#: Names under which the fingerprints of the splits are logged.
SPLIT_INPUTS = {series.TRAIN: "training", series.EVAL: "Eval", series.TEST: "Test"}


def sample_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hyperparameters of every trial of each requested search."""
    return drawn_trials(read_table(spark, data_dir, "tuning_runs").select("tuning_id", "seed", "n_trials"))


def clean_windows(windows: DataFrame) -> DataFrame:
    return windows.where(~has_null(F.col("x")) & F.col("y").isNotNull())


def _newest_runs(merged: DataFrame) -> DataFrame:
    """The download run of each ticker's newest bar; what is trained on the bars is logged for it."""
    return merged.groupBy("ticker").agg(F.max_by("run_id", "bar_date").alias("run_id"))


def registry_rows(models: DataFrame, stage: Column | None = None) -> DataFrame:
    """Registry rows of fresh models: ticker, model_id, run_id, version, the network's params, data_min and data_max."""
    types = {"units": "int", "num_layers": "int", "dropout_rate": "double", "learning_rate": "double", "batch_size": "int"}
    return models.select(
        "model_id", "ticker", "run_id", F.lit(None).cast("string").alias("parent_id"), "version",
        (F.lit(registry.NO_STAGE) if stage is None else stage).alias("stage"),
        F.current_timestamp().cast("timestamp_ntz").alias("registered_at"), F.lit(LOOKBACK).alias("lookback"),
        F.struct(*(F.col(n).cast(t).alias(n) for n, t in types.items())).alias("params"), F.struct("data_min", "data_max").alias("scaler"))


def _settings(models: DataFrame, epochs: int, seed: int) -> DataFrame:
    """What ``fit_models`` needs besides the network's params."""
    return models.withColumns({"epochs": F.lit(epochs), "seed": F.lit(seed), "init_id": F.lit(None).cast("string")})


def _tuned(windows: DataFrame, n_trials: int, seed: int, epochs: int) -> tuple[DataFrame, DataFrame]:
    """Trial networks of every ticker with train and eval windows, and the rows of ``fit_models`` for them.

    Trials train in parallel.  Each learns from the train windows and stops by its error on the eval windows.
    A trial's ``num_layers`` is as drawn; its network has one layer more (``depth``).
    """
    parts = windows.where(F.col("split").isin(series.TRAIN, series.EVAL))
    both = parts.groupBy("ticker").agg(F.count_distinct("split").alias("n")).where("n = 2")
    trials = drawn_trials(both.select("ticker", F.lit(seed).alias("seed"), F.lit(n_trials).alias("n_trials")))
    key = F.concat_ws("#", "ticker", "trial_id")
    trials = trials.select("*", (F.col("num_layers") + 1).alias("depth"), key.alias("model_key"), F.md5(F.concat(F.lit(uuid.uuid4().hex), key)).alias("model_id"))
    rows = parts.join(trials.select("ticker", "model_key"), "ticker").select("model_key", "pos", "x", "y", (F.col("split") == series.EVAL).alias("held"))
    networks = trials.drop("ticker", "trial_id", "num_layers").withColumnRenamed("depth", "num_layers")
    fitted = fit_models(rows, _settings(networks, epochs, seed)).checkpoint()
    # the kept epoch, or the last one where none had a finite error
    loss = epochs_of(fitted).groupBy("model_id").agg(F.max_by("val_loss", F.struct("kept", "step")).alias("val_loss"))
    return trials.join(loss, "model_id").checkpoint(), fitted


def _trial_log(job: str, trials: DataFrame, fitted: DataFrame, runs: DataFrame) -> DataFrame:
    """Log rows of all trials: their params, and both losses of every epoch."""
    tracked = trials.join(runs, "ticker")
    losses = tracked.select("run_id", "trial_id", "model_id").join(epochs_of(fitted), "model_id")
    return log_rows(job, tracked, "param", {n: F.col(n) for n in PARAMS}).unionByName(
        log_rows(job, losses, "metric", {n: F.col(n) for n in ("loss", "val_loss")}, F.col("step")))


def tune(spark: SparkSession, data_dir: str, n_trials: int = 1, seed: int = SEED, epochs: int = 1,
         store: ModelStore | None = None) -> DataFrame:
    """One trial network per sampled trial and ticker, scored by eval MSE; trials train in parallel."""
    ensure_checkpoint_dir(spark)
    store = store or ModelStore(spark, data_dir)
    merged = merged_bars(spark, data_dir)
    trials, fitted = _tuned(clean_windows(training_data(merged).windows).checkpoint(), n_trials, seed, epochs)
    store.publish(model_tensors=tensors_of(fitted), tracking_log=_trial_log("tune", trials, fitted, _newest_runs(merged)))
    return trials.select("ticker", "trial_id", *PARAMS, "val_loss")


def tuning_job(spark: SparkSession, data_dir: str, n_trials: int = 1, seed: int = SEED, epochs: int = MOST_EPOCHS,
               store: ModelStore | None = None) -> DataFrame:
    """Tune with early stopping: the losses of every epoch of each trial, and which epoch's weights are kept.

    Every trial's model is registered with its scaler, the better ones later, so a ticker's best trial is the
    newest model that ``compare_models`` finds.
    """
    ensure_checkpoint_dir(spark)
    store = store or ModelStore(spark, data_dir)
    merged = merged_bars(spark, data_dir)
    data, runs = training_data(merged), _newest_runs(merged)
    trials, fitted = _tuned(clean_windows(data.windows).checkpoint(), n_trials, seed, epochs)
    # NaN is the greatest double, so diverged trials come first
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("val_loss").desc(), F.col("trial_id").desc()))
    ranked = trials.withColumn("rank", rank).join(registry.next_versions(trials.select("ticker").distinct(), store.registry()), "ticker")
    models = ranked.withColumns({"version": F.col("version") + F.col("rank") - 1, "num_layers": F.col("depth")}).join(runs, "ticker").join(data.scaler, "ticker")
    store.publish(model_tensors=tensors_of(fitted), model_registry=registry_rows(models), tracking_log=_trial_log("tuning_job", trials, fitted, runs))
    return trials.select("ticker", "trial_id", "model_id").join(epochs_of(fitted), "model_id").drop("model_id")


def train(spark: SparkSession, data_dir: str, params: dict | None = None, seed: int = SEED, epochs: int = 1,
          store: ModelStore | None = None) -> DataFrame:
    """One network per ticker on its train windows; MSEs come from the stored model."""
    ensure_checkpoint_dir(spark)
    store = store or ModelStore(spark, data_dir)
    merged = merged_bars(spark, data_dir)
    data = training_data(merged)
    windows = clean_windows(data.windows).where(F.col("split").isin(series.TRAIN, series.EVAL)).checkpoint()
    learned = windows.where(F.col("split") == series.TRAIN)
    settings = {**TRAIN_PARAMS, **(params or {})}
    models = learned.select("ticker").distinct().select(
        "ticker", F.md5(F.concat(F.lit(uuid.uuid4().hex), "ticker")).alias("model_id"), *[F.lit(v).alias(k) for k, v in settings.items()])
    fitted = fit_models(learned.withColumnRenamed("ticker", "model_key"), _settings(models.withColumnRenamed("ticker", "model_key"), epochs, seed)).checkpoint()
    registered = models.join(data.scaler, "ticker").join(registry.next_versions(models, store.registry()), "ticker").join(_newest_runs(merged), "ticker")
    losses = registered.select("run_id", "model_id").join(epochs_of(fitted), "model_id")
    log = log_rows("train", registered, "param", {n: F.col(n) for n in settings}).unionByName(
        log_rows("train", losses, "metric", {"loss": F.col("loss")}, F.col("step")))
    store.publish(model_tensors=tensors_of(fitted), model_registry=registry_rows(registered), tracking_log=log)
    scored = apply_models(windows.join(models.select("ticker", "model_id"), "ticker"), tensors_of(fitted), ["ticker", "split", "pos", "y"], single=True)
    err = F.pow(F.col("z") - F.col("y"), 2)
    return scored.groupBy("ticker", "model_id").agg(
        F.count_if(F.col("split") == series.TRAIN).alias("n_train"), F.avg(F.when(F.col("split") == series.TRAIN, err)).alias("train_mse"),
        F.avg(F.when(F.col("split") == series.EVAL, err)).alias("eval_mse"))


def _production_errors(store: ModelStore, merged: DataFrame, tickers: DataFrame) -> DataFrame:
    """Test MSE of each ticker's production model, in prices."""
    models = registry.production_models(store.registry()).join(tickers, "ticker", "left_semi").select(
        "ticker", "model_id", "scaler.data_min", "scaler.data_max")
    found = forecasts(series.chronological_split(series.to_series(merged)), models, store.tensors())
    return found.groupBy("ticker").agg(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("production_mse"))


def _training_log(job: str, data: TrainingData, merged: DataFrame, runs: DataFrame, result: DataFrame, best: DataFrame) -> DataFrame:
    """Run-level log rows: the download, the chosen params, test errors, and fingerprints of the splits."""
    dates = {n: F.date_format(n, "yyyy-MM-dd") for n in ("start_date", "end_date")}
    tracked = best.join(_newest_runs(merged), "ticker")
    asked = tracked.join(runs.select("run_id", "start_date", "end_date"), "run_id").drop("trial_id")
    errors = result.join(tracked.select("ticker", "run_id"), "ticker")
    prints = profile.dataset_fingerprint(series.to_series(data.split_bars, keys=("ticker", "split")), ["bar_date", "value"], ["ticker", "split"])
    prints = prints.join(tracked.select("ticker", "run_id"), "ticker")
    described = F.to_json(F.struct("digest", F.format_string("(%d, 1)", "n_rows").alias("shape")))
    return (
        log_rows(job, asked, "param", {"ticker_symbol": F.col("ticker"), **dates, **{n: F.col(n) for n in PARAMS}})
        .unionByName(log_rows(job, errors, "metric", {n: F.col(n) for n in ("new_mse", "production_mse")}, F.lit(0)))
        .unionByName(log_rows(job, prints, "input", {name: F.when(F.col("split") == split, described) for split, name in SPLIT_INPUTS.items()}))
    )


def _train_and_gate(spark: SparkSession, data_dir: str, n_trials: int, seed: int, epochs: int, store: ModelStore) -> tuple[DataFrame, DataFrame]:
    """Results per ticker and log rows of the training job, both published."""
    ensure_checkpoint_dir(spark)
    out = run_dir(spark, "training_job")
    merged = merged_bars(spark, data_dir)
    data = training_data(merged)
    windows = clean_windows(data.windows).checkpoint()
    profile_and_validate(spark, data_dir, run_id=out.rsplit("/", 1)[-1], out=f"{out}/reports")
    trials, tried = _tuned(windows, n_trials, seed, epochs)
    # NaN is the greatest double, so a diverged trial is taken only where all trials diverged
    best = trials.groupBy("ticker").agg(F.min_by(F.struct("trial_id", *PARAMS, "depth"), F.struct("val_loss", "trial_id")).alias("b")).select("ticker", "b.*")
    models = best.withColumns({"num_layers": F.col("depth"), "model_id": F.md5(F.concat(F.lit(out), "ticker"))}).drop("trial_id", "depth")
    learned = windows.where(F.col("split") == series.TRAIN).join(models.select("ticker"), "ticker")
    fitted = fit_models(learned.withColumnRenamed("ticker", "model_key"), _settings(models.withColumnRenamed("ticker", "model_key"), epochs, seed)).checkpoint()
    tested = windows.where(F.col("split") == series.TEST).join(models.select("ticker", "model_id"), "ticker").join(data.scaler, "ticker")
    price = lambda c: inverse_expr(F.col(c), F.col("data_min"), F.col("data_max"))
    scored = apply_models(tested, tensors_of(fitted), ["ticker", "bar_date", "y", "data_min", "data_max"], single=True).select(
        "ticker", "bar_date", price("y").alias("actual"), price("z").alias("predicted"))
    # scored once: the gate and the chart both read these rows
    scored.write.parquet(f"{out}/actual_vs_predicted")
    scored = spark.read.parquet(f"{out}/actual_vs_predicted")
    new = scored.groupBy("ticker").agg(F.count("*").alias("n_test"), F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("new_mse"))
    result = models.select("ticker", "model_id").join(new, "ticker", "left").join(_production_errors(store, merged, models), "ticker", "left").select(
        "ticker", "model_id", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "new_mse", "production_mse",
        F.coalesce(gate(F.col("production_mse"), F.col("new_mse")), F.lit(False)).alias("staged")).checkpoint()
    registered = models.join(result.select("ticker", "staged"), "ticker").join(data.scaler, "ticker").join(
        registry.next_versions(models, store.registry()), "ticker").join(_newest_runs(merged), "ticker")
    stage = F.when(F.col("staged"), registry.STAGING).otherwise(registry.NO_STAGE)
    log = _training_log("training_job", data, merged, read_table(spark, data_dir, "download_runs"), result, best).unionByName(
        _trial_log("training_job", trials, tried, _newest_runs(merged))).checkpoint()
    store.publish(model_tensors=tensors_of(tried).unionByName(tensors_of(fitted)), model_registry=registry_rows(registered, stage), tracking_log=log)
    return result, log


def training_job(spark: SparkSession, data_dir: str, n_trials: int = 1, seed: int = SEED, epochs: int = 1,
                 store: ModelStore | None = None) -> DataFrame:
    """Merged bars to a tuned, trained model per ticker, gated against production on test windows."""
    return _train_and_gate(spark, data_dir, n_trials, seed, epochs, store or ModelStore(spark, data_dir))[0]


def training_log(spark: SparkSession, data_dir: str, n_trials: int = 1, seed: int = SEED, epochs: int = 1,
                 store: ModelStore | None = None) -> DataFrame:
    """Run the training job and return what it has added to the tracking log."""
    return _train_and_gate(spark, data_dir, n_trials, seed, epochs, store or ModelStore(spark, data_dir))[1].drop("job")
