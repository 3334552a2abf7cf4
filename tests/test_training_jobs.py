"""Tuning with early stopping, the training log, and the draws of hyperparameters."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from service import write_service

from tickcast.models.lstm import fit_until_worse, init_network
from tickcast.models.spark_models import apply_models, drawn_trials
from tickcast.plans import training_jobs
from tickcast.plans.bar_jobs import dataset_fingerprint, merged_bars
from tickcast.plans.preparation import training_data
from tickcast.session import run_dir
from tickcast.sources import tracking
from tickcast.sources.store import ModelStore


@pytest.fixture(scope="module")
def service(spark):
    folder = run_dir(spark, "service")
    write_service(spark, folder, tickers=("AAA", "BBB"), n_bars=560)
    return folder


def test_draws_depend_on_seed_and_trial(spark):
    searches = spark.createDataFrame([(1, 5, 4), (2, 5, 2), (3, -5, 600), (4, 9, 0), (5, 6, 600)], "tuning_id long, seed long, n_trials int")
    rows = {(r.tuning_id, r.trial_id): tuple(r)[2:] for r in drawn_trials(searches).collect()}
    assert len(rows) == 1206 and all(rows[1, t] == rows[2, t] for t in (0, 1)) and len(set(rows.values())) == 1204
    for i, (low, high) in enumerate([(32, 128), (1, 3), (0.1, 0.5), (0.0001, 0.01), (32, 128)]):
        values = [r[i] for r in rows.values()]
        assert low <= min(values) and max(values) <= high
        assert abs(np.mean(values) - (low + high) / 2) < 0.05 * (high - low)


def test_training_stops_when_the_held_out_error_rises():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(64, 8)), rng.normal(size=64)
    settings = dict(batch_size=16, learning_rate=0.05, dropout=0.0, seed=1)
    net, kept, losses = fit_until_worse(init_network(8, 1, 2), x, y, x[:20], -y[:20], 40, 3, **settings)
    held = [h for _, h in losses]
    assert len(losses) == kept + 4 < 40 and held[kept] == min(held)  # learning y moves away from -y
    _, kept, losses = fit_until_worse(init_network(8, 1, 2), x, y, x[:20], y[:20] * np.nan, 40, 3, **settings)
    assert kept is None and len(losses) == 3


def test_tuning_keeps_the_best_epoch(spark, service):
    store = ModelStore(spark, service)
    rows = training_jobs.tuning_job(spark, service, n_trials=2, epochs=5, store=store).collect()
    trials = {}
    for r in sorted(rows, key=lambda r: (r.ticker, r.trial_id, r.step)):
        trials.setdefault((r.ticker, r.trial_id), []).append(r)
    assert trials.keys() == {(t, i) for t in ("AAA", "BBB") for i in (0, 1)}
    run_ids = {"AAA": 1, "BBB": 2}
    stops = {(r.run_id, r.trial_id): r for r in tracking.early_stopping(tracking.trial_loss_curves(store.log())).collect()}
    for (ticker, trial), steps in trials.items():
        stop = stops[run_ids[ticker], trial]
        assert [r.step for r in steps] == list(range(len(steps))) and stop.best_step == next(r.step for r in steps if r.kept)
        assert stop.stop_step == (steps[-1].step if len(steps) < 5 else stop.stop_step)
    # The newest registered model is the best trial's, and its weights give the kept error.
    windows = training_jobs.clean_windows(training_data(merged_bars(spark, service)).windows).where("split = 'eval'")
    for ticker in run_ids:
        best = min(r.val_loss for t, steps in trials.items() for r in steps if t[0] == ticker and r.kept)
        newest = store.registry().where(F.col("ticker") == ticker).orderBy(F.desc("version")).first()
        assert newest.version == 2 and newest.scaler.data_max > newest.scaler.data_min
        scored = apply_models(windows.where(F.col("ticker") == ticker).withColumn("model_id", F.lit(newest.model_id)), store.tensors(), ["pos", "y"])
        assert scored.agg(F.avg(F.pow(F.col("z") - F.col("y"), 2))).first()[0] == pytest.approx(best)
    again = training_jobs.tuning_job(spark, service, n_trials=1, epochs=2).collect()
    first = {tuple(r)[:5] for r in rows if r.trial_id == 0 and r.step < 2}
    assert {tuple(r)[:5] for r in again} == first


def test_training_logs_each_run_once(spark, service):
    store = ModelStore(spark, service, run_dir(spark, "models"))
    training_jobs.training_job(spark, service, store=store)
    log = training_jobs.training_log(spark, service, store=store)
    rows = {(r.run_id, r.trial_id, r.step, r.kind, r.name): r.value for r in log.collect()}
    published = store.log()
    assert published.count() == log.count() == len(rows)
    summary = {r.run_id: r for r in tracking.run_log(published).collect()}
    assert {i: (r.ticker_symbol, r.n_trials, r.has_error) for i, r in summary.items()} == {1: ("AAA", 1, False), 2: ("BBB", 1, False)}
    for r in tracking.best_trial(published).collect():
        assert {n: float(rows[r.run_id, None, None, "param", n]) for n in training_jobs.PARAMS} == {n: r[n] for n in training_jobs.PARAMS}
        assert float(rows[r.run_id, 0, 0, "metric", "val_loss"]) == r.val_loss and float(rows[r.run_id, None, 0, "metric", "new_mse"]) > 0
    for r in dataset_fingerprint(spark, service).collect():
        name = {"train": "training", "eval": "Eval", "test": "Test"}[r.split]
        assert json.loads(rows[{"AAA": 1, "BBB": 2}[r.ticker], None, None, "input", name]) == {"digest": r.digest, "shape": f"({r.n_rows}, 1)"}
    newest = store.registry().where("ticker = 'AAA'").orderBy(F.desc("version")).first()
    depth = store.tensors().where((F.col("model_id") == newest.model_id) & (F.col("tensor") == "kernel")).count()
    assert newest.stage == "Staging" and newest.version == 2 and depth == newest.params.num_layers == float(rows[1, None, None, "param", "num_layers"]) + 1
