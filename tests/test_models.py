"""The forecaster kernel and its Spark training and scoring."""

import numpy as np
from pyspark.sql import functions as F

from tickcast.models import lstm
from tickcast.models.lstm import Network, fit_epochs, forward, backward, init_network
from tickcast.models.spark_models import _seed_of, apply_models, train_models


def test_gradient_matches_finite_differences():
    net = init_network(3, 2, seed=0)
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(4, 5)), rng.normal(size=4)

    def loss():
        return float(np.mean((forward(net, x) - y) ** 2))

    pred, cache = forward(net, x, keep_cache=True)
    grads = backward(net, cache, 2 * (pred - y) / len(y))
    for a, g in zip(net.arrays(), grads):
        idx = tuple(0 for _ in a.shape)
        old = a[idx]
        a[idx] = old + 1e-6
        lp = loss()
        a[idx] = old - 1e-6
        lm = loss()
        a[idx] = old
        num = (lp - lm) / 2e-6
        assert abs(num - g[idx]) <= 1e-5 * (abs(num) + abs(g[idx])) + 1e-8


def _sine_windows(n=1000, lookback=50):
    v = np.sin(2 * np.pi * np.arange(n) / 25)
    x = np.stack([v[i - lookback:i] for i in range(lookback, n)])
    return x, v[lookback:]


def test_learns_sine_better_than_last_value():
    x, y = _sine_windows()
    net, losses = fit_epochs(init_network(8, 1, seed=3), x[:800], y[:800], epochs=8, batch_size=32,
                             learning_rate=0.01, dropout=0.0, seed=5)
    model_mse = float(np.mean((forward(net, x[800:]) - y[800:]) ** 2))
    last_mse = float(np.mean((x[800:, -1] - y[800:]) ** 2))
    assert losses[-1] < losses[0]
    assert model_mse < last_mse


def test_same_seed_same_weights():
    x, y = _sine_windows(200)
    a, _ = fit_epochs(init_network(4, 1, 7), x, y, 1, 16, 0.01, 0.1, 9)
    b, _ = fit_epochs(init_network(4, 1, 7), x, y, 1, 16, 0.01, 0.1, 9)
    assert all(np.array_equal(p, q) for p, q in zip(a.arrays(), b.arrays()))


def test_batches_are_filled_up_without_effect(monkeypatch):
    x, y = _sine_windows(90)
    widths, start = [], init_network(4, 2, 7)

    def recorded(net, windows, *args, **options):
        widths.append(len(windows))
        return forward(net, windows, *args, **options)

    monkeypatch.setattr(lstm, "forward", recorded)
    fitted, _ = fit_epochs(start, x, y, 1, 25, 0.01, 0.0, 9)
    assert widths == [32, 16]
    net, optimizer, order = start.astype(np.float32), lstm.Adam(0.01), np.random.default_rng(9).permutation(40)
    for idx in (order[:25], order[25:]):
        pred, cache = forward(net, x[idx], keep_cache=True)
        optimizer.step(net.arrays(), backward(net, cache, (2 * (pred - y[idx]) / len(idx)).astype(np.float32)))
    assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(fitted.arrays(), net.arrays()))


def _tensor_frame(spark, model_id, net):
    rows = [(model_id, layer, tensor, shape, [float(v) for v in np.asarray(values).ravel()])
            for layer, tensor, shape, values in net.tensor_rows()]
    return spark.createDataFrame(rows, "model_id string, layer int, tensor string, shape array<int>, "
                                       "weights array<float>")


def test_spark_scoring_matches_local_forward(spark):
    net = init_network(5, 2, seed=11)
    stored = Network.from_tensor_rows((r[0], r[1], r[2], np.asarray(r[3], dtype=np.float32)) for r in net.tensor_rows())
    x, _ = _sine_windows(120)
    w = spark.createDataFrame([(i, "m", [float(v) for v in row]) for i, row in enumerate(x)],
                              "pos long, model_id string, x array<double>")
    got = {r["pos"]: r["z"] for r in apply_models(w, _tensor_frame(spark, "m", net), ["pos"], rows_per_task=16).collect()}
    want = forward(stored, x)
    assert len(got) == len(x)
    assert max(abs(got[i] - want[i]) for i in range(len(x))) < 1e-9


def test_mean_errors_need_no_double_precision(spark):
    net, (x, y) = init_network(40, 3, seed=2), _sine_windows(300)
    w = spark.createDataFrame([(i, "m", [float(v) for v in row]) for i, row in enumerate(x)], "pos long, model_id string, x array<double>")
    exact, quick = (dict(apply_models(w, _tensor_frame(spark, "m", net), ["pos"], single=s).select("pos", "z").collect()) for s in (False, True))
    errors = [np.mean([(found[i] - y[i]) ** 2 for i in range(len(y))]) for found in (exact, quick)]
    assert exact != quick and abs(errors[0] - errors[1]) < 1e-6 * errors[0]


def test_spark_training_is_partition_independent(spark):
    x, y = _sine_windows(300)
    w = spark.createDataFrame([("k", i, [float(v) for v in row], float(t)) for i, (row, t) in enumerate(zip(x, y))],
                              "model_key string, pos long, x array<double>, y double")
    cfg = spark.createDataFrame([("k", "m", 4, 1, 0.0, 0.01, 32, 1, 3, None)],
                                "model_key string, model_id string, units int, num_layers int, dropout_rate double, "
                                "learning_rate double, batch_size int, epochs int, seed int, init_id string")
    a = {(r["layer"], r["tensor"]): r["weights"] for r in train_models(w, cfg).collect()}
    b = {(r["layer"], r["tensor"]): r["weights"]
         for r in train_models(w.repartition(5).orderBy(F.rand(3)), cfg).collect()}
    assert a.keys() == b.keys() and all(np.allclose(a[k], b[k]) for k in a)


def test_long_series_train_like_short_ones(spark):
    """Every length is fitted in one piece, with the weights of a local fit."""
    series = {"short": _sine_windows(4096 + 50), "long": _sine_windows(4097 + 50)}
    rows = [(k, i, [float(v) for v in row], float(t)) for k, (x, y) in series.items() for i, (row, t) in enumerate(zip(x, y))]
    w = spark.createDataFrame(rows, "model_key string, pos long, x array<double>, y double")
    start = init_network(2, 1, 4)
    cfg = spark.createDataFrame([(k, k, 2, 1, 0.0, 0.01, 256, 1, 3, "start") for k in series],
                                "model_key string, model_id string, units int, num_layers int, dropout_rate double, "
                                "learning_rate double, batch_size int, epochs int, seed int, init_id string")
    got = {(r["model_id"], r["layer"], r["tensor"]): r["weights"]
           for r in train_models(w, cfg, _tensor_frame(spark, "start", start)).collect()}
    for key, (x, y) in series.items():
        fitted, _ = fit_epochs(start, x, y, 1, 256, 0.01, 0.0, _seed_of(key, 3))
        for layer, tensor, _, values in fitted.tensor_rows():
            assert np.allclose(got[key, layer, tensor], np.ravel(values), atol=1e-5)


def test_memory_of_an_earlier_batch_is_used_again():
    rng, net = np.random.default_rng(2), init_network(5, 2, seed=1)
    x, other, dy = rng.random((4, 9)), rng.random((4, 9)), rng.random(4)
    want, cache = forward(net, x, 0.3, np.random.default_rng(6), keep_cache=True)
    grads = backward(net, cache, dy)
    _, spare = forward(net, other, 0.3, rng, keep_cache=True)
    backward(net, spare, dy)
    got, cache = forward(net, x, 0.3, np.random.default_rng(6), keep_cache=True, spare=spare)
    assert np.shares_memory(cache[0][1][1], spare[0][1][1]) and np.array_equal(got, want)
    assert all(np.array_equal(a, b) for a, b in zip(backward(net, cache, dy), grads))
    # a last, smaller batch gets memory of its own
    assert np.allclose(forward(net, x[:3], keep_cache=True, spare=cache)[0], forward(net, x[:3]))
