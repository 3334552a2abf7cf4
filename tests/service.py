"""Made-up tables of a small forecasting service, and the forecaster worked out one number at a time."""

import datetime as dt
import math
import random

BARS = ("run_id long, ticker string, bar_date date, open double, high double, low double, close double, adj_close double, volume long")
RUNS = "run_id long, dag_id string, ticker string, start_date date, end_date date, requested_at timestamp_ntz, status string"
MODELS = ("model_id string, ticker string, run_id long, parent_id string, version long, stage string, registered_at timestamp_ntz, "
          "params struct<units int, num_layers int, dropout_rate double, learning_rate double, batch_size int>, "
          "scaler struct<data_min double, data_max double>, lookback int")
TENSORS = "model_id string, layer int, tensor string, shape array<int>, weights array<float>"
UPLOADS = "request_id long, uploaded_at timestamp_ntz, ticker string, file_name string, line_no int, line string"
LANDING = "file_path string, arrived_at timestamp_ntz, line_no int, line string"
LOG = "run_id long, trial_id int, step int, kind string, name string, value string, logged_at timestamp_ntz"
#: One layer of one unit: input kernel, recurrent kernel and bias for the input, forget, cell and output gate, then the output's two.
NEAR = ((0.5, -0.25, 0.75, 1.0), (0.25, 0.5, -0.5, 0.125), (0.0, 1.0, 0.125, -0.5), 2.0, 0.25)
FAR = ((-1.0, 0.5, 0.25, 0.5), (0.5, 0.25, 0.75, -0.25), (0.5, 0.0, -0.25, 1.0), -3.0, -2.0)


def forecast(weights, values):
    """The network's output for one window of scaled values."""
    kernel, recurrent, bias, out, out_bias = weights
    logistic = lambda v: 1 / (1 + math.exp(-v))
    h = c = 0.0
    for x in values:
        i, f, g, o = (x * kernel[k] + h * recurrent[k] + bias[k] for k in range(4))
        c = logistic(f) * c + logistic(i) * math.tanh(g)
        h = logistic(o) * math.tanh(c)
    return h * out + out_bias


def price_forecast(weights, scaler, values):
    """The network's output for one window of prices, as a price."""
    low, width = scaler[0], (scaler[1] - scaler[0]) or 1.0
    return forecast(weights, [(v - low) / width for v in values]) * width + low


def weekdays(start, n):
    days = (start + dt.timedelta(i) for i in range(2 * n))
    return [d for d in days if d.weekday() < 5][:n]


def tensor_rows(model_id, weights):
    kernel, recurrent, bias, out, out_bias = weights
    return [(model_id, 0, "kernel", [1, 4], list(kernel)), (model_id, 0, "recurrent_kernel", [1, 4], list(recurrent)), (model_id, 0, "bias", [4], list(bias)),
            (model_id, 1, "dense_kernel", [1, 1], [out]), (model_id, 1, "dense_bias", [1], [out_bias])]


def model_row(model_id, ticker, run_id, version, stage, registered_at, scaler):
    return (model_id, ticker, run_id, None, version, stage, registered_at, (1, 1, 0.0, 0.001, 32), scaler, 50)


def write_service(spark, folder, tickers=("AAA", "BBB"), n_bars=300, models=(), weights=None, uploads=(), landing=()):
    """Tables with one download of a random walk for each ticker; returns the opens by ticker and day."""
    rng, runs, bars, prices = random.Random(11), [], [], {}
    days = weekdays(dt.date(2024, 1, 1), n_bars)
    for run_id, ticker in enumerate(tickers, 1):
        price, prices[ticker] = 50.0 * run_id, {}
        for day in days:
            price += rng.uniform(-1, 1)
            prices[ticker][day] = price
            bars.append((run_id, ticker, day, price, price + 1, price - 1, price, price, 1000))
        runs.append((run_id, "training", ticker, days[0], days[-1] + dt.timedelta(1), dt.datetime(2025, 6, run_id), "success"))
    tensors = [r for model_id, w in (weights or {}).items() for r in tensor_rows(model_id, w)]
    tables = {"bar_downloads": (bars, BARS), "download_runs": (runs, RUNS), "model_registry": (list(models), MODELS), "model_tensors": (tensors, TENSORS),
              "tracking_log": ([], LOG), "score_uploads": (list(uploads), UPLOADS), "retrain_landing": (list(landing), LANDING)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return prices


def upload(request_id, uploaded_at, ticker, values):
    """The lines of one scoring upload."""
    return [(request_id, uploaded_at, ticker, "prices.csv", i, line) for i, line in enumerate(["Open", *map(str, values)], 1)]
