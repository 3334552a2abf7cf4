"""Training and scoring the forecaster on Spark.

Scoring: windows and model tensors are co-grouped by (model_id, bucket).  The
bucket count of a model grows with its number of windows, so a model that
serves a hot ticker is split over many tasks instead of one; each bucket gets
its own copy of the model's tensor rows.

Training: all windows of a model form one group, which the trading calendar
bounds, and models train in parallel.  Every model is trained by the same method
whatever its length, and the result does not depend on how the input is
partitioned.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickcast.models.lstm import PREDICT_BATCH, Network, fit_epochs, fit_until_worse, forward, init_network, predict_batches
from tickcast.operators.windows import LOOKBACK
from tickcast.session import ship_library
from tickcast.sources.registry import distinct_tensors
from tickcast.sources.tracking import PATIENCE

TENSOR_SCHEMA = "model_id string, layer int, tensor string, shape array<int>, weights array<float>"
EPOCH_SCHEMA = "step int, loss double, val_loss double, kept boolean"
SCORE_ROWS_PER_TASK = 20_000
# Rows of a series that stay together when it is forecast.
RUN_ROWS = 8192
GROUPS_PER_CORE = 64


def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so the two sides of a co-group never share column ids."""
    return df.select(*[F.col(f"`{c}`").alias(c) for c in df.columns])


def _spread(left: DataFrame, right: DataFrame, keys: list[str], n_groups: int):
    """Both co-group sides hash-partitioned on ``keys`` into about one partition per group.

    There is at least one partition per core and at most ``GROUPS_PER_CORE``; beyond
    that a partition holds several groups, which are worked through one by one.

    Model work is CPU-bound on little input, so adaptive execution would
    otherwise coalesce the small shuffle into a few tasks and run the groups
    one after another; an explicit partition count is kept as it is.
    """
    cores = left.sparkSession.sparkContext.defaultParallelism
    n = min(max(n_groups, cores), GROUPS_PER_CORE * cores)
    return left.repartition(n, *keys), right.repartition(n, *keys)


def _stack(xs) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in xs]) if len(xs) else np.zeros((0, 0))


def _network_from_pdf(pdf: pd.DataFrame) -> Network:
    return Network.from_tensor_rows(zip(pdf["layer"], pdf["tensor"], pdf["shape"], pdf["weights"]))


def apply_models(windows: DataFrame, tensors: DataFrame, id_cols: list[str],
                 rows_per_task: int = SCORE_ROWS_PER_TASK, single: bool = False) -> DataFrame:
    """Model output ``z`` (scaled units) for every window: (id_cols..., model_id, z).

    ``windows`` needs ``model_id`` and ``x`` (array<double>, NULL-free).  ``single`` computes in the precision that
    weights are trained and stored in: less than half the work for large networks, and enough for mean errors.
    """
    ship_library(windows.sparkSession)
    w = windows.select(*id_cols, "model_id", "x")
    counts = w.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("model_id", F.greatest(F.lit(1), F.ceil(F.col("n") / rows_per_task)).cast("int")
                           .alias("n_buckets"))
    key_hash = F.xxhash64(*[F.col(c) for c in id_cols])
    wb = w.join(counts, "model_id").withColumn("bucket", F.pmod(key_hash, F.col("n_buckets")).cast("int")) \
        .drop("n_buckets")
    needed = tensors.join(counts.select("model_id"), "model_id", "left_semi")
    tb = distinct_tensors(needed).join(counts, "model_id") \
        .select("model_id", "layer", "tensor", "shape", "weights",
                F.explode(F.sequence(F.lit(0), F.col("n_buckets") - 1)).alias("bucket"))
    id_fields = [f for f in windows.schema.fields if f.name in id_cols]
    out_schema = StructType([*id_fields, StructField("model_id", windows.schema["model_id"].dataType),
                             StructField("z", DoubleType())])

    def score(wpdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
        if wpdf.empty or tpdf.empty:
            return pd.DataFrame(columns=out_schema.fieldNames())
        net = _network_from_pdf(tpdf).astype(np.float32 if single else np.float64)
        x = _stack(list(wpdf["x"]))
        z = predict_batches(net, x)
        out = wpdf[id_cols + ["model_id"]].copy()
        out["z"] = z.astype(np.float64)
        return out

    n_groups = counts.agg(F.sum("n_buckets")).first()[0] or 1
    wb, tb = _spread(_fresh(wb), _fresh(tb), ["model_id", "bucket"], n_groups)
    return wb.groupBy("model_id", "bucket").cogroup(tb.groupBy("model_id", "bucket")).applyInPandas(score, out_schema)


def forecast_series(rows: DataFrame, tensors: DataFrame, keys: list[str], lookback: int = LOOKBACK,
                    rows_per_task: int = SCORE_ROWS_PER_TASK) -> DataFrame:
    """``rows`` with the model output ``z`` for every row that has ``lookback`` known values before it.

    ``rows`` needs ``model_id``, the ``keys`` of a series, its position ``pos`` and the value ``scaled``.  A boolean
    column ``asked`` may mark the rows to forecast; the others are only looked back on.  Windows are cut inside the
    tasks, so values are shuffled once and not ``lookback`` times.  Series are cut into runs of positions that take
    the last rows of the run before with them, so a long one is spread over many tasks.
    """
    ship_library(rows.sparkSession)
    asked = F.col("asked") if "asked" in rows.columns else F.lit(True)
    own = F.floor(F.col("pos") / RUN_ROWS)
    carried = F.pmod("pos", F.lit(RUN_ROWS)) >= RUN_ROWS - lookback
    runs = rows.withColumn("run", F.explode(F.when(carried, F.array(own, own + 1)).otherwise(F.array(own)))) \
        .withColumn("asked", asked & (F.col("run") == own))
    counts = rows.groupBy("model_id").agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("n_buckets"))
    counts = counts.join(tensors.select("model_id").distinct(), "model_id", "left_semi").checkpoint()
    n_groups = counts.agg(F.sum("n_buckets")).first()[0] or 1
    bucket = F.pmod(F.xxhash64(*keys, "run"), F.col("n_buckets")).cast("int")
    rb = runs.join(counts, "model_id").withColumn("bucket", bucket).drop("n_buckets")
    tb = distinct_tensors(tensors.join(counts, "model_id")).select(
        "model_id", "layer", "tensor", "shape", "weights", F.explode(F.sequence(F.lit(0), F.col("n_buckets") - 1)).alias("bucket"))
    kept = [c for c in rows.columns if c != "asked"]
    out_schema = StructType([*(rows.schema[c] for c in kept), StructField("z", DoubleType())])

    def score(rpdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
        if rpdf.empty or tpdf.empty:
            return pd.DataFrame(columns=out_schema.fieldNames())
        rpdf = rpdf.sort_values([*keys, "run", "pos"])
        values, pos, at = rpdf["scaled"].to_numpy(np.float64), rpdf["pos"].to_numpy(), np.arange(len(rpdf))
        series = rpdf.groupby([*keys, "run"], dropna=False).ngroup().to_numpy()
        starts = np.r_[True, (np.diff(series) != 0) | (np.diff(pos) != 1)]
        after_gap = np.r_[False, np.isnan(values[:-1])]
        known = at - np.maximum.accumulate(np.where(starts | after_gap, at, 0))
        chosen = np.flatnonzero(rpdf["asked"].to_numpy(bool) & (known >= lookback))
        out = rpdf.iloc[chosen][kept].copy()
        if len(chosen):
            net, windows = _network_from_pdf(tpdf), np.lib.stride_tricks.sliding_window_view(values, lookback)
            out["z"] = np.concatenate([forward(net, windows[chosen[i:i + PREDICT_BATCH] - lookback]) for i in range(0, len(chosen), PREDICT_BATCH)])
        else:
            out["z"] = np.zeros(0)
        return out

    rb, tb = _spread(_fresh(rb), _fresh(tb), ["model_id", "bucket"], n_groups)
    return rb.groupBy("model_id", "bucket").cogroup(tb.groupBy("model_id", "bucket")).applyInPandas(score, out_schema)


def _seed_of(model_key: str, seed: int) -> int:
    return (zlib.crc32(model_key.encode()) ^ (seed * 2654435761)) & 0x7FFFFFFF


def fit_models(windows: DataFrame, configs: DataFrame, init_tensors: DataFrame | None = None) -> DataFrame:
    """Train one network per ``model_key``; returns its tensors and the losses of every epoch.

    ``windows``: model_key, pos, x, y (NULL-free) and, optionally, ``held``.  Networks learn from
    the windows that aren't held out.  If a key has held-out ones, training stops once their error hasn't
    improved for ``PATIENCE`` epochs, and the best epoch's weights are kept; else all epochs are run.
    ``configs``: one row per model_key with model_id, units, num_layers, dropout_rate, learning_rate,
    batch_size, epochs, seed and ``init_id`` (a model of ``init_tensors`` to
    start from, or NULL for fresh weights).

    Rows are tensors (model_id, layer, tensor, shape, weights) or, with ``layer`` NULL, epochs (model_id, step,
    loss, val_loss, kept).
    """
    ship_library(windows.sparkSession)
    held = F.col("held") if "held" in windows.columns else F.lit(False)
    w = windows.select("model_key", "pos", "x", "y", held.alias("held"))
    if init_tensors is not None:
        parents = configs.select(F.col("init_id").alias("model_id"))
        packed = distinct_tensors(init_tensors.join(parents, "model_id", "left_semi")).groupBy("model_id").agg(
            F.collect_list(F.struct("layer", "tensor", "shape", "weights")).alias("init"))
        cfg = configs.join(packed.withColumnRenamed("model_id", "init_id"), "init_id", "left")
    else:
        cfg = configs.withColumn("init", F.lit(None).cast(
            "array<struct<layer:int,tensor:string,shape:array<int>,weights:array<float>>>"))

    def fit(wpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["model_id", "layer", "tensor", "shape", "weights", "step", "loss", "val_loss", "kept"]
        if wpdf.empty or cpdf.empty or wpdf["held"].all():
            return pd.DataFrame(columns=cols)
        c = cpdf.iloc[0]
        seed = _seed_of(str(c["model_key"]), int(c["seed"]))
        init = c["init"]
        if init is not None and len(init):
            net = Network.from_tensor_rows((r["layer"], r["tensor"], r["shape"], r["weights"]) for r in init)
        else:
            net = init_network(int(c["units"]), int(c["num_layers"]), seed)
        wpdf = wpdf.sort_values("pos")
        (x, y), (held_x, held_y) = ((_stack(list(w["x"])), w["y"].to_numpy(dtype=np.float64))
                                    for w in (wpdf[~wpdf["held"]], wpdf[wpdf["held"]]))
        settings = int(c["batch_size"]), float(c["learning_rate"]), float(c["dropout_rate"]), seed
        if len(held_y):
            fitted, kept, losses = fit_until_worse(net, x, y, held_x, held_y, int(c["epochs"]), PATIENCE, *settings)
        else:
            fitted, losses = fit_epochs(net, x, y, int(c["epochs"]), *settings)
            kept, losses = len(losses) - 1, [(loss, None) for loss in losses]
        rows = [(c["model_id"], layer, tensor, shape, np.asarray(values, dtype=np.float32).ravel(), None, None, None, None)
                for layer, tensor, shape, values in fitted.tensor_rows()]
        rows += [(c["model_id"], None, None, None, None, step, *both, step == kept) for step, both in enumerate(losses)]
        return pd.DataFrame(rows, columns=cols, dtype=object)

    wb, cfg = _spread(_fresh(w), _fresh(cfg), ["model_key"], configs.count())
    return wb.groupBy("model_key").cogroup(cfg.groupBy("model_key")).applyInPandas(fit, f"{TENSOR_SCHEMA}, {EPOCH_SCHEMA}")


def tensors_of(fitted: DataFrame) -> DataFrame:
    """The tensors among the rows of ``fit_models``."""
    return fitted.where("layer is not null").select("model_id", "layer", "tensor", "shape", "weights")


def epochs_of(fitted: DataFrame) -> DataFrame:
    """The epochs among the rows of ``fit_models``."""
    return fitted.where("layer is null").select("model_id", "step", "loss", "val_loss", "kept")


def train_models(windows: DataFrame, configs: DataFrame, init_tensors: DataFrame | None = None) -> DataFrame:
    """The tensors of ``fit_models``."""
    return tensors_of(fit_models(windows, configs, init_tensors))


def drawn_trials(searches: DataFrame) -> DataFrame:
    """Hyperparameters for trials 0 to ``n_trials`` - 1 of every search, drawn from its ``seed``.

    Each value is a hash of seed, trial and name, so searches with equal seeds agree on the trials they share.
    Ranges: units 32-128, num_layers 1-3, dropout_rate 0.1-0.5, learning_rate
    1e-4 to 1e-2 (linear), batch_size 32-128.
    """
    trials = searches.where("n_trials >= 1").withColumn("trial_id", F.explode(F.sequence(F.lit(0), F.col("n_trials").cast("int") - 1)))

    def u01(name):
        h = F.xxhash64(F.col("seed").cast("bigint"), F.col("trial_id").cast("bigint"), F.lit(name))
        return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))

    def randint(name, lo, hi):
        return (F.lit(lo) + F.floor(u01(name) * (hi - lo + 1))).cast("int")

    return trials.select(
        *[c for c in searches.columns if c not in ("seed", "n_trials")],
        F.col("trial_id").cast("int"),
        randint("units", 32, 128).alias("units"),
        randint("num_layers", 1, 3).alias("num_layers"),
        (F.lit(0.1) + u01("dropout_rate") * 0.4).alias("dropout_rate"),
        (F.lit(1e-4) + u01("learning_rate") * (1e-2 - 1e-4)).alias("learning_rate"),
        randint("batch_size", 32, 128).alias("batch_size"),
    )
