"""The model registry and stored weights: current models, scalers, lineage, tensors.

A model is a set of rows in the tensor table keyed by model_id; the registry
holds one row per registered version with its params and scaler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.columns import scale_range
from tickcast.session import ensure_checkpoint_dir

PRODUCTION = "Production"
STAGING = "Staging"
ARCHIVED = "Archived"
NO_STAGE = "None"


def _newest(registry: DataFrame, keys) -> DataFrame:
    order = F.struct("version", "registered_at", "model_id")
    return registry.groupBy(*keys).agg(F.max_by(F.struct(*registry.columns), order).alias("m"),
                                       F.count(F.lit(1)).alias("n_registered")).select("m.*", "n_registered")


def distinct_tensors(tensors: DataFrame) -> DataFrame:
    """Tensor rows with copies removed: equal (model_id, layer, tensor) are one tensor."""
    return tensors.dropDuplicates(["model_id", "layer", "tensor"])


def model_store(registry: DataFrame, tensors: DataFrame) -> DataFrame:
    """Per (ticker, stage), the newest version with the size of its stored weights."""
    cur = _newest(registry, ["ticker", "stage"])
    sizes = distinct_tensors(tensors).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_tensors"), F.sum(F.size("weights")).alias("n_weights"))
    j = cur.join(sizes, "model_id", "left")
    return j.select("ticker", "stage", "model_id", "version",
                    F.coalesce("n_tensors", F.lit(0)).cast("bigint").alias("n_tensors"),
                    F.coalesce("n_weights", F.lit(0)).cast("bigint").alias("n_weights"),
                    F.col("n_registered").cast("bigint"))


def production_models(registry: DataFrame) -> DataFrame:
    """One row per ticker: its newest 'Production' model with params and scaler."""
    prod = registry.where(F.col("stage") == PRODUCTION)
    return _newest(prod, ["ticker"]).drop("n_registered")


def challenger_models(registry: DataFrame) -> DataFrame:
    """Per ticker, the newest registered model other than its production model."""
    prod = production_models(registry).select("ticker", F.col("model_id").alias("production_id"))
    others = registry.join(prod, "ticker", "left").where(
        F.col("production_id").isNull() | (F.col("model_id") != F.col("production_id"))).drop("production_id")
    return _newest(others, ["ticker"]).drop("n_registered")


def scaler_table(registry: DataFrame) -> DataFrame:
    """One row per model: model_id, ticker, data_min, data_max, range (1 for a zero range)."""
    return registry.select("model_id", "ticker", F.col("scaler.data_min").alias("data_min"),
                           F.col("scaler.data_max").alias("data_max"),
                           scale_range(F.col("scaler.data_min"), F.col("scaler.data_max")).alias("range"))


def write_scalers(scalers: DataFrame, path: str) -> None:
    """Scalers stored as a Parquet table sorted by model_id, so lookups by model prune row groups."""
    scalers.repartitionByRange("model_id").sortWithinPartitions("model_id").write.mode("overwrite").parquet(path)


def next_versions(tickers: DataFrame, registry: DataFrame) -> DataFrame:
    """``ticker`` and the ``version`` its next registered model gets: one above the newest, 1 for the first."""
    newest = registry.groupBy("ticker").agg(F.max("version").alias("newest"))
    return tickers.select("ticker").join(newest, "ticker", "left").select(
        "ticker", (F.coalesce("newest", F.lit(0)) + 1).cast("bigint").alias("version"))


def _follow(links: DataFrame) -> DataFrame:
    """Where the chain of every ``node`` of ``links`` (node, next) leads: ``at`` after ``steps`` steps.

    Each round doubles the steps taken, so their number grows with the logarithm of
    the longest chain.  ``open`` chains have taken more steps than there are nodes:
    they run in a cycle, ``at`` lies on it, and ``least`` is the least node passed.
    """
    state = links.select("node", F.coalesce("next", "node").alias("at"),
                         F.col("next").isNotNull().cast("bigint").alias("steps"),
                         F.col("next").isNotNull().alias("open"), F.col("node").alias("least")).checkpoint()
    n_nodes, taken = state.count(), 1
    while taken <= n_nodes and not state.where("open").isEmpty():
        ahead = state.select(F.col("node").alias("at"), F.col("at").alias("then"), F.col("steps").alias("more"),
                             F.col("open").alias("still"), F.col("least").alias("other"))
        state = state.join(ahead, "at").select(
            "node", F.col("then").alias("at"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("still").alias("open"), F.least("least", "other").alias("least")).checkpoint()
        taken *= 2
    return state


def model_lineage(spark: SparkSession, registry: DataFrame) -> DataFrame:
    """For every model, the root of its retraining chain and the number of parent steps to it.

    A chain ends at a model with no parent, at one whose parent is missing from the
    registry, or at the first model seen twice (a cycle), which is then the root;
    the step that reaches it again counts.
    """
    ensure_checkpoint_dir(spark)
    models = registry.select(F.col("model_id").alias("node"), "parent_id").dropDuplicates(["node"])
    links = models.join(models.select(F.col("node").alias("next")), F.col("parent_id") == F.col("next"), "left") \
        .select("node", "next").checkpoint()
    followed = _follow(links)
    ended = followed.where("not open").select("node", "at", "steps")
    looping = followed.where("open")
    if not looping.isEmpty():
        # After so many steps, the nodes reached are just those on cycles.
        on_cycle = looping.select(F.col("at").alias("node")).distinct()
        on_cycle = looping.join(on_cycle, "node", "left_semi").select("node", "least")
        lengths = on_cycle.groupBy("least").agg(F.count(F.lit(1)).alias("length"))
        entries = on_cycle.join(lengths, "least").select(F.col("node").alias("at"), "length").checkpoint()
        leading = links.join(looping.select("node"), "node", "left_semi").join(
            entries.select(F.col("at").alias("node"), "length"), "node", "left")
        leading = _follow(leading.select("node", F.when(F.col("length").isNull(), F.col("next")).alias("next")))
        ended = ended.unionByName(leading.join(entries, "at").select(
            "node", "at", (F.col("steps") + F.col("length")).alias("steps")))
    return ended.select(F.col("node").alias("model_id"), F.col("at").alias("root_id"),
                        F.col("steps").cast("int").alias("depth"))
