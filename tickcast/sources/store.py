"""Models and the tracking log, shared by all jobs that train, compare, release and apply models.

A store reads the tables ``model_registry``, ``model_tensors`` and ``tracking_log`` of a data folder, together with
all that jobs have published since in the store's own folder.  A job writes its rows first and then one small file
that lists them.  Readers go by that list, so they see all of a publication or nothing, also when a job dies halfway.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.session import path_exists, run_dir
from tickcast.sources.tables import read_table

LOG_COLUMNS = ["run_id", "trial_id", "step", "kind", "name", "value", "logged_at"]


class ModelStore:
    """The registry, weights and log of ``data_dir`` with all that was published under ``path``.

    Name the same ``path`` in later jobs to go on from what earlier ones published.  Without it, the store has a
    new folder of its own.
    """

    def __init__(self, spark: SparkSession, data_dir: str, path: str | None = None) -> None:
        self.spark, self.data_dir, self.path = spark, data_dir, path

    def publish(self, key: str | None = None, **tables: DataFrame) -> None:
        """Add rows to the named tables, all of them at once.

        A publication takes the place of an earlier one with the same ``key``, so a step that is repeated after a
        failure leaves its rows once.
        """
        self.path = self.path or run_dir(self.spark, "models")
        number = max((p["number"] for p in self._published()), default=0) + 1
        name = f"n{number:012d}-{uuid.uuid4().hex[:12]}"
        for table, rows in tables.items():
            rows.write.parquet(f"{self.path}/{table}/published={name}")
        entry = self.spark.createDataFrame([(number, name, key or name, sorted(tables))], "number long, name string, key string, tables array<string>")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/published")

    def _published(self, without: str | None = None) -> list:
        """The publications that count, one row for each; not that with the key ``without``."""
        listed = f"{self.path}/published"
        if self.path is None or not path_exists(self.spark, listed):
            return []
        latest = {p["key"]: p for p in sorted(self.spark.read.parquet(listed).collect(), key=lambda p: (p["number"], p["name"]))}
        return [p for p in latest.values() if p["key"] != without]

    def _added(self, table: str, without: str | None = None) -> DataFrame | None:
        """The published rows of a table; ``published`` orders them by publication."""
        names = [p["name"] for p in self._published(without) if table in p["tables"]]
        if not names:
            return None
        folder = f"{self.path}/{table}"
        return self.spark.read.option("basePath", folder).parquet(*(f"{folder}/published={n}" for n in names))

    def registry(self, without: str | None = None) -> DataFrame:
        """One row for each model, as it was published last, leaving out the publication with the key ``without``."""
        given, added = read_table(self.spark, self.data_dir, "model_registry"), self._added("model_registry", without)
        if added is None:
            return given
        rows = given.withColumn("published", F.lit("")).unionByName(added)
        newest = F.max_by(F.struct(*given.columns), F.col("published"))
        return rows.groupBy("model_id").agg(newest.alias("m")).select("m.*")

    def tensors(self) -> DataFrame:
        """The weights of all models, one row for each tensor."""
        given, added = read_table(self.spark, self.data_dir, "model_tensors"), self._added("model_tensors")
        return given if added is None else given.unionByName(added.drop("published"))

    def pooled_scalers(self) -> DataFrame:
        """The scalers of models that serve many tickers: model_id, ticker, data_min and data_max."""
        added = self._added("pooled_scalers")
        return self.spark.createDataFrame([], "model_id string, ticker string, data_min double, data_max double") if added is None else added.drop("published")

    def log(self) -> DataFrame:
        """All tracked parameters, metrics and inputs.

        Published rows name their ``job``.  If a job has logged a run several times, only the last time counts.
        """
        given, added = read_table(self.spark, self.data_dir, "tracking_log").select(*LOG_COLUMNS), self._added("tracking_log")
        if added is None:
            return given
        last = added.groupBy("job", "run_id").agg(F.max("published").alias("published"))
        return given.unionByName(added.join(last, ["job", "run_id", "published"], "left_semi").select(*LOG_COLUMNS))
