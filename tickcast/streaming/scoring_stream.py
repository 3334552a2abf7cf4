"""Scoring uploads as a stream, in upload order, with the batch scoring job's results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.plans.scoring import prediction_lists, score_uploads
from tickcast.session import ensure_checkpoint_dir, path_exists
from tickcast.sources import uploads

UPLOAD_SCHEMA = ("request_id bigint, uploaded_at timestamp_ntz, ticker string, file_name string, "
                 "line_no int, line string")


def read_upload_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(UPLOAD_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(folder))


@dataclass
class ScoringStreamJob:
    """Scores uploads as soon as they are complete; the models are looked up once, before the stream starts.

    An upload's lines may be spread over several batches.  Uploads arrive in the order of ``uploaded_at``, so one is
    complete when a later one has appeared.  Until then its lines are kept in ``pending``.  When no more lines will
    come, ``finish`` scores what is left.
    """

    out: str
    production: DataFrame
    tensors: DataFrame

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        lines = self._new_lines(batch, batch_id).checkpoint()
        newest = lines.agg(F.max("uploaded_at").alias("t")).first()["t"]
        waiting = F.col("uploaded_at") == F.lit(newest).cast("timestamp_ntz")
        lines.where(waiting).write.mode("overwrite").parquet(f"{self.out}/pending/batch_id={batch_id}")
        self._score(lines.where(~waiting), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Score the uploads that no later one has followed; call it when all lines are in."""
        pending = f"{self.out}/pending"
        if not path_exists(spark, pending):
            return
        last = spark.read.parquet(pending).agg(F.max("batch_id").alias("last")).first()["last"]
        if last is not None:
            self._score(self._new_lines(None, last + 1, spark).checkpoint(), last + 1)

    def _new_lines(self, batch: DataFrame | None, batch_id: int, spark: SparkSession | None = None) -> DataFrame:
        """Lines of the batch and those kept by the one before, without uploads that are scored."""
        spark = spark or batch.sparkSession
        if batch_id == 0:
            return uploads.distinct_upload_lines(batch)
        kept = spark.read.schema(UPLOAD_SCHEMA).parquet(f"{self.out}/pending/batch_id={batch_id - 1}")
        lines = kept if batch is None else kept.unionByName(batch)
        done = spark.read.parquet(f"{self.out}/checks").where(F.col("batch_id") < batch_id)
        return uploads.distinct_upload_lines(lines).join(done.select("request_id"), "request_id", "left_anti")

    def _score(self, lines: DataFrame, batch_id: int) -> None:
        checks = uploads.validate_uploads(lines, self.production)
        preds, skipped = score_uploads(lines, self.production, self.tensors)
        results = {"predictions": preds, "skipped": skipped, "lists": prediction_lists(preds, checks.where("accepted")),
                   "checks": checks.select("request_id", "accepted", "reason", "n_values")}
        for name, rows in results.items():
            rows.write.mode("overwrite").parquet(f"{self.out}/{name}/batch_id={batch_id}")


def run_scoring_stream(stream: DataFrame, job: ScoringStreamJob, checkpoint: str, complete: bool = True):
    """Score all uploads that are there; ``complete`` says that the last ones have all their lines."""
    q = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if complete:
        job.finish(stream.sparkSession)
    return q
