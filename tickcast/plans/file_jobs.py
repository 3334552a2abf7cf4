"""Jobs over landed retraining files, scoring uploads, the registry and the tracking log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.session import run_dir
from tickcast.sources import landing, registry, tracking, uploads
from tickcast.sources.tables import read_table

GLOB_PATTERN = "landing/retrain/ZENT/*.csv"


def scan_csv_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_csv_glob(read_table(spark, data_dir, "retrain_landing"), GLOB_PATTERN)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.union_batches(read_table(spark, data_dir, "retrain_landing"))


def schema_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.schema_table(read_table(spark, data_dir, "retrain_landing"))


def schema_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.schema_mismatches(read_table(spark, data_dir, "retrain_landing"))


def landing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good rows of the first delivery of every landed file, read as one batch."""
    return landing.good_rows(landing.ingest_landing(read_table(spark, data_dir, "retrain_landing"))) \
        .select(*landing.GOOD_COLUMNS)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad lines of the first delivery of every landed file, with the reason each was set aside."""
    q = landing.quarantine(landing.ingest_landing(read_table(spark, data_dir, "retrain_landing")))
    return q.select("file_path", "line_no", "line", "reason")


def scan_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.scan_scoring_input(read_table(spark, data_dir, "score_uploads"))


def flatten_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.flatten_values(read_table(spark, data_dir, "score_uploads"))


def validate_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    prod = registry.production_models(read_table(spark, data_dir, "model_registry"))
    v = uploads.validate_uploads(read_table(spark, data_dir, "score_uploads"), prod)
    return v.select("request_id", "accepted", "reason", "n_values")


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.model_store(read_table(spark, data_dir, "model_registry"),
                                read_table(spark, data_dir, "model_tensors"))


def scaler_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalers written keyed by model and read back."""
    path = run_dir(spark, "scalers")
    registry.write_scalers(registry.scaler_table(read_table(spark, data_dir, "model_registry")), path)
    return spark.read.parquet(path)


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.model_lineage(spark, read_table(spark, data_dir, "model_registry"))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.run_log(read_table(spark, data_dir, "tracking_log"))


def trial_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.trial_loss_curves(read_table(spark, data_dir, "tracking_log"))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.early_stopping(tracking.trial_loss_curves(read_table(spark, data_dir, "tracking_log")))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.best_trial(read_table(spark, data_dir, "tracking_log"))
