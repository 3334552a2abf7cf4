"""The experiment tracking log: run summaries, per-epoch loss curves, early stopping, best trials.

Log rows are retried, so repeats are removed first; where one name has
several values the latest logged wins.  All groups are per run or per trial,
each a few hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 3
TRIAL_PARAMS_INT = ["units", "num_layers", "batch_size"]
TRIAL_PARAMS_DOUBLE = ["dropout_rate", "learning_rate"]


def _latest_value(df: DataFrame, keys, value: F.Column) -> DataFrame:
    """Per key, the value of the latest logged row; ties go to the smallest value text."""
    order = F.struct((-F.unix_micros(F.col("logged_at").cast("timestamp"))).alias("t"), value.alias("v"))
    return df.groupBy(*keys).agg(F.min(order).alias("o")).select(*keys, F.col("o.v").alias("value"))


def trial_loss_curves(log: DataFrame) -> DataFrame:
    """(run_id, trial_id, step, loss, val_loss) from metric rows; 'nan' is NaN, 'inf' infinity."""
    m = log.where((F.col("kind") == "metric") & F.col("name").isin("loss", "val_loss")
                  & F.col("trial_id").isNotNull() & F.col("step").isNotNull())
    latest = _latest_value(m, ["run_id", "trial_id", "step", "name"], F.col("value"))
    num = F.trim(F.col("value")).try_cast("double")
    return latest.groupBy("run_id", "trial_id", "step").agg(
        F.max(F.when(F.col("name") == "loss", num)).alias("loss"),
        F.max(F.when(F.col("name") == "val_loss", num)).alias("val_loss"),
    )


def early_stopping(curves: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Where patience stops each trial and which epoch's weights are kept.

    An epoch improves when its val_loss is below the best so far (NaN and NULL
    never improve); training stops after the first epoch that is ``patience``
    epochs past the last improvement.
    """
    keys = ["run_id", "trial_id"]
    w = Window.partitionBy(*keys).orderBy("step")
    valid = F.when(~F.isnan("val_loss"), F.col("val_loss"))
    c = (curves.withColumn("idx", F.row_number().over(w) - 1)
         .withColumn("best_before", F.min(valid).over(w.rowsBetween(Window.unboundedPreceding, -1))))
    improves = F.coalesce(valid < F.coalesce(F.col("best_before"), F.lit(float("inf"))), F.lit(False))
    c = c.withColumn("improves", improves)
    c = c.withColumn("last_imp", F.last(F.when(F.col("improves"), F.col("idx")), ignorenulls=True)
                     .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wait = F.when(F.col("last_imp").isNull(), F.col("idx") + 1).otherwise(F.col("idx") - F.col("last_imp"))
    c = c.withColumn("wait", wait)
    stops = c.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_steps"),
                                 F.min(F.when(F.col("wait") >= patience, F.col("step"))).alias("stop_step"))
    j = c.join(stops, keys)
    upto = F.col("stop_step").isNull() | (F.col("step") <= F.col("stop_step"))
    best = j.where(F.col("improves") & upto).groupBy(*keys).agg(
        F.max_by(F.struct("step", "val_loss"), "idx").alias("b"))
    out = stops.join(best, keys, "left")
    return out.select(*keys, F.col("n_steps").cast("bigint"), F.col("stop_step").cast("int"),
                      F.col("b.step").cast("int").alias("best_step"), F.col("b.val_loss").alias("best_val_loss"))


def trial_params(log: DataFrame) -> DataFrame:
    """Per (run_id, trial_id): the trial's params read as numbers; unparsable values are NULL."""
    p = log.where((F.col("kind") == "param") & F.col("trial_id").isNotNull()
                  & F.col("name").isin(*TRIAL_PARAMS_INT, *TRIAL_PARAMS_DOUBLE))
    latest = _latest_value(p.withColumn("value", F.trim("value")), ["run_id", "trial_id", "name"], F.col("value"))
    cols = [F.max(F.when(F.col("name") == n, F.col("value").try_cast("int"))).alias(n) for n in TRIAL_PARAMS_INT]
    cols += [F.max(F.when(F.col("name") == n, F.col("value").try_cast("double"))).alias(n)
             for n in TRIAL_PARAMS_DOUBLE]
    return latest.groupBy("run_id", "trial_id").agg(*cols)


def best_trial(log: DataFrame) -> DataFrame:
    """Per run, the trial with the lowest finite final val_loss (ties to the smaller trial_id)."""
    curves = trial_loss_curves(log)
    final = curves.groupBy("run_id", "trial_id").agg(F.max_by("val_loss", "step").alias("val_loss"))
    finite = final.where(F.col("val_loss").isNotNull() & ~F.isnan("val_loss")
                         & (F.abs(F.col("val_loss")) != F.lit(float("inf"))))
    win = finite.groupBy("run_id").agg(F.min(F.struct("val_loss", "trial_id")).alias("w")) \
        .select("run_id", F.col("w.trial_id").alias("trial_id"), F.col("w.val_loss").alias("val_loss"))
    j = win.join(trial_params(log), ["run_id", "trial_id"], "left")
    return j.select("run_id", "trial_id", "val_loss", "units", "num_layers", "dropout_rate", "learning_rate",
                    "batch_size")


def run_log(log: DataFrame) -> DataFrame:
    """One row per run: download params, trial and epoch counts, error flag and time span."""
    d = log.distinct()
    run_params = d.where((F.col("kind") == "param") & F.col("trial_id").isNull()
                         & F.col("name").isin("ticker_symbol", "start_date", "end_date"))
    latest = _latest_value(run_params.withColumn("value", F.trim("value")), ["run_id", "name"], F.col("value"))
    params = latest.groupBy("run_id").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in ("ticker_symbol", "start_date",
                                                                                 "end_date")])
    is_metric = F.col("kind") == "metric"
    summary = d.groupBy("run_id").agg(
        F.count_distinct("trial_id").alias("n_trials"),
        F.count_distinct(F.when(is_metric, F.struct("trial_id", "step"))).alias("n_epochs"),
        F.max((F.col("kind") == "param") & (F.col("name") == "error")).alias("has_error"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    j = summary.join(params, "run_id", "left")
    return j.select("run_id", "ticker_symbol", "start_date", "end_date", F.col("n_trials").cast("bigint"),
                    F.col("n_epochs").cast("bigint"), "has_error", "first_logged_at", "last_logged_at")


def log_rows(job: str, rows: DataFrame, kind: str, values: dict[str, F.Column], step: F.Column | None = None) -> DataFrame:
    """One row of the tracking log for each named value that isn't NULL; ``rows`` has run_id and, for trials, trial_id."""
    trial = F.col("trial_id") if "trial_id" in rows.columns else F.lit(None)
    named = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), v.cast("string").alias("value")) for n, v in values.items())))
    found = rows.select("run_id", trial.cast("int").alias("trial_id"), (F.lit(None) if step is None else step).cast("int").alias("step"),
                        F.lit(kind).alias("kind"), named.alias("v"))
    return found.where("v.value is not null").select(
        "run_id", "trial_id", "step", "kind", "v.name", "v.value", F.current_timestamp().cast("timestamp_ntz").alias("logged_at"), F.lit(job).alias("job"))
