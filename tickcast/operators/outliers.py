"""Interquartile fences, the column-by-column IQR filter, box plots and outlier lists.

Quartiles are exact and linearly interpolated (``percentile``), as the
training profile reports them; ``approx_iqr_fences`` uses the mergeable
quantile sketch for groups too large to hold in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import unpivot_values
from tickcast.operators.series import renumber

IQR_FACTOR = 1.5


def _fence_columns(q1, q3, factor: float):
    iqr = q3 - q1
    return (q1 - F.lit(factor) * iqr).alias("lower"), (q3 + F.lit(factor) * iqr).alias("upper")


def iqr_fences(df: DataFrame, value: str = "value", keys=("ticker",), factor: float = IQR_FACTOR) -> DataFrame:
    """Per key: n_values, q1, q3 and the fences q1 - 1.5 IQR and q3 + 1.5 IQR over non-NULL values."""
    q = (df.where(F.col(value).isNotNull())
         .groupBy(*keys)
         .agg(F.count(value).alias("n_values"), F.percentile(F.col(value), [0.25, 0.75]).alias("q")))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    lower, upper = _fence_columns(q1, q3, factor)
    return q.select(*keys, "n_values", q1.alias("q1"), q3.alias("q3"), lower, upper)


def approx_iqr_fences(df: DataFrame, value: str = "value", keys=("ticker",), factor: float = IQR_FACTOR,
                      accuracy: int = 10000) -> DataFrame:
    """As ``iqr_fences`` with sketch quartiles (rank error about 1/accuracy of the count).

    The sketch is merged across partial aggregates, so no group is ever sorted
    whole in one task.
    """
    q = (df.where(F.col(value).isNotNull())
         .groupBy(*keys)
         .agg(F.count(value).alias("n_values"),
              F.percentile_approx(F.col(value), [0.25, 0.75], accuracy).alias("q")))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    lower, upper = _fence_columns(q1, q3, factor)
    return q.select(*keys, "n_values", q1.alias("q1"), q3.alias("q3"), lower, upper)


def iqr_filter(df: DataFrame, columns, keys=("ticker",), order: str = "bar_date", factor: float = IQR_FACTOR,
               pos: str | None = "pos") -> DataFrame:
    """Drop rows strictly outside the fences, one column after another.

    Each column's quartiles come from the rows the previous columns left; a
    value on a fence and a NULL value stay.  The quartiles are window
    aggregates over the key, so every step reuses one hash partitioning by key
    and the chain costs a single shuffle.
    """
    wk = Window.partitionBy(*keys)
    out = df
    for c in columns:
        q = F.percentile(F.col(c).cast("double"), [0.25, 0.75]).over(wk)
        out = out.withColumn("_q", q)
        q1, q3 = F.col("_q")[0], F.col("_q")[1]
        iqr = q3 - q1
        low, up = q1 - F.lit(factor) * iqr, q3 + F.lit(factor) * iqr
        v = F.col(c).cast("double")
        outside = (v < low) | (v > up)
        out = out.where(~F.coalesce(outside, F.lit(False))).drop("_q")
    if pos:
        out = renumber(out, keys, order, pos)
    return out


def box_stats(df: DataFrame, value: str = "value", keys=("ticker",), factor: float = IQR_FACTOR) -> DataFrame:
    """Quartiles, median, whiskers at the furthest values inside the fences, flier count."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    q = vals.groupBy(*keys).agg(F.percentile(F.col("v"), [0.25, 0.5, 0.75]).alias("q"))
    q = q.select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("lower", F.col("q1") - F.lit(factor) * (F.col("q3") - F.col("q1"))) \
         .withColumn("upper", F.col("q3") + F.lit(factor) * (F.col("q3") - F.col("q1")))
    j = vals.join(q, list(keys))
    inside = (F.col("v") >= F.col("lower")) & (F.col("v") <= F.col("upper"))
    agg = j.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
        F.count_if(~inside).alias("n_fliers"),
    )
    return agg.select(*keys, "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_fliers")


def list_outliers(df: DataFrame, columns, keys=("ticker",), order: str = "bar_date",
                  factor: float = IQR_FACTOR) -> DataFrame:
    """Every value outside its own column's fences, each column on its own: (keys, column, order, value).

    The quartiles are a grouped aggregate combined map-side and joined back
    (null-safe on the keys), so one large group, such as a very large file, is
    neither shuffled whole into one task nor buffered there.
    """
    long = unpivot_values(df, [*keys, order], list(columns)).where(F.col("value").isNotNull())
    group = [*keys, "column"]
    fences = long.groupBy(*group).agg(F.percentile(F.col("value"), [0.25, 0.75]).alias("_q")) \
        .select(*[F.col(k).alias(f"_f_{k}") for k in group], "_q")
    on = [long[k].eqNullSafe(fences[f"_f_{k}"]) for k in group]
    long = long.join(fences, on).drop(*[f"_f_{k}" for k in group])
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    out = long.where((F.col("value") < q1 - F.lit(factor) * iqr) | (F.col("value") > q3 + F.lit(factor) * iqr))
    return out.select(*keys, "column", order, "value")
