"""Min-max scaling fitted per ticker on training data and applied to every split.

Scaling is plain column arithmetic after a join with the one-row-per-ticker
scaler table, so it stays inside whole-stage codegen.  A zero range divides by
1, so a constant series scales to 0 and restores to itself; values are not
clipped, so later data may leave [0, 1].
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.functions.columns import scale_range


def minmax_fit(df: DataFrame, value: str = "value", keys=("ticker",)) -> DataFrame:
    """data_min and data_max of the non-NULL values per key; keys with no value give no row."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.min(F.col(value).cast("double")).alias("data_min"),
                 F.max(F.col(value).cast("double")).alias("data_max")))


def minmax_transform(df: DataFrame, scaler: DataFrame, value: str = "value", out: str = "scaled",
                     keys=("ticker",)) -> DataFrame:
    """(v - data_min) / range with the key's scaler; rows of keys without a scaler are dropped."""
    s = scaler.select(*keys, "data_min", "data_max")
    j = df.join(s, list(keys))
    scaled = (F.col(value) - F.col("data_min")) / scale_range(F.col("data_min"), F.col("data_max"))
    return j.withColumn(out, scaled).drop("data_min", "data_max")


def minmax_inverse(df: DataFrame, scaler: DataFrame, value: str = "scaled", out: str = "restored",
                   keys=("ticker",)) -> DataFrame:
    """z * range + data_min with the key's scaler."""
    s = scaler.select(*keys, "data_min", "data_max")
    j = df.join(s, list(keys))
    restored = F.col(value) * scale_range(F.col("data_min"), F.col("data_max")) + F.col("data_min")
    return j.withColumn(out, restored).drop("data_min", "data_max")


def inverse_expr(z, data_min, data_max):
    """The inverse scaling as an expression over columns already at hand."""
    return z * scale_range(data_min, data_max) + data_min


def scale_expr(v, data_min, data_max):
    return (v - data_min) / scale_range(data_min, data_max)
