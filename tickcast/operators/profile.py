"""Profiles, missing counts, histograms, chart data and dataset fingerprints.

Every statistic is one hash aggregate with partial aggregation, so a hot
ticker's rows are combined before the shuffle.  Column-wise statistics are
computed over a long (key, column, value) form, one group per key and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickcast.functions.columns import BAR_VALUE_COLUMNS, unpivot_values

PROFILE_STATS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe(df: DataFrame, columns=BAR_VALUE_COLUMNS, keys=("ticker",)) -> DataFrame:
    """Per key and column: count, mean, sample std, min, linear quartiles, max; NULLs ignored."""
    long = unpivot_values(df, list(keys), list(columns))
    q = F.percentile(F.col("value"), [0.25, 0.5, 0.75])
    agg = long.groupBy(*keys, "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("q"),
        F.max("value").alias("max"),
    )
    return agg.select(*keys, "column", "count", "mean", "std", "min",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def approx_describe(df: DataFrame, columns=BAR_VALUE_COLUMNS, keys=("ticker",), accuracy: int = 10000,
                    rsd: float = 0.01) -> DataFrame:
    """``describe`` in one mergeable pass: sketch quartiles and a HyperLogLog distinct count."""
    long = unpivot_values(df, list(keys), list(columns))
    agg = long.groupBy(*keys, "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("value").alias("max"),
        F.approx_count_distinct("value", rsd).alias("n_distinct"),
    )
    return agg.select(*keys, "column", "count", "mean", "std", "min",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max",
                      F.col("n_distinct").cast("bigint").alias("n_distinct"))


def missing_counts(df: DataFrame, columns=BAR_VALUE_COLUMNS, keys=("ticker",)) -> DataFrame:
    """Per key and column, values that are NULL or NaN, listed only where above zero."""
    def missing(c):
        col = F.col(c)
        is_nan = F.isnan(col) if dict(df.dtypes)[c] in ("double", "float") else F.lit(False)
        return F.count_if(col.isNull() | is_nan).alias(c)

    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *[missing(c) for c in columns])
    long = agg.unpivot([*keys, "n_rows"], list(columns), "column", "n_missing")
    return long.where(F.col("n_missing") > 0).select(*keys, "column", F.col("n_missing").cast("bigint"), "n_rows")


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the numeric columns, in table order."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])


def histogram(df: DataFrame, value: str = "value", keys=("ticker",), bins: int = 30) -> DataFrame:
    """Equal-width bins between each key's min and max; every key with a value gets all bins."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    # per-key range combined map-side, then joined back (small, so broadcast at run time)
    ranges = vals.groupBy(*keys).agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")) \
        .select(*[F.col(k).alias(f"_r_{k}") for k in keys], "lo0", "hi0")
    on = [vals[k].eqNullSafe(ranges[f"_r_{k}"]) for k in keys]
    vals = vals.join(ranges, on).drop(*[f"_r_{k}" for k in keys])
    same = F.col("lo0") == F.col("hi0")
    vals = (vals.withColumn("lo", F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")))
                .withColumn("hi", F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")))
                .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))))
    b = F.least(F.lit(bins).cast("bigint"), F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1)
    counts = vals.groupBy(*keys, "lo", "w", b.cast("int").alias("bin")).count()
    grid = counts.select(*keys, "lo", "w").distinct() \
        .select(*keys, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts.select(*keys, "bin", "count"), [*keys, "bin"], "left")
    return full.select(
        *keys, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def chart_series(merged: DataFrame, metrics=("open", "close", "volume"), keys=("ticker",),
                 order: str = "bar_date") -> DataFrame:
    """Long (key, date, metric, value) rows behind the raw price chart; NULL values left out."""
    long = unpivot_values(merged, [*keys, order], list(metrics), "metric", "value")
    return long.where(F.col("value").isNotNull())


def dataset_fingerprint(df: DataFrame, columns, keys) -> DataFrame:
    """Row count and a 16-hex-digit digest of the multiset of rows, per group.

    The digest is the sum modulo 2^64 of a 64-bit hash of each row, so it does
    not depend on row order or partitioning, counts repeats, and is a mergeable
    aggregate.
    """
    h = F.xxhash64(*[F.col(c) for c in columns]).cast("decimal(20,0)")
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h).alias("s"))
    two64 = F.lit(str(2 ** 64)).cast("decimal(38,0)")
    m = F.pmod(F.col("s"), two64)
    signed = F.when(m >= F.lit(str(2 ** 63)).cast("decimal(38,0)"), m - two64).otherwise(m).cast("bigint")
    return agg.select(*keys, "n_rows", F.lower(F.lpad(F.hex(signed), 16, "0")).alias("digest"))
