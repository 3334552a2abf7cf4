"""Sliding supervised windows: 50 past values as input, the next value as label.

A window is a row frame of the 50 preceding rows within its partition
(ticker and split, or ticker, or upload), collected as structs so NULL values
stay as NULL elements.  Windows multiply the data fifty-fold, so they are built
last and written once.

Positions are cut into runs of ``CHUNK_ROWS``; the last ``lookback`` rows of a
run are also copied into the next one, so every frame lies inside one run.
Window groups are then (key, run) with at most CHUNK_ROWS + lookback rows.  With
``spread``, runs are dealt to tasks one by one, so a single long series (one large
upload, say) is worked on by many; without it, Spark keeps a series together where
it already lies in one partition, which is cheaper for short ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK = 50
# Rows per run of positions that share one window group.
CHUNK_ROWS = 8192


def past_values(value: str, keys, order: str, lookback: int = LOOKBACK):
    """The ``lookback`` values before each row, oldest first, NULLs kept as elements."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-lookback, -1)
    return F.transform(F.collect_list(F.struct(F.col(value).alias("v"))).over(w), lambda s: s["v"])


def sliding_windows(df: DataFrame, value: str, keys, order: str = "pos", lookback: int = LOOKBACK,
                    with_label: bool = True, chunk_rows: int = CHUNK_ROWS, spread: bool = False) -> DataFrame:
    """Adds ``x`` (and ``y``) for every row with a full window of ``lookback`` rows before it.

    ``order`` must be a 0-based contiguous position within the partition, so that
    ``order >= lookback`` marks the rows with a full window.
    """
    if chunk_rows < lookback:
        raise ValueError("chunk_rows must be at least lookback")
    own = F.floor(F.col(order) / F.lit(chunk_rows))
    carried = F.pmod(F.col(order), F.lit(chunk_rows)) >= chunk_rows - lookback
    runs = df.withColumn("_run", F.explode(F.when(carried, F.array(own, own + 1)).otherwise(F.array(own))))
    if spread:
        runs = runs.repartition(*keys, "_run")
    out = (runs.withColumn("x", past_values(value, [*keys, "_run"], order, lookback))
           .where((F.col("_run") == own) & (F.col(order) >= lookback))
           .drop("_run"))
    if with_label:
        out = out.withColumn("y", F.col(value))
    return out


def supervised_windows(scaled: DataFrame, lookback: int = LOOKBACK, keys=("ticker", "split")) -> DataFrame:
    """Within each (ticker, split): x = scaled values at pos i-50..i-1, y = scaled at i, for i >= 50."""
    w = sliding_windows(scaled, "scaled", list(keys), "pos", lookback)
    return w.select(*keys, "pos", "bar_date", "x", "y")


def has_null(arr) -> F.Column:
    """True when an array holds a NULL element."""
    return F.exists(arr, lambda e: e.isNull())
