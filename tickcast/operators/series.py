"""Series shaping: value series, row positions, chronological splits, forward fill.

A merged daily series holds at most one row per trading day, so a ticker's
series is bounded by the calendar (about 6,000 rows for 24 years) however
large the bar tables grow.  Windows partitioned by ticker therefore keep each
task's group small while the number of tickers spreads the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import nan_to_null

TRAIN, EVAL, TEST = "train", "eval", "test"


def to_series(merged: DataFrame, column: str = "open", keys=("ticker",), order: str = "bar_date") -> DataFrame:
    """One ordered value series per ticker: (keys, order, value) with NaN as NULL."""
    return merged.select(*keys, order, nan_to_null(F.col(column).cast("double")).alias("value"))


def row_position(df: DataFrame, keys=("ticker",), order: str = "bar_date", pos: str = "pos",
                 length: str | None = "n") -> DataFrame:
    """0-based position in order within each key, and the series length (NULL rows counted)."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = df.withColumn(pos, (F.row_number().over(w) - 1).cast("bigint"))
    if length:
        out = out.withColumn(length, F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("bigint"))
    return out


def split_label(pos, n, train: float = 0.7, eval_end: float = 0.8):
    """'train' below floor(n*train), 'eval' below floor(n*eval_end), else 'test' (double arithmetic)."""
    a = F.floor(n.cast("double") * F.lit(float(train)))
    b = F.floor(n.cast("double") * F.lit(float(eval_end)))
    return F.when(pos < a, F.lit(TRAIN)).when(pos < b, F.lit(EVAL)).otherwise(F.lit(TEST))


def chronological_split(df: DataFrame, keys=("ticker",), order: str = "bar_date", train: float = 0.7,
                        eval_end: float = 0.8) -> DataFrame:
    """Adds ``pos``, ``n`` and ``split``: first 70% train, next 10% eval, rest test, no shuffling."""
    positioned = df if "pos" in df.columns and "n" in df.columns else row_position(df, keys, order)
    return positioned.withColumn("split", split_label(F.col("pos"), F.col("n"), train, eval_end))


def renumber(df: DataFrame, keys=("ticker",), order: str = "bar_date", pos: str = "pos") -> DataFrame:
    """Positions counted again from 0 in order, after rows were dropped or split off."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(pos, (F.row_number().over(w) - 1).cast("bigint"))


def forward_fill(df: DataFrame, columns, keys=("ticker",), order: str = "bar_date") -> DataFrame:
    """Each NULL takes the latest earlier non-NULL value of its column, with no limit.

    Leading NULLs stay; present values never change, so filling is idempotent.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.last(F.col(c), ignorenulls=True).over(w).alias(c) for c in columns}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])
