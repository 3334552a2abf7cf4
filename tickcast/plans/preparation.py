"""The training data plan: merged bars to splits, cleaned training rows, scaler, windows.

The whole chain is one lazy plan with two shuffles: the merge aggregates on
(ticker, bar_date), then every window, filter, fit and join below is keyed by
ticker and reuses a single hash partitioning by ticker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.functions.columns import BAR_VALUE_COLUMNS
from tickcast.operators.outliers import IQR_FACTOR, iqr_filter
from tickcast.operators.scaling import minmax_fit, minmax_transform
from tickcast.operators.series import EVAL, TEST, TRAIN, chronological_split, forward_fill, renumber, row_position
from tickcast.operators.windows import LOOKBACK, supervised_windows


@dataclass
class TrainingData:
    """The intermediate tables of the training data plan."""

    split_bars: DataFrame      # merged bars with pos, n, split
    train_clean: DataFrame     # train split, filled, IQR-filtered on open, pos renumbered
    scaler: DataFrame          # ticker, data_min, data_max
    scaled: DataFrame          # ticker, split, pos, bar_date, value, scaled
    windows: DataFrame         # ticker, split, pos, bar_date, x, y


def split_bars(merged: DataFrame, train: float = 0.7, eval_end: float = 0.8) -> DataFrame:
    """Merged bars with ``pos``, ``n`` and ``split`` per ticker."""
    return chronological_split(row_position(merged), train=train, eval_end=eval_end)


def clean_train(split: DataFrame, columns=BAR_VALUE_COLUMNS, filter_columns=("open",),
                factor: float = IQR_FACTOR) -> DataFrame:
    """Train rows, forward filled within the split, IQR-filtered on ``filter_columns``, pos renumbered."""
    train = split.where(F.col("split") == TRAIN)
    filled = forward_fill(train, list(columns))
    return iqr_filter(filled, list(filter_columns), factor=factor)


def raw_split(split: DataFrame, name: str) -> DataFrame:
    """One raw split with ``pos`` counted from 0 within it."""
    return renumber(split.where(F.col("split") == name), keys=("ticker", "split"))


def training_data(merged: DataFrame, train: float = 0.7, eval_end: float = 0.8, factor: float = IQR_FACTOR,
                  lookback: int = LOOKBACK) -> TrainingData:
    """Scaled 50-step windows per ticker and split, with the scaler fitted on cleaned train rows."""
    sb = split_bars(merged.select("ticker", "bar_date", "open"), train, eval_end)
    tc = clean_train(sb, columns=["open"], filter_columns=["open"], factor=factor)
    scaler = minmax_fit(tc, "open")
    rows = tc.select("ticker", F.lit(TRAIN).alias("split"), "pos", "bar_date", F.col("open").alias("value"))
    others = renumber(sb.where(F.col("split").isin(EVAL, TEST)), keys=("ticker", "split")) \
        .select("ticker", "split", "pos", "bar_date", F.col("open").alias("value"))
    scaled = minmax_transform(rows.unionByName(others), scaler, "value", "scaled")
    windows = supervised_windows(scaled, lookback)
    return TrainingData(sb, tc, scaler, scaled, windows)
