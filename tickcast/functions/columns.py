"""Column expressions used across the library.

All parsing stays in JVM-side built-ins so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The value columns of a daily bar, in the order the vendor delivers them.
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]

# CSV header names of a bar file and the column each one feeds.
CSV_BAR_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
CSV_TO_COLUMN = {
    "Date": "bar_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

# A decimal number as written in the files: optional sign, digits with an
# optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that it never wins a max or poisons a mean."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def parse_double(text: Column) -> Column:
    """Trimmed text to double when it is a plain number, else NULL."""
    t = F.trim(text)
    return F.when(is_number(t), t.try_cast("double"))


def parse_long(text: Column) -> Column:
    t = F.trim(text)
    return F.when(is_integer(t), t.try_cast("bigint"))


def is_missing_token(text: Column) -> Column:
    """Empty, 'null' or 'NaN' in any case: a field that stands for no value."""
    t = F.lower(F.trim(text))
    return t.isNull() | t.isin("", "null", "nan")


def parse_iso_date(text: Column) -> Column:
    """yyyy-mm-dd to a date; NULL for malformed or impossible dates (month 13)."""
    t = F.trim(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def strip_line(line: Column) -> Column:
    """Drop one leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), "\r+$", "")


def scale_range(data_min: Column, data_max: Column) -> Column:
    """The divisor of the min-max scaler: max - min, or 1 for a zero range."""
    r = data_max - data_min
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def unpivot_values(df: DataFrame, ids: list[str], columns: list[str], name: str = "column",
                   value: str = "value") -> DataFrame:
    """Wide value columns to long (ids..., column, value) rows, values as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value)
