"""Files sent to the scoring service, stored as lines: checks, value extraction, flattening.

Every line carries its upload's header through a join with the
one-row-per-upload header table, which adaptive execution broadcasts when it
is measured small; a very large upload is then parsed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.functions.columns import parse_double

LOOKBACK = 50


def distinct_upload_lines(uploads: DataFrame) -> DataFrame:
    """Upload lines with copies removed: equal (request_id, line_no) are one line."""
    return uploads.dropDuplicates(["request_id", "line_no"])


def with_upload_header(lines: DataFrame) -> DataFrame:
    headers = lines.where(F.col("line_no") == 1).groupBy("request_id").agg(F.max("line").alias("header"))
    names = F.split(F.col("header"), ",", -1)
    value_idx = F.array_position(F.transform(names, lambda s: F.lower(F.trim(s))), "open")
    return (lines.join(headers, "request_id", "left").select(*lines.columns, "header")
            .withColumn("names", names).withColumn("value_idx", value_idx))


def upload_summary(lines: DataFrame) -> DataFrame:
    """Per upload: ticker, file name, whether the header has an Open column, data line count."""
    h = with_upload_header(distinct_upload_lines(lines))
    return h.groupBy("request_id").agg(
        F.first("ticker", ignorenulls=True).alias("ticker"),
        F.first("file_name", ignorenulls=True).alias("file_name"),
        F.min("uploaded_at").alias("uploaded_at"),
        F.max(F.coalesce(F.col("value_idx"), F.lit(0)) > 0).alias("has_open"),
        F.count_if(F.col("line_no") > 1).alias("n_values"),
    )


def validate_uploads(lines: DataFrame, production: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Accept or reject each upload with the first failing check as its reason.

    Checks in order: 'not_csv' (name must end with '.csv', case sensitive),
    'no_open_column', 'too_short' (fewer than lookback + 1 data lines) and
    'no_model' (no ticker, or no production model for it).
    ``production`` has one row per ticker (ticker, model_id, ...).
    """
    s = upload_summary(lines)
    prod = production.select("ticker", F.lit(True).alias("has_model"))
    j = s.join(prod, "ticker", "left")
    reason = (F.when(~F.coalesce(F.col("file_name").endswith(".csv"), F.lit(False)), "not_csv")
              .when(~F.col("has_open"), "no_open_column")
              .when(F.col("n_values") < lookback + 1, "too_short")
              .when(F.col("ticker").isNull() | F.col("has_model").isNull(), "no_model"))
    return j.select("request_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                    F.col("n_values").cast("bigint").alias("n_values"), "ticker", "uploaded_at")


def scan_scoring_input(lines: DataFrame) -> DataFrame:
    """Ordered values of every '.csv' upload with an Open column: (request_id, pos, value).

    pos counts data lines from 0; a field that is not a number (empty, 'n/a',
    absent) is NULL.
    """
    h = with_upload_header(distinct_upload_lines(lines))
    ok = h.where(F.col("file_name").endswith(".csv") & (F.coalesce(F.col("value_idx"), F.lit(0)) > 0)
                 & (F.col("line_no") > 1))
    field = F.get(F.split(F.col("line"), ",", -1), (F.col("value_idx") - 1).cast("int"))
    return ok.select("request_id", (F.col("line_no") - 2).cast("bigint").alias("pos"),
                     parse_double(field).alias("value"))


def flatten_values(lines: DataFrame) -> DataFrame:
    """Every column of every upload flattened row by row: pos = row * k + i for k header fields."""
    h = with_upload_header(distinct_upload_lines(lines)).where(F.col("line_no") > 1)
    k = F.size("names")
    fields = F.split(F.col("line"), ",", -1)
    cells = h.select("request_id", (F.col("line_no") - 2).alias("row"), k.alias("k"),
                     F.posexplode(F.array_repeat(F.lit(0), k)).alias("i", "_z"), fields.alias("fields"))
    return cells.select("request_id", (F.col("row") * F.col("k") + F.col("i")).cast("bigint").alias("pos"),
                        parse_double(F.get(F.col("fields"), F.col("i"))).alias("value"))
