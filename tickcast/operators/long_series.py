"""Positions, forward fill and exact quantiles for series too long for one task.

The window versions in ``series`` and the quartiles in ``outliers`` handle a
whole series in one task, which suits daily bars.  These give the same results
for series of any length, such as ticks: a series is cut into blocks of rows,
and only totals of blocks or narrow ranges of values are ever brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.operators.outliers import IQR_FACTOR, _fence_columns
from tickcast.session import ensure_checkpoint_dir

BLOCK_ROWS = 1_000_000
#: Parts into which one look at the values divides them; a range shrinks to a few of them each time.
PARTS = 500


def _same_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """A join on keys of which NULL is one value; the keys of ``left`` stay."""
    renamed = right.select(*(F.col(k).alias(f"_r_{k}") if k in keys else k for k in right.columns))
    return left.join(renamed, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys], how).drop(*(f"_r_{k}" for k in keys))


def number_and_fill(df: DataFrame, columns, keys=("ticker",), order: str = "bar_date", pos: str = "pos", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with 0-based positions, and each NULL of ``columns`` replaced by the latest earlier value of its series.

    Rows are dealt into ranges of (keys, order).  Each range gives its number of
    rows and last values; running totals of those tell every range where it
    starts and what it inherits.  ``order`` must be unique in a series.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.drop(pos).checkpoint()
    ranges = df.repartitionByRange(df.count() // block_rows + 1, *keys, order)
    blocks = ranges.withColumn("_block", F.spark_partition_id()).checkpoint()
    last = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(order))).alias(f"_{c}") for c in columns]
    totals = blocks.groupBy(*keys, "_block").agg(F.count("*").alias("_rows"), *last)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                           *(F.last(f"_{c}", ignorenulls=True).over(earlier).alias(f"_{c}") for c in columns))
    within = Window.partitionBy(*keys, "_block").orderBy(order)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    found = blocks.withColumn("_row", F.row_number().over(within) - 1).withColumns({f"_own_{c}": F.last(c, ignorenulls=True).over(so_far) for c in columns})
    joined = _same_keys(found, starts, [*keys, "_block"])
    return joined.select(*(F.coalesce(f"_own_{c}", f"_{c}").alias(c) if c in columns else c for c in df.columns), (F.col("_start") + F.col("_row")).alias(pos))


def _narrowed(values: DataFrame, ranges: DataFrame, keys) -> DataFrame:
    """Each wanted rank with a smaller range of values (``low`` to ``high``) that holds it, counted exactly."""
    inside = _same_keys(values, ranges, keys).where("v >= low and v <= high")
    cuts = inside.groupBy(*keys, "rank").agg(F.percentile_approx("v", [i / PARTS for i in range(PARTS + 1)], 10 * PARTS).alias("cuts"))
    part = F.floor((F.col("rank") - F.col("below")) * PARTS / F.col("inside")).cast("int")
    guess = _same_keys(ranges, cuts, [*keys, "rank"]).select(
        *ranges.columns, F.get("cuts", F.greatest(part - 1, F.lit(0))).alias("from"), F.get("cuts", F.least(part + 2, F.lit(PARTS))).alias("to"))
    v, under, over = F.col("v"), F.col("v") < F.col("from"), F.col("v") > F.col("to")
    counts = _same_keys(values, guess, keys).where("v >= low and v <= high").groupBy(*guess.columns).agg(
        F.count_if(under).alias("n_under"), F.count_if(over).alias("n_over"), F.max(F.when(under, v)).alias("under"), F.min(F.when(over, v)).alias("over"))
    n_mid = F.col("inside") - F.col("n_under") - F.col("n_over")
    at = F.col("rank") - F.col("below")
    # The cuts are estimates, so the rank may also lie beside them.
    pick = lambda low, mid, high: F.when(at < F.col("n_under"), low).when(at < F.col("n_under") + n_mid, mid).otherwise(high)
    return counts.select(*keys, "rank", pick(F.col("low"), F.col("from"), F.col("over")).alias("low"), pick(F.col("under"), F.col("to"), F.col("high")).alias("high"),
                         (F.col("below") + pick(F.lit(0), F.col("n_under"), F.col("n_under") + n_mid)).alias("below"), pick(F.col("n_under"), n_mid, F.col("n_over")).alias("inside"))


def exact_quantiles(df: DataFrame, probabilities, value: str = "value", keys=("ticker",), most: int = BLOCK_ROWS) -> DataFrame:
    """Per key: ``n_values`` and ``q``, the linearly interpolated quantiles of the non-NULL values, as ``percentile`` gives them.

    For each rank that is needed, the range of values that holds it is narrowed
    until it has at most ``most`` rows or a single value; only those are sorted.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v")).checkpoint()
    sizes = values.groupBy(*keys).agg(F.count("*").alias("n_values"), F.min("v").alias("low"), F.max("v").alias("high")).checkpoint()
    places = [(F.col("n_values") - 1) * F.lit(float(p)) for p in probabilities]
    needed = F.array_distinct(F.array(*(f(p) for p in places for f in (F.floor, F.ceil))))
    ranges = sizes.select(*keys, F.explode(needed).alias("rank"), "low", "high", F.lit(0).cast("long").alias("below"), F.col("n_values").alias("inside"))
    wide = (F.col("inside") > most) & (F.col("low") < F.col("high"))
    while not ranges.where(wide).isEmpty():
        ranges = ranges.where(~wide).unionByName(_narrowed(values, ranges.where(wide), keys)).checkpoint()
    counts = _same_keys(values, ranges, keys).where("v >= low and v <= high").groupBy(*keys, "rank", "below", "v").agg(F.count("*").alias("n"))
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "rank").orderBy("v"))
    found = counts.withColumn("up_to", up_to).where("up_to > rank").groupBy(*keys, "rank").agg(F.min("v").alias("v"))
    ranked = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))
    at = lambda place: F.element_at("at", place)
    between = lambda p: (F.ceil(p) - p) * at(F.floor(p)) + (p - F.floor(p)) * at(F.ceil(p))
    return _same_keys(sizes, ranked, keys).select(*keys, "n_values", F.array(*(F.when(F.floor(p) == F.ceil(p), at(F.floor(p))).otherwise(between(p)) for p in places)).alias("q"))


def large_iqr_fences(df: DataFrame, value: str = "value", keys=("ticker",), factor: float = IQR_FACTOR, most: int = BLOCK_ROWS) -> DataFrame:
    """As ``iqr_fences``, for groups of any size."""
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return exact_quantiles(df, (0.25, 0.75), value, keys, most).select(*keys, "n_values", q1.alias("q1"), q3.alias("q3"), *_fence_columns(q1, q3, factor))
