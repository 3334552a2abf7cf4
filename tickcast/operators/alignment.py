"""Finding where a run of values comes from: the series and the place that it fits best.

A single price is found in many series, and in the more the more series there
are.  So pairs of values at most two places apart are looked up: a fit matches
half of all values, which can't all lie further apart.  Only in runs that are
very short or lack many values they can; there, single values are looked up, the
rarer ones first.  The places found so are then compared value by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.operators.series import row_position

#: Values may be rounded to two decimals, so a match may be off by half of the second one and a little more.
NEAR = 0.0051
#: Part of a run's values that is looked up first, rarest first.  It must be more than half.
RARE_PART = 0.6


def _cell(value):
    """Number of a cell a little wider than NEAR; near values lie in the same cell or in neighbouring ones."""
    return F.rint(value / F.lit(NEAR * 1.2))


def _pairs(df: DataFrame, key: str, cells) -> DataFrame:
    """A row with a ``number`` for every two known values at most two places apart; ``cells`` gives those of one value."""
    order = Window.partitionBy(key).orderBy("pos")
    later = (F.struct((F.lead("pos", n).over(order) - F.col("pos")).cast("bigint").alias("apart"), F.lead("value", n).over(order).alias("next_value")) for n in (1, 2))
    pairs = df.withColumn("later", F.array(*later)).withColumn("later", F.explode("later")).select(*df.columns, "later.*").where("apart <= 2")
    pairs = pairs.withColumn("cell", F.explode(cells(F.col("value")))).withColumn("next_cell", F.explode(cells(F.col("next_value"))))
    return pairs.withColumn("number", F.xxhash64("apart", "cell", "next_cell"))


def places_of_pairs(values: DataFrame, series: DataFrame) -> DataFrame:
    """Places (request_id, ticker, place) where at least ``least`` pairs of a run's values match."""
    cell = lambda value: F.floor(value / F.lit(NEAR * 4))
    # a little more than NEAR, so that rounding loses nothing
    around = lambda value: F.array_distinct(F.array(cell(value - F.lit(NEAR * 1.01)), cell(value + F.lit(NEAR * 1.01))))
    bars = _pairs(series.select("ticker", "pos", "value"), "ticker", lambda value: F.array(cell(value))).select(
        "ticker", F.col("pos").alias("bar"), F.col("value").alias("price"), F.col("next_value").alias("next_price"), "number")
    near = (F.abs(F.col("value") - F.col("price")) < NEAR) & (F.abs(F.col("next_value") - F.col("next_price")) < NEAR)
    met = _pairs(values, "request_id", around).select("request_id", "pos", "value", "next_value", "least", "number").join(bars, "number").where(near)
    places = met.groupBy("request_id", "ticker", (F.col("bar") - F.col("pos")).alias("place"))
    return places.agg(F.count("*").alias("n"), F.first("least").alias("least")).where("n >= least").select("request_id", "ticker", "place")


def possible_places(values: DataFrame, series: DataFrame) -> DataFrame:
    """Places (request_id, ticker, place) that may match half of a run's values; all that do are among them.

    Of n values, m match, at least half.  At most (n - m) / 2 of the m - 1 steps from one match to the next are longer
    than two values, and each unknown value makes at most one more step too long.  The rest are pairs that match.
    """
    n = F.count("*")
    unknown = F.max("pos") - F.min("pos") + 1 - n
    sized = values.join(values.groupBy("request_id").agg(F.ceil(1.5 * F.ceil(n / 2) - n / 2 - 1 - unknown).alias("least")), "request_id")
    return places_of_pairs(sized.where("least >= 1"), series).unionByName(places_of_values(sized.where("least < 1").drop("least"), series))


def places_of_values(values: DataFrame, series: DataFrame) -> DataFrame:
    """Places (request_id, ticker, place) that may match half of a run's values, found by its rarer values."""
    values = values.withColumn("cell", _cell(F.col("value")))
    bars = series.select("ticker", F.col("pos").alias("bar"), F.col("value").alias("price"), _cell(F.col("value")).alias("cell"))
    common = bars.groupBy("cell").agg(F.count("*").alias("n_bars"))
    rated = values.join(common, "cell", "left").fillna(0, ["n_bars"])
    limits = rated.groupBy("request_id").agg(F.percentile_approx("n_bars", RARE_PART, 10000).alias("most"), F.count("*").alias("n"))
    # at most half of the values miss, and the rest of those looked up must match
    least = F.greatest(F.lit(1), F.floor(F.col("n") * (RARE_PART - 0.01)) - F.floor(F.col("n") / 2))
    rare = rated.join(limits.select("request_id", "most", least.alias("least")), "request_id").where("n_bars <= most")
    around = F.explode(F.array_distinct(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    met = rare.select("request_id", "pos", "value", "least", around.alias("cell")).join(bars, "cell").where(F.abs(F.col("value") - F.col("price")) < NEAR)
    places = met.groupBy("request_id", "ticker", (F.col("bar") - F.col("pos")).alias("place"))
    return places.agg(F.count("*").alias("n"), F.first("least").alias("least")).where("n >= least").select("request_id", "ticker", "place")


def best_alignments(values: DataFrame, series: DataFrame) -> DataFrame:
    """The best fit of each run of values (request_id, pos, value) in the series (ticker, bar_date, value).

    The fit with the most matches wins, then the one with the smallest sum of
    differences, the smaller ticker and the earlier place.  A run is listed if
    at least half of its values match: request_id, ticker, first_date and
    last_date of its matches, n_values (those not NULL) and n_matched.
    """
    values = values.where("value is not null")
    series = row_position(series, length=None).where("value is not null")
    beside = possible_places(values, series).join(values, "request_id").withColumn("bar", F.col("place") + F.col("pos"))
    bars = series.select("ticker", F.col("pos").alias("bar"), "bar_date", F.col("value").alias("price"))
    # decimals add up to the same sum in any order, so that equal fits tie
    off = F.abs(F.col("value") - F.col("price"))
    fits = beside.join(bars, ["ticker", "bar"]).where(off < NEAR).groupBy("request_id", "ticker", "place").agg(
        F.count("*").alias("n_matched"), F.sum(off.cast("decimal(20,10)")).alias("off"), F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date"))
    best = fits.groupBy("request_id").agg(F.min(F.struct((-F.col("n_matched")).alias("fewer"), "off", "ticker", "place", "first_date", "last_date", "n_matched")).alias("fit"))
    sizes = values.groupBy("request_id").agg(F.count("*").alias("n_values"))
    return best.join(sizes, "request_id").where("2 * fit.n_matched >= n_values").select(
        "request_id", "fit.ticker", "fit.first_date", "fit.last_date", "n_values", "fit.n_matched")
