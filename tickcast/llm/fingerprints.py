"""Document fingerprints by consistent weighted sampling, in built-in functions only.

For every weighted term a step width r and a level c are drawn from a Gamma(2, 1)
distribution, and an offset b from [0, 1).  With t = floor(ln w / r + b), the
term's weight w is rounded down to exp(r * (t - b)), and the term with the least
c / exp(r * (t - b + 1)) is the sample, together with t.  All draws are hashes of
the term, so two texts draw the same sample with a chance equal to the
generalised Jaccard similarity of their weights: the sum of the lesser weights
over the sum of the greater ones.  A fingerprint is a row of such samples.

Logarithms are slow, so they are saved where the result allows it.  r * (1 - b)
and r * b are two independent exponential variables -ln u and -ln v, hence the
level to compare is c * u * exp(-r * t), and t is 0 wherever w * u < 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 40
#: Terms are runs of other characters than spaces, tabs and line ends; each weighs as often as it occurs.
SPACES = "\t\n\r\f\u000b"
#: The quantile function of Gamma(2, 1) at the share s * s / 2, as a series in s: s + s**2 / 3 + ...
#: Levels matter where they are small; for nine of ten draws it is right to a hundredth.
QUANTILE = (1.0, 1 / 3, 11 / 72, 43 / 540, 769 / 17280, 221 / 8505, 680863 / 43545600)


def _sample(i: int) -> Column:
    """The level of a term in sample ``i`` (upper 48 bits) with a mark of the term and its t.

    The least of these numbers over a text's terms is its sample.  Of the hash
    ``h``, 20 bits give u, 18 give v, and ``s`` has the 26 that give c.
    """
    series = f"{QUANTILE[-1]:.9f}D"
    for factor in QUANTILE[-2::-1]:
        series = f"({series} * s{i} + {factor:.9f}D)"
    u, v = f"((h{i} & 1048575) + 0.5D) / 1048576.0D", f"((shiftright(h{i}, 20) & 262143) + 0.5D) / 262144.0D"
    width = f"-ln({u} * ({v}))"
    steps = f"floor((log_weight - ln({v})) / ({width}))"
    shrink = f"if(weight * ({u}) < 1.0D, 1.0D, exp(({width}) * -{steps}))"
    level = f"least({series} * s{i} * ({u}) * {shrink}, 7.9D)"
    return F.min(F.expr(f"cast({level} * 35184372088832.0D as bigint) * 32768L + (h{i} & 32767)"))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", name: str = "samples", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and an array of ``samples`` numbers for each row of ``texts``.

    ``keys`` must name each row; rows with equal keys are taken as one text.
    Equal texts have equal fingerprints, and so have texts with equal word
    counts.  NULL and empty texts are alike: they hold the empty word once.  If ``texts`` is partitioned by some of the keys, nothing is shuffled.
    """
    words = F.explode(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), SPACES, " " * len(SPACES)), " "))
    terms = texts.select(*keys, words.alias("word")).select(*keys, F.xxhash64("word").alias("term"))
    weighted = terms.groupBy(*keys, "term").agg(F.count("*").alias("weight"))
    hashed = weighted.select("*", *(F.expr(f"xxhash64(term, {i})").alias(f"h{i}") for i in range(samples)))
    placed = hashed.selectExpr("*", "ln(weight) as log_weight", *(f"sqrt(shiftrightunsigned(h{i}, 38) / 33554432.0D + 1e-8D) as s{i}" for i in range(samples)))
    drawn = placed.groupBy(*keys).agg(*(_sample(i).alias(f"m{i}") for i in range(samples)))
    return drawn.select(*keys, F.array(*(f"m{i}" for i in range(samples))).alias(name))


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples: an estimate of the texts' generalised Jaccard similarity."""
    equal = [F.when(one[i] == other[i], 1).otherwise(0) for i in range(samples)]
    total = equal[0]
    for x in equal[1:]:
        total = total + x
    return total / float(samples)


def as_text(one: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each sample."""
    return F.array_join(F.transform(one, lambda x: F.lpad(F.lower(F.hex(x.bitwiseAND(0xFFFFFFFF))), 8, "0")), "")
