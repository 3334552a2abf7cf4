"""Fingerprint likeness against the generalised Jaccard similarity of word counts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tickcast.llm.fingerprints import SAMPLES, as_text, fingerprints, likeness


def test_likeness_estimates_similarity(spark):
    # Made-up pairs of texts with words in very different numbers.
    rng = random.Random(4)
    pairs, want = [], []
    for i in range(300):
        a = Counter({f"w{i}-{k}": rng.choice([1, 1, 1, 2, 3, 9, 60]) for k in range(40)})
        b = Counter({w: n if rng.random() < 0.5 else rng.choice([1, 2, 8, 40]) for w, n in a.items() if rng.random() < 0.9})
        want.append(sum((a & b).values()) / sum((a | b).values()))
        pairs += [(i, 0, " ".join(a.elements())), (i, 1, "\n".join(b.elements()))]
    found = fingerprints(spark.createDataFrame(pairs, "id long, side int, text string"), ["id", "side"])
    one, other = (found.where(F.col("side") == s).select("id", F.col("samples").alias(f"s{s}")) for s in (0, 1))
    got = {r[0]: r[1] for r in one.join(other, "id").select("id", likeness(F.col("s0"), F.col("s1"))).collect()}
    off = [got[i] - want[i] for i in range(300)]
    assert abs(sum(off) / 300) < 0.015
    assert (sum(x * x for x in off) / 300) ** 0.5 < 1.15 * 0.5 / SAMPLES**0.5


def test_odd_texts(spark):
    texts = [None, "", "a b b", "b a\tb", "x " * 60_000, "a b b"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, term int")
    got = {r[0]: r[1] for r in fingerprints(rows, ["id"]).select("id", as_text(F.col("samples"))).collect()}
    assert got[0] == got[1] and got[2] == got[3] == got[5] and len(set(got.values())) == 3
    assert all(len(x) == 8 * SAMPLES for x in got.values()) and fingerprints(rows.limit(0), ["id"]).count() == 0
