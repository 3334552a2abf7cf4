"""Groups of near duplicates against a comparison of all pairs."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tickcast.llm import near_duplicates as near
from tickcast.llm import words as W
from tickcast.llm.near_duplicates import FREQUENT, Shingles, drop_near_duplicates, near_duplicates, shingle_rarity, smallest_connected


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def test_groups_equal_all_pairs(spark):
    # Made-up texts: each source text with copies in which few or many words are changed.
    rng = random.Random(3)
    texts = []
    for source in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([60, 150, 400]))]
        for changes in (0, 0, 1, 1, 2, 12):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    texts += [None, None, "", "", "...", "one two", "One, two!", "one two"]
    sets = [shingles(t) if t and re.search(r"\w", t) else None for t in texts]
    group = list(range(len(texts)))
    sure = []
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j]:
                alike = len(a & sets[j]) / len(a | sets[j])
                if alike >= 0.8:
                    old, new = group[i], group[j]
                    group = [min(old, new) if g in (old, new) else g for g in group]
                sure.append(not 0.78 < alike < 0.8)
    assert all(sure)
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, group_id int, found int")
    got = {r.doc_id: r.group_id for r in near_duplicates(documents).collect()}
    assert got == dict(enumerate(group))
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_copies_that_are_alike_only_through_their_source(spark):
    # Made-up texts: each copy has other changes, so it is 0.85 like the source and about 0.73 like another copy.
    rng = random.Random(5)
    source = [f"w{i}" for i in range(500)]
    texts = []
    for copy in range(400):
        words = list(source)
        for place in rng.sample(range(0, 500, 5), 8):
            words[place] = f"new{copy}x{place}"
        texts.append(" ".join(words))
    texts.insert(200, " ".join(source))
    sets = [shingles(t) for t in texts]
    assert all(len(sets[200] & x) / len(sets[200] | x) >= 0.8 for x in sets)
    assert sum(len(sets[0] & x) / len(sets[0] | x) >= 0.8 for x in sets) < 20
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.group_id for r in near_duplicates(documents).collect()} == {0}


def test_weights_do_not_depend_on_partitions(spark, data_root, monkeypatch):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = [r.text for r in documents.select("text").collect()]
    count = Counter(h for t in texts for h in Shingles.of(next(W.slices(pa.array([t], pa.string())))).hashes.tolist())
    want = sorted(h for h, n in count.items() if n >= FREQUENT * len(texts))
    for n, held in ((1, 1 << 21), (7, 5000), (200, 1 << 21)):
        monkeypatch.setattr(near, "HELD_SHINGLES", held)
        assert shingle_rarity(documents.repartition(n)).hashes.tolist() == want


def test_long_chains_and_empty_tables(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = smallest_connected(links.union(spark.createDataFrame([(900, 905)], "a long, b long")))
    assert {(r.node, r.smallest) for r in got.collect()} == {(i, 0) for i in range(301)} | {(900, 900), (905, 900)}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
