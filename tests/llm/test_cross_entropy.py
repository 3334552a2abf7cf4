"""Pair models against a plain count, and scores that tell target texts from others."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickcast.llm import cross_entropy
from tickcast.llm.cross_entropy import PAIR_WEIGHT, document_scores, with_loss_difference


@pytest.mark.parametrize("block_bytes", [16 << 20, 20])
def test_losses_equal_a_plain_count(spark, monkeypatch, block_bytes):
    corpus = ["a b a b c", "a B, c", None, "", "c c c", "only once", "a b " * 40]
    target = [corpus[0], corpus[1]]
    words = lambda t: re.findall("[a-z]+", (t or "").lower())
    table = lambda texts: spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    total = Counter(w for t in corpus for w in words(t))
    known = {w for w, n in total.items() if n >= 2}
    both = Counter(p for t in corpus for p in zip(words(t), words(t)[1:]) if known >= set(p))
    pairs = {p for p, n in both.items() if n >= 2}

    def loss(text, texts):
        single = Counter(w if w in known else None for t in texts for w in words(t))
        double = Counter(p for t in texts for p in zip(words(t), words(t)[1:]))
        size = sum(single.values()) + len(known) + 1
        chance = lambda w: (single[w if w in known else None] + 1) / size
        own, out = words(text), 0.0
        for before, word in zip([None, *own], own):
            p = chance(word)
            if (before, word) in pairs:
                p = PAIR_WEIGHT * double[before, word] / (single[before] + 1) + (1 - PAIR_WEIGHT) * p
            out -= math.log(p)
        return out / max(len(own), 1)

    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", block_bytes)
    documents = table(corpus).withColumn("_BLOCK", F.lit("own"))
    scored = with_loss_difference(documents, documents.where("doc_id < 2")).collect()
    assert len(scored) == len(corpus)
    for r in scored:
        assert (r.text, r._BLOCK) == (corpus[r.doc_id], "own")
        assert r.loss.n_words == len(words(r.text))
        assert r.loss.target_loss == pytest.approx(loss(r.text, target))
        assert r.loss.corpus_loss == pytest.approx(loss(r.text, corpus))
    assert with_loss_difference(documents, documents.limit(0)).count() == len(corpus)
    assert with_loss_difference(documents.limit(0), documents).count() == 0


def test_rare_words_count_in_a_large_corpus(spark):
    # Made-up texts: two words that occur three times each, among 600,000 others.
    rare = ["zeta eta", "zeta eta", "zeta eta", "theta iota", "theta iota", "theta iota"]
    texts = [*rare, *["a b c d e f " * 1000] * 100]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = with_loss_difference(corpus, corpus.where("doc_id < 3")).where("doc_id < 6").collect()
    loss = {r.text: r.loss.target_loss for r in scored}
    assert loss["zeta eta"] < loss["theta iota"] - 1


def test_texts_are_shuffled_once(spark):
    corpus = spark.createDataFrame([(1, "a b"), (1, "a c"), (None, "a b"), (None, None), (2, "b a")], "doc_id long, text string")
    target = spark.createDataFrame([(1,), (1,), (None,), (7,)], "doc_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = with_loss_difference(corpus, target)
        assert sorted(r.loss.n_words for r in scored.collect()) == [0, 2, 2, 2, 2]
        plan = scored._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" not in plan and "ReusedExchange" in plan


def test_good_documents_score_lower(spark, data_root):
    scores = document_scores(spark, f"{data_root}/sf0.01").toPandas().set_index("doc_id")["score"]
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").toPandas().set_index("doc_id")
    assert scores[labels.index[(labels.quality == 1) & (labels.toxic == 0)]].median() < scores[labels.index[labels.quality == 0]].median()
