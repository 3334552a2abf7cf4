"""Passages of test items against a plain search through all word positions."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickcast.llm.decontaminate import FMIndex, drop_contaminated, find_passages, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        w = words(phrase)
        for i in range(max(len(w) - size, 0) + 1 if w else 0):
            window = w[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=6), st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_index_finds_every_occurrence(texts, phrase):
    symbols = np.array([x for t in texts for x in [*t, 0]])
    _, at = FMIndex(symbols).search(np.array([phrase]))
    n = len(phrase)
    assert sorted(at.tolist()) == [i for i in range(len(symbols) - n + 1) if symbols[i : i + n].tolist() == phrase]


# Made-up sentences: the items recur whole, in part, in capitals, twice, and across the border of two texts.
ITEMS = [
    ("b", "One two three four five six"),
    ("a", "one, two three four"),
    ("c", "été"),
    ("d", "?!"),
    ("e", None),
    (None, "seven eight"),
    ("f", "one two three four"),
]
TEXTS = [
    None,
    "",
    "ONE TWO-three\nfour five six " + "filler " * 200,
    "one two three four one two three four",
    "one two",
    "three four",
    "L'été Été",
    "zero " * 5000 + "two three four five",
    "...",
]


def test_passages_equal_a_plain_search(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, passages string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    known = [x for x in ITEMS if None not in x]
    for pass_bytes in (1 << 20, 100):
        got = {r.doc_id: r for r in find_passages(documents, items, phrase_words=4, pass_bytes=pass_bytes).collect()}
        assert len(got) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            p = got[i].passages
            assert (p.n_words, p.n_hit, p["items"]) == by_hand(text, known, 4), (i, pass_bytes)
            rest = text or ""
            for a, b in reversed(p.spans):
                assert words(rest[a:b])
                rest = rest[:a] + " " + rest[b:]
            assert len(words(rest)) == p.n_words - p.n_hit
    kept = drop_contaminated(documents, items)
    assert kept.columns == documents.columns and {r.passages for r in kept.collect()} == {"x"}
    flagged = find_passages(documents, items).where(is_contaminated()).count()
    assert kept.count() == len(TEXTS) - flagged


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert find_passages(documents.limit(0), items).count() == 0
    assert find_passages(documents, items.limit(0)).first().passages.n_hit == 0
