"""Token pieces against the tokenizer itself, and packing without gaps or overlaps."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickcast.llm.packing import pack, packed_sequences, place_pieces, token_pieces

TEXTS = [
    None, "", " \n ", "Hello, world!", "it's 'tis we'll. x'll,'s ''", "ÉTÉ été Été…,", "a b c\x1cd", "<|endoftext|> end", "one<|endoftext|>Two",
    "word " * 7001, "x" * 9000, "1,234.5-(6)!!??", "Hello, world!", "日本語 テキスト、です。", "A.B.C. 'a' \"b\" -- ---'",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_hold_the_tokenizers_ids(spark, file):
    tokenizer = Tokenizer.from_file(path(file))
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    got = token_pieces(documents, path(file), capacity=512).toPandas().sort_values(["doc_id", "piece"])
    assert set(got.columns) == {"doc_id", "piece", "start", "length", "ids_crc32", "ids"}
    for i, text in enumerate(TEXTS):
        own = got[got.doc_id == i]
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [int(x) for p in own["ids"] for x in p] == ids, text
        assert own.start.tolist() == list(range(0, len(ids), 512)) and own.piece.tolist() == list(range(len(own)))
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids[s : s + 512], "<u4").tobytes()) for s in own.start]


def check_places(lengths, sequences, offsets, capacity):
    for s in set(sequences):
        own = sorted((o, n) for o, n, q in zip(offsets, lengths, sequences) if q == s)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= capacity


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_places_have_no_gaps(lengths):
    sequences, offsets = place_pieces(np.array(lengths, np.int64), 20)
    check_places(lengths, sequences.tolist(), offsets.tolist(), 20)


def test_packing_is_close_to_the_least_number():
    lengths = np.sort(np.random.default_rng(5).geometric(0.004, 20_000).clip(1, 2048))[::-1]
    sequences, _ = place_pieces(lengths, 2048)
    assert sequences.max() + 1 <= 1.005 * lengths.sum() / 2048 + 1


def test_packed_sequences(spark):
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    got = packed_sequences(documents, path("word_bpe_49k.json"), capacity=512).toPandas()
    check_places(got.length, got.sequence_id, got.offset, 512)
    assert (got["ids"].map(len) == got.length).all() and set(got.doc_id) == set(range(len(TEXTS)))
    empty = token_pieces(documents.limit(0), path("word_bpe_49k.json"), keep_ids=False)
    assert pack(empty, ["doc_id", "piece"]).count() == 0


def test_packed_sequences_keep_null_and_repeated_ids(spark):
    texts = [(None, "no id"), (None, "none here either"), (7, "word " * 700), (7, "word " * 700), (7, "other text"), (8, "one")]
    pieces = token_pieces(spark.createDataFrame(texts, "doc_id long, text string"), path("word_bpe_49k.json"), capacity=512)
    got = packed_sequences(spark.createDataFrame(texts, "doc_id long, text string"), path("word_bpe_49k.json"), capacity=512)
    assert sorted(r.ids_crc32 for r in got.collect()) == sorted(r.ids_crc32 for r in pieces.collect())
    for _, rows in got.toPandas().sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 512
