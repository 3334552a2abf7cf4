"""Scoring documents by cross-entropy difference.

Two bigram models share one vocabulary and one way of smoothing: one of target
texts and one of the whole corpus.  A document's score is its mean loss per word
under the target model less that under the corpus model; the lower, the more it
is like the target texts.

Texts lie in blocks, and the keys of target texts go to the blocks.  Each block
sends its distinct words and word pairs with their counts to where those of the
whole corpus are summed, and gets the sums back, so the models may grow with the
corpus and no task holds all of them.  Texts are shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from tickcast.llm import words as W
from tickcast.llm.batches import free_name
from tickcast.session import ship_library
from tickcast.sources.tables import read_table

#: Words and pairs are in the model if the corpus has at least so many of them.
LEAST_COUNT = 2
PAIR_WEIGHT = 0.6
#: Texts that are scored together, in bytes.
BLOCK_BYTES = 16 << 20
SCORE = StructType([StructField("n_words", LongType()), StructField("target_loss", DoubleType()), StructField("corpus_loss", DoubleType())])
#: ``n`` hashes of one range, sorted, and what is counted of each, both packed.
KEYS = StructType([StructField("block", LongType()), StructField("range", LongType()), StructField("n", LongType()), StructField("hashes", BinaryType()), StructField("counts", BinaryType())])
#: ``totals`` are those of all words of the range, see ``_totals``.
COUNTS = StructType([*(f for f in KEYS if f.name != "hashes"), StructField("totals", BinaryType())])
_ONE = np.uint64(1)


def _look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places in a sorted table; the length of the table for what isn't in it."""
    if not len(table):
        return np.zeros(len(hashes), np.intp)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, at, len(table))


def _words(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, which are odd, and where each text begins."""
    found = W.split(texts, W.ALPHANUMERIC, fold=True)
    return found.hashes | _ONE, found.offsets


def _parts(column: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words of many texts, a slice of them at a time, as splitting needs far more memory than hashes."""
    return [_words(part) for part in W.slices(column.combine_chunks())]


def _pairs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs of neighbouring words of one text, which are even, and where they start."""
    starts = W.gram_starts(offsets, 2)
    return W.grams(words, 2)[starts] & ~_ONE, starts


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(numbers), codec="zstd", asbytes=True)


def _unpacked(data: bytes, shape: tuple[int, ...], kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * int(np.prod(shape)), codec="zstd"), kind).reshape(shape)


@dataclass
class Losses:
    """Chances of words and pairs by their counts in the target and the corpus.

    ``others`` are the counts of all words that aren't in the model, and
    ``totals`` those of all words, with one more of every word in the model and
    of the others.
    """

    others: np.ndarray
    totals: np.ndarray

    def mean(self, words: np.ndarray, offsets: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The mean losses of each text: of known pairs by the pair, of other words by the word alone."""
        at = _look_up(known, words)
        there = at < len(known)
        single = np.tile(self.others + 1.0, (len(words), 1))
        single[there] = counts[at[there]] + 1.0
        chance = single / self.totals
        pairs, starts = _pairs(words, offsets)
        at = _look_up(known, pairs)
        there = at < len(known)
        at, starts = at[there], starts[there]
        chance[starts + 1] = PAIR_WEIGHT * counts[at] / single[starts] + (1 - PAIR_WEIGHT) * chance[starts + 1]
        sizes = np.diff(offsets)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        total = np.stack([np.bincount(rows, -np.log(chance[:, i]), len(sizes)) for i in (0, 1)], 1)
        return total / np.maximum(sizes, 1)[:, None]


def _totals(hashes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """How many words are in the model, and the counts in target and corpus of the other words and of all words."""
    words = sums[:, (hashes & _ONE).astype(bool)]
    rare = words[1] < LEAST_COUNT
    return np.array([np.count_nonzero(~rare), *words[:, rare].sum(1), *words.sum(1)], np.int64)


def with_loss_difference(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", name: str = "loss", drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with a struct ``name``: the number of words and the mean loss of each text under both models.

    The corpus is all ``documents``; the target texts are those whose ``key`` is
    in the table ``target``.  NULL texts and texts without words have no words
    and no loss.

    A word's chance is its share, with one more of each word.  A pair's chance
    mixes how often its first word is followed by the second with the chance of
    the second.  A word after one with which it makes no known pair has its own.
    Words and pairs are known if they recur in the corpus.

    Rows are dealt to blocks by ``key``, so those that share one are scored together.
    """
    ship_library(documents.sparkSession)
    documents = documents.drop(*(c for c in documents.columns if c.lower() == name.lower()))
    kept = [c for c in documents.columns if c not in drop]
    block, own_key = (free_name(documents, n) for n in ("_block", "_key"))
    n_blocks = (documents.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES + 1
    dealt_by = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(n_blocks)).alias(block)
    # a NULL doesn't change the hash, so texts with a key are dealt by it alone and those without one are spread
    rows = documents.select("*", dealt_by(key, F.when(F.col(key).isNull(), F.col(text))))
    keys = target.select(F.col(key).cast(documents.schema[key].dataType).alias(own_key)).dropna().distinct().select(own_key, dealt_by(own_key))
    width = np.uint64(((1 << 64) - 1) // n_blocks)

    def keys_of(rows: pa.Table, keys: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table([pa.array([], k) for k in [pa.int64()] * 3 + [pa.binary()] * 2], KEYS.names)
        chosen = pc.is_in(rows[key], keys[own_key].combine_chunks(), skip_nulls=True).to_numpy()
        everywhere, in_target, first = [], [], 0
        for words, offsets in _parts(rows[text]):
            pairs, starts = _pairs(words, offsets)
            there = np.repeat(chosen[first : first + len(offsets) - 1], np.diff(offsets))
            everywhere += [words, pairs]
            in_target += [words[there], pairs[there[starts]]]
            first += len(offsets) - 1
        hashes, in_corpus = np.unique(np.concatenate(everywhere), return_counts=True)
        found, n_found = np.unique(np.concatenate(in_target), return_counts=True)
        counts = np.stack([np.zeros_like(in_corpus), in_corpus])
        counts[0, np.searchsorted(hashes, found)] = n_found
        ranges, first = np.unique(hashes // width, return_index=True)
        parts = list(zip(ranges.tolist(), first.tolist(), [*first[1:].tolist(), len(hashes)]))
        # Sorted hashes of one range lie close together, so their distances take less room.
        columns = [
            [rows[block][0].as_py()] * len(parts),
            [i for i, _, _ in parts],
            [b - a for _, a, b in parts],
            [_packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for _, a, b in parts],
            [_packed(counts[:, a:b]) for _, a, b in parts],
        ]
        return pa.table([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()] * 2)], KEYS.names)

    def total(keys: pa.Table) -> pa.Table:
        sizes = keys["n"].to_pylist()
        hashes = np.concatenate([np.cumsum(_unpacked(h, (n,), np.uint64), dtype=np.uint64) for h, n in zip(keys["hashes"].to_pylist(), sizes)])
        counts = np.concatenate([_unpacked(c, (2, n)) for c, n in zip(keys["counts"].to_pylist(), sizes)], axis=1)
        distinct, own = np.unique(hashes, return_inverse=True)
        sums = np.stack([np.bincount(own, c, len(distinct)) for c in counts]).astype(np.int64)
        totals = _totals(distinct, sums).tobytes()
        sums[:, sums[1] < LEAST_COUNT] = 0
        ends = np.cumsum([0, *sizes])
        # Every block needs the totals, also one that has no word in this range.
        blocks = keys["block"].to_pylist()
        others = sorted(set(range(n_blocks)).difference(blocks))
        found = [_packed(sums[:, own[a:b]]) for a, b in zip(ends, ends[1:])] + [_packed(sums[:, :0])] * len(others)
        columns = [blocks + others, [keys["range"][0].as_py()] * len(found), sizes + [0] * len(others), found, [totals] * len(found)]
        return pa.table([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()] * 2)], COUNTS.names)

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        parts = _parts(rows[text])
        hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for words, offsets in parts for h in (words, _pairs(words, offsets)[0]))]))
        found = found.sort_by("range")
        n_known, *sums = np.frombuffer(b"".join(found["totals"].to_pylist()), np.int64).reshape(-1, 5).sum(0)
        losses = Losses(np.array(sums[:2]), np.array(sums[2:]) + n_known + 1)
        pieces = [_unpacked(c, (2, n)) for c, n in zip(found["counts"].to_pylist(), found["n"].to_pylist())]
        counts = np.concatenate([np.zeros((2, 0), np.int64), *pieces], axis=1).T
        known = counts[:, 1] > 0
        hashes, counts = hashes[known], counts[known]
        mean = np.concatenate([np.zeros((0, 2)), *(losses.mean(words, offsets, hashes, counts) for words, offsets in parts)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in parts)])
        return rows.select(kept).append_column(name, pa.StructArray.from_arrays([pa.array(c) for c in (sizes, mean[:, 0], mean[:, 1])], SCORE.names))

    # Both uses of the blocks read one and the same exchange.
    blocks = rows.groupBy(block)
    sums = blocks.cogroup(keys.groupBy(block)).applyInArrow(keys_of, KEYS).groupBy("range").applyInArrow(total, COUNTS)
    schema = StructType([*(documents.schema[c] for c in kept), StructField(name, SCORE)])
    return blocks.cogroup(sums.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document is like those labelled good than like the whole corpus (a lower score is more)."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    scored = with_loss_difference(documents, good, drop=("text",))
    return scored.select("doc_id", "loss.*", (F.col("loss.target_loss") - F.col("loss.corpus_loss")).alias("score"))
