"""Finding passages of test items in training texts with FM-indexes.

Each slice of the training texts becomes one small FM-index: its suffix order
is stored as the Burrows-Wheeler transform in a wavelet matrix, and phrases are
searched backwards, all of them at once.  Occurrences are located by walking to
the next sampled suffix position, and the spans they cover are merged.

The alphabet is words, not characters.  A word that no phrase holds can't lie
inside an occurrence, so it only ends a run of known words, and runs shorter
than every phrase made of their words leave the index.  Nothing that could
match is left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tickcast.llm import words as W
from tickcast.llm.batches import free_name, stored, with_text_results
from tickcast.sources.tables import read_table

PHRASE_WORDS = 13
#: Text of test items that one search holds in memory, where it takes about a hundred times that room while it is
#: built; more items take more passes over the texts.
PASS_BYTES = 4 << 20
SAMPLED = 8

SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
PASSAGES = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
        StructField("spans", ArrayType(SPAN)),
    ]
)


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels = []
        for shift in range(max(int(largest).bit_length(), 1) - 1, -1, -1):
            bit = (symbols >> shift) & 1
            ones = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(bit, out=ones[1:])
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        start = np.zeros_like(positions)
        for shift, ones, zeros in self.levels:
            up = ((symbols >> shift) & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            positions = np.where(up, zeros + ones[positions], positions - ones[positions])
        return positions - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; each 0 ends its text and counts as a symbol of its own."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum())).astype(np.int64)
    step = 0
    while True:
        key = rank
        if step:
            key = rank * (n + 1)
            key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        first = np.ones(n, bool)
        first[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(first) - 1
        if first.all():
            return order
        step = step * 2 or 1


class FMIndex:
    """Searches word sequences in texts given as symbols, each text ended by a 0."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.wavelet = WaveletMatrix(self.before, symbols.max(initial=0))
        self.known = (order % SAMPLED == 0) | (self.before == 0)
        self.sampled = order[self.known]
        self.place = np.cumsum(self.known) - 1

    def _back(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.wavelet.rank(symbols, positions)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of one length, a row each: the phrase and the start of every occurrence."""
        which = np.flatnonzero((phrases < len(self.smaller) - 1).all(1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.before), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[which, column]
            low, high = self._back(symbols, low), self._back(symbols, high)
            there = low < high
            which, low, high = which[there], low[there], high[there]
        return np.repeat(which, high - low), self.locate(W.ranges(low, high - low))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(far := np.flatnonzero(~self.known[rows])):
            rows[far] = self._back(self.before[rows[far]], rows[far])
            steps[far] += 1
        return self.sampled[self.place[rows]] + steps


@dataclass
class Phrases:
    """The windows of test items, by length, and the items that each belongs to."""

    vocabulary: np.ndarray
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    items: list[str]

    @staticmethod
    def of(items: list[tuple[str, str]], size: int) -> Phrases:
        """``size`` consecutive words each; an item with fewer is one phrase."""
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        at = 0
        for texts in W.slices(pa.array([text for _, text in items], pa.large_string())):
            found = W.split(texts, W.ALPHANUMERIC, fold=True)
            for length in set(np.minimum(found.counts, size).tolist()) - {0}:
                chosen = np.flatnonzero(np.minimum(found.counts, size) == length)
                counts = found.counts[chosen] - length + 1
                starts = W.ranges(found.offsets[chosen], counts)
                rows = found.hashes[starts[:, None] + np.arange(length)]
                by_length.setdefault(length, []).append((rows, at + np.repeat(chosen, counts)))
            at += texts.rows
        parts = {n: (np.concatenate([r for r, _ in p]), np.concatenate([i for _, i in p])) for n, p in by_length.items()}
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(r.ravel() for r, _ in parts.values())]))
        groups = []
        for rows, owner in parts.values():
            symbols = np.searchsorted(vocabulary, rows) + 1
            phrases, same = np.unique(symbols, axis=0, return_inverse=True)
            pairs = np.unique(np.stack([same.ravel(), owner], 1), axis=0)
            own = np.zeros(len(vocabulary) + 1, bool)
            own[phrases] = True
            groups.append((phrases, np.searchsorted(pairs[:, 0], np.arange(len(phrases) + 1)), pairs[:, 1], own))
        return Phrases(vocabulary, groups, [name for name, _ in items])

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def find(self, found: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """Marks of the words inside occurrences, and the distinct (text, item) pairs."""
        symbols, n = self.symbols(found.hashes), len(found.hashes)
        keep, border = np.zeros(n, bool), np.zeros(n + 1, bool)
        border[found.offsets] = True
        for phrases, _, _, own in self.groups:
            inside = np.zeros(n + 2, np.int8)
            inside[1:-1] = own[symbols] & (symbols > 0)
            starts = np.flatnonzero(inside[1:-1] & ((inside[:-2] == 0) | border[:-1]))
            stops = np.flatnonzero(inside[1:-1] & ((inside[2:] == 0) | border[1:])) + 1
            long = stops - starts >= phrases.shape[1]
            keep[W.ranges(starts[long], (stops - starts)[long])] = True
        marks = np.zeros(n + 1, np.int64)
        kept = np.flatnonzero(keep)
        if not len(kept):
            return marks[:-1].astype(bool), np.zeros((0, 2), np.int64)
        rows = found.rows[kept]
        ends = np.ones(len(kept), bool)
        ends[:-1] = (np.diff(kept) > 1) | (np.diff(rows) > 0)
        # Each run is followed by a 0; back[] leads from places in the index to words.
        place = np.arange(len(kept)) + np.cumsum(ends) - ends
        text = np.zeros(len(kept) + int(ends.sum()), np.int64)
        back = np.zeros(len(text), np.int64)
        text[place], back[place] = symbols[kept], kept
        index, pairs = FMIndex(text), [np.zeros((0, 2), np.int64)]
        for phrases, first, owners, _ in self.groups:
            which, at = index.search(phrases)
            starts = back[at]
            np.add.at(marks, starts, 1)
            np.add.at(marks, starts + phrases.shape[1], -1)
            hits = np.unique(np.stack([found.rows[starts], which], 1), axis=0)
            counts = first[hits[:, 1] + 1] - first[hits[:, 1]]
            pairs.append(np.stack([np.repeat(hits[:, 0], counts), owners[W.ranges(first[hits[:, 1]], counts)]], 1))
        return np.cumsum(marks)[:-1] > 0, np.unique(np.concatenate(pairs), axis=0)


def _passages(phrases: Phrases, column: pa.Array, earlier: pa.Array | None) -> dict[str, object]:
    n_words, n_hit = [], []
    items: list[list[str]] = [[] for _ in range(len(column))]
    spans: list[list[dict[str, int]]] = [[] for _ in range(len(column))]
    for texts in W.slices(column):
        found = W.split(texts, W.ALPHANUMERIC, fold=True)
        hit, pairs = phrases.find(found)
        for row, item in pairs.tolist():
            items[texts.first + row].append(phrases.items[item])
        characters = None
        if hit.any() or earlier is not None:
            characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        if earlier is not None:
            for row, old in enumerate(earlier.slice(texts.first, texts.rows).to_pylist()):
                items[texts.first + row] += old["items"]
                own = slice(found.offsets[row], found.offsets[row + 1])
                begin = characters[found.starts[own]] - characters[texts.offsets[row]]
                for span in old["spans"]:
                    hit[own] |= (begin >= span["start"]) & (begin < span["end"])
        sums = np.concatenate([[0], np.cumsum(hit)])
        n_words.append(found.counts)
        n_hit.append(sums[found.offsets[1:]] - sums[found.offsets[:-1]])
        at = np.flatnonzero(hit)
        if len(at):
            rows = found.rows[at]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (np.diff(rows) > 0)
            last = np.append(np.flatnonzero(new)[1:], len(at)) - 1
            zero = characters[texts.offsets[rows[new]]]
            begin, end = characters[found.starts[at[new]]] - zero, characters[found.ends[at[last]]] - zero
            for row, a, b in zip(rows[new].tolist(), begin.tolist(), end.tolist()):
                spans[texts.first + row].append({"start": a, "end": b})
    return {
        "n_words": np.concatenate([np.zeros(0, np.int64), *n_words]),
        "n_hit": np.concatenate([np.zeros(0, np.int64), *n_hit]),
        "items": [sorted(set(x)) for x in items],
        "spans": spans,
    }


def find_passages(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    name: str = "passages",
    phrase_words: int = PHRASE_WORDS,
    pass_bytes: int = PASS_BYTES,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``documents`` with a struct ``name`` that says which passages of ``items`` each text holds.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z as a-z.  A phrase is ``phrase_words`` consecutive words of an item, or
    the whole item if it has fewer.  The struct holds the number of words
    (``n_words``), of words inside any occurrence of a phrase (``n_hit``), the
    ids of the items found, sorted as strings (``items``), and the merged spans
    to remove, as character offsets (``spans``).

    NULL and empty texts have no words; items without words or without an id are
    never found; equal items are all reported.  Items are searched in blocks of
    ``pass_bytes`` of text, one pass over the documents for each block, so what
    is sent to the executors has a fixed bound.
    """
    spark = documents.sparkSession
    chosen = items.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")
    )
    size = chosen.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes = int(size // pass_bytes) + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    table = documents
    for i in range(passes):
        rows = [(r["item"], r["text"]) for r in chosen.where(part == i).collect()]
        held = spark.sparkContext.broadcast(Phrases.of(rows, phrase_words))
        earlier = free_name(table, f"{name}_before") if i else None
        if earlier:
            table = stored(table).withColumnRenamed(name, earlier)

        def start(held=held, earlier=earlier):
            phrases = held.value
            return lambda batch: _passages(phrases, batch.column(text), batch.column(earlier) if earlier else None)

        left_out = (earlier,) if earlier else ()
        table = with_text_results(table, name, PASSAGES, start, left_out + (drop if i == passes - 1 else ()))
    return table


def is_contaminated(name: str = "passages"):
    """Whether at least a twentieth of a document's words lie inside passages of test items."""
    hit, total = F.col(f"{name}.n_hit"), F.col(f"{name}.n_words")
    return (hit > 0) & (hit * 20 >= total)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it lies inside passages of the benchmark, and of how many items."""
    found = find_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"), drop=("text",)
    )
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "passages.spans",
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, **columns: str) -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    name = free_name(documents, "passages")
    return find_passages(documents, items, name=name, **columns).where(~is_contaminated(name)).select(documents.columns)
