"""Near-duplicate documents by improved consistent weighted sampling.

Texts are sets of five-word shingles, weighted by how often they occur in the
text and how rare they are in the corpus.  Each text gets 64 weighted samples;
texts that agree in one of 16 bands of four are compared in full.  A first pass
joins most of them by few comparisons; what it leaves apart is then compared
with all other texts of its buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from tickcast.llm import words as W
from tickcast.llm.batches import counted, stored, with_text_results
from tickcast.session import ship_library
from tickcast.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 16, 4
#: How many neighbours in a bucket a text is compared with, and how large the parts are in which they are sought.
NEIGHBOURS, BUCKET_PART = 3, 4096
#: Most bytes of text, and texts, on each side of a block in which all texts are compared.
BLOCK_BYTES, BLOCK_TEXTS = 4 << 20, 1024
#: Shingles that a block compares in one matrix product.
BLOCK_COLUMNS = 2048
#: Shingles in fewer than this part of all documents weigh alike.
FREQUENT = 1 / 200
#: Shingles that a task holds while it looks for frequent ones.
HELD_SHINGLES = 1 << 21
#: The rarest shingles weigh at most this much more than one in every document.
RARE_WEIGHT = 1.5

_random = np.random.default_rng(20)
#: Draws that hashes choose from: step widths and the logarithms of levels, both Gamma(2, 1), and offsets.
DRAWS = 1 << 14
_SALTS = _random.integers(0, 1 << 63, BANDS * BAND_SAMPLES, np.uint64)
_WIDTHS, _LEVELS, _OFFSETS = _random.gamma(2, size=DRAWS), np.log(_random.gamma(2, size=DRAWS)), _random.random(DRAWS)


def _ranked(logs: np.ndarray | float, draws: np.ndarray) -> np.ndarray:
    """The level of a shingle for its weight's logarithm, as the upper half of a whole number that keeps the order."""
    width = _WIDTHS[draws]
    steps = np.floor(logs / width + _OFFSETS[draws])
    level = _LEVELS[draws] - width * (steps - _OFFSETS[draws] + 1)
    return (np.maximum(level + 100, 0) * (1 << 24)).astype(np.uint64) << np.uint64(32)


@dataclass
class Shingles:
    """The distinct shingles of some texts, in order of text and hash, with their counts."""

    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: W.Texts, size: int = SHINGLE_WORDS) -> Shingles:
        """A text with fewer words than a shingle has one shingle of all its words."""
        found = W.split(texts, W.ALPHANUMERIC, fold=True)
        starts = W.gram_starts(found.offsets, size)
        rows, hashes = [found.rows[starts]], [W.grams(found.hashes, size)[starts]]
        for short in range(1, size):
            own = np.flatnonzero(found.counts == short)
            rows.append(own)
            if len(own):
                hashes.append(W.grams(found.hashes, short)[found.offsets[own]])
        rows, hashes = np.concatenate(rows), np.concatenate(hashes)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        first = np.flatnonzero(new)
        return Shingles(rows[first], hashes[first], np.diff(np.append(first, len(rows))))


@dataclass
class Rarity:
    """Weights of the shingles that many documents share; all others have the greatest weight."""

    hashes: np.ndarray
    weights: np.ndarray

    def of(self, found: Shingles) -> np.ndarray:
        weights = np.full(len(found.hashes), RARE_WEIGHT)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, found.hashes), len(self.hashes) - 1)
            weights = np.where(self.hashes[at] == found.hashes, self.weights[at], weights)
        return weights * found.counts


def _perhaps_frequent(documents: DataFrame, text: str, total: int) -> np.ndarray:
    """Hashes that include those of all shingles in at least the share FREQUENT of all documents.

    A frequent shingle reaches the share among the documents of some task.  A task counts shingles and, when it holds
    too many, forgets those that are still below the share.  It reports what may have reached it; what it doesn't report has at most
    ``missed`` documents there.  So a shingle's reports, with ``missed`` of all other tasks, are at least its count.
    """
    below = lambda rows: max(math.ceil(FREQUENT * rows) - 1, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, waiting, held, dropped, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0, 0, 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            both, where = np.unique(np.concatenate([hashes, new]), return_inverse=True)
            return both, np.bincount(where, np.concatenate([counts, n]), len(both)).astype(np.int64)

        for batch in batches:
            for texts in W.slices(batch.column(0)):
                waiting.append(Shingles.of(texts).hashes)
                held, rows = held + len(waiting[-1]), rows + texts.rows
                if held > HELD_SHINGLES:
                    hashes, counts = merged()
                    waiting, held = [], 0
                    # All that is dropped of one shingle stays below its share.
                    least = below(rows) - dropped
                    hashes, counts, dropped = hashes[counts > least], counts[counts > least], dropped + least
        hashes, counts = merged()
        missed = below(rows)
        many = counts + dropped > missed
        # The row without a hash says what the task may have missed; reports count from there.
        yield pa.RecordBatch.from_arrays([pa.array([None, *hashes[many].view(np.int64).tolist()], pa.int64()), pa.array([missed, *(counts[many] + dropped - missed).tolist()], pa.int64())], ["hash", "n"])

    ship_library(documents.sparkSession)
    found = stored(documents.select(text).mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")))
    missed = found.where("hash is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    perhaps = found.where(F.col("hash").isNotNull() & (F.col("n") + missed >= FREQUENT * total)).select("hash").toPandas()
    return np.sort(perhaps["hash"].to_numpy(np.int64).view(np.uint64))


def shingle_rarity(documents: DataFrame, text: str = "text") -> Rarity:
    """Weights from the document frequencies of shingles, counted over all documents.

    A first pass finds the shingles that may be frequent, a second one counts them exactly, so the weights don't
    depend on how the documents are partitioned.  As many shingles as 200 documents hold is the most that can be
    frequent, so the table that all tasks get has a fixed bound.
    """
    total = documents.count()
    perhaps = documents.sparkSession.sparkContext.broadcast(_perhaps_frequent(documents, text, total))
    counts = counted(documents, text, lambda texts: (found := Shingles.of(texts).hashes)[_is_in(perhaps.value, found)])
    table = counts.where(F.col("n") >= FREQUENT * total).toPandas()
    hashes = table["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    share = np.log(np.maximum(total / table["n"].to_numpy(float)[order], 1)) / np.log(1 / FREQUENT)
    return Rarity(hashes[order], 1 + (RARE_WEIGHT - 1) * np.minimum(share, 1))


def _is_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted table."""
    return table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes if len(table) else np.zeros(len(hashes), bool)


def band_hashes(found: Shingles, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """A row of band hashes for each text that has words; zeros for the others."""
    bands = np.zeros((n_rows, BANDS), np.uint64)
    if not len(found.rows):
        return bands
    first = np.flatnonzero(np.append(True, np.diff(found.rows) > 0))
    logs = np.log(weights)
    # Most shingles are rare and occur once: their levels are worked out once for all draws.
    usual = _ranked(np.log(RARE_WEIGHT), np.arange(DRAWS))
    other = np.flatnonzero(weights != RARE_WEIGHT)
    for i in range(BANDS * BAND_SAMPLES):
        drawn = (found.hashes ^ _SALTS[i]) * W.GRAM_BASE
        draws = (drawn >> np.uint64(50)).astype(np.intp)
        level = usual[draws]
        level[other] = _ranked(logs[other], draws[other])
        # The lower half parts shingles with the same draws, and marks the sample.
        level |= (drawn >> np.uint64(18)) & np.uint64(0xFFFFFFFF)
        sample = np.minimum.reduceat(level, first)
        own = found.rows[first]
        bands[own, i // BAND_SAMPLES] = W.mix(bands[own, i // BAND_SAMPLES] * W.GRAM_BASE + sample)
    return bands


def similarity(one: Shingles, other: Shingles, rarity: Rarity) -> float:
    """The greater of the weighted and the plain Jaccard similarity of two single texts.

    Taking the greater one, weighting never hides texts that share enough shingles.
    """
    _, a, b = np.intersect1d(one.hashes, other.hashes, assume_unique=True, return_indices=True)
    x, y = rarity.of(one), rarity.of(other)
    shared = np.minimum(x[a], y[b]).sum()
    union = len(one.hashes) + len(other.hashes) - len(a)
    return max(shared / max(x.sum() + y.sum() - shared, 1e-9), len(a) / max(union, 1))


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``: the least node that each node of ``links`` (a, b) is joined to, over any number of steps.

    Every turn takes the least label among neighbours and then the label of that
    label, so long chains shrink fast.  Labels are written out after each turn.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("smallest")).select(F.col("a").alias("node"), "smallest"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("smallest").alias("near"))
        least = labels.join(near, labels.node == near.a).select("node", F.least("smallest", "near").alias("label"), F.col("smallest").alias("old"))
        jump = labels.select(F.col("node").alias("label"), F.col("smallest").alias("next"))
        turned = stored(least.join(jump, "label", "left").select("node", F.least("label", "next").alias("smallest"), "old"))
        labels = turned.select("node", "smallest")
        if turned.where("smallest != old").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """For each document its ``key``, ``same_text`` and ``group_id``.

    ``same_text`` is the least key with an equal text.  ``group_id`` is the least
    key among all documents that are joined by near-equal texts, over any number
    of steps.  A NULL text and a text without words are alone.  Rows without a
    key are left out, and rows with equal keys should have equal texts.

    Within a bucket of texts that agree in a band, each is first compared with the
    first one and with a few neighbours, in another order for each band.  Buckets
    whose texts are then still in several groups are compared in full, but for
    pairs within one group.  So all near-equal texts that share a bucket are joined.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rarity = documents.sparkSession.sparkContext.broadcast(shingle_rarity(rows))

    def sample(batch: pa.RecordBatch) -> dict[str, object]:
        bands = [np.zeros((0, BANDS), np.uint64)]
        for texts in W.slices(batch.column("text")):
            found = Shingles.of(texts)
            bands.append(band_hashes(found, rarity.value.of(found), texts.rows))
        return {"bands": list(np.concatenate(bands).view(np.int64))}

    field = StructType([StructField("bands", ArrayType(LongType()))])
    sampled = with_text_results(rows.withColumn("md5", F.md5("text")).withColumn("bytes", F.octet_length("text").cast("long")), "found", field, lambda: sample, drop=("text",))
    wordy = F.col("found.bands")[0] != 0
    sampled = stored(sampled.select("doc", "bytes", F.when(wordy, F.col("md5")).alias("md5"), F.when(wordy, F.col("found.bands")).alias("bands")))
    first = stored(sampled.where("md5 is not null").groupBy("md5").agg(F.min("doc").alias("same_text"), F.min("bands").alias("bands"), F.min("bytes").alias("bytes")))
    buckets = first.select(F.col("same_text").alias("doc"), F.posexplode("bands").alias("band", "hash"))
    sizes = buckets.groupBy("band", "hash").agg(F.min("doc").alias("leader"), F.count("*").alias("n")).where("n > 1")
    # Neighbours are sought in parts of a bucket, which keeps sorted groups small; its leader ties the parts together.
    part = F.pmod(F.xxhash64("doc"), F.ceil(F.col("n") / BUCKET_PART))
    members = buckets.join(sizes, ["band", "hash"]).withColumn("part", part)
    ordered = Window.partitionBy("band", "hash", "part").orderBy(F.xxhash64("doc", "band"))
    others = F.array("leader", *(F.lag("doc", i).over(ordered) for i in range(1, NEIGHBOURS + 1)))
    pairs = members.select("doc", others.alias("others")).select("doc", F.explode(F.array_compact("others")).alias("leader"))
    pairs = stored(pairs.where("doc != leader").select(F.least("doc", "leader").alias("leader"), F.greatest("doc", "leader").alias("doc")).distinct())
    wanted = pairs.select("doc").union(pairs.select("leader")).distinct()
    compared = _compare(pairs, stored(rows.join(wanted, "doc")), rarity, threshold)
    links = stored(compared.where("near").select(F.col("leader").alias("a"), F.col("doc").alias("b")))
    classes = sampled.join(first.select("md5", "same_text"), "md5", "left").select("doc", F.coalesce("same_text", "doc").alias("same_text"))
    groups = smallest_connected(links).withColumnRenamed("node", "same_text")
    grouped = stored(first.join(groups, "same_text", "left").select(F.col("same_text").alias("doc"), "bytes", "bands", F.coalesce("smallest", "same_text").alias("label")))
    joined = smallest_connected(_remaining_links(grouped, rows, rarity, threshold)).withColumnRenamed("node", "label")
    groups = grouped.join(joined, "label", "left").select(F.col("doc").alias("same_text"), F.coalesce("smallest", "label").alias("smallest"))
    return classes.join(groups, "same_text", "left").select(F.col("doc").alias(key), "same_text", F.coalesce("smallest", "same_text").alias("group_id"))


def _remaining_links(grouped: DataFrame, rows: DataFrame, rarity: Broadcast, threshold: float) -> DataFrame:
    """Pairs (a, b) of labels of ``grouped`` (doc, bytes, bands, label) that near-equal texts of one bucket join.

    In each bucket the texts outside its largest group are compared with all.  Both
    sides are dealt into parts of bounded size, and each pair of parts is a block.
    """
    members = grouped.select("doc", "bytes", "label", F.posexplode("bands").alias("band", "hash"))
    parts = members.groupBy("band", "hash", "label").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    mixed = parts.groupBy("band", "hash").agg(F.sum("bytes").alias("all"), F.max(F.struct("bytes", "label", "n")).alias("largest"), F.count("*").alias("labels"), F.sum("n").alias("n"))
    # The first pass has compared all pairs of smaller buckets.
    mixed = mixed.where((F.col("labels") > 1) & (F.col("n") > NEIGHBOURS + 1))
    many = lambda size, n: F.greatest(F.ceil(size / BLOCK_BYTES), F.ceil(n / BLOCK_TEXTS))
    outside = many(F.col("all") - F.col("largest.bytes"), F.col("n") - F.col("largest.n"))
    mixed = mixed.select("band", "hash", F.col("largest.label").alias("largest"), many(F.col("all"), F.col("n")).alias("lefts"), outside.alias("rights"))
    members = members.join(mixed, ["band", "hash"])
    place = lambda salt, n: F.pmod(F.xxhash64("doc", F.lit(salt)), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    lefts = members.select("doc", "label", "band", "hash", place(0, "lefts").alias("left"), each("rights").alias("right"), F.lit(False).alias("outside"))
    rights = members.where("label != largest").select("doc", "label", "band", "hash", each("lefts").alias("left"), place(1, "rights").alias("right"), F.lit(True).alias("outside"))
    blocks = stored(lefts.union(rights))
    kind = grouped.schema["label"].dataType

    def compare(block: pa.Table) -> pa.Table:
        labels = block["label"].combine_chunks().dictionary_encode()
        own, outside = labels.indices.to_numpy(), block["outside"].to_numpy()
        one, other = _alike(_all_shingles(block["text"].combine_chunks()), outside, rarity.value, threshold)
        pairs = np.unique(np.stack([own[one], own[other]], 1)[own[one] != own[other]], axis=0)
        return pa.table({name: labels.dictionary.take(pa.array(pairs[:, i])) for i, name in enumerate("ab")})

    texts = blocks.join(rows, "doc").select("band", "hash", "left", "right", "label", "outside", "text")
    return stored(texts.groupBy("band", "hash", "left", "right").applyInArrow(compare, StructType([StructField("a", kind), StructField("b", kind)])))


def _all_shingles(column: pa.Array) -> Shingles:
    found = [(texts.first, Shingles.of(texts)) for texts in W.slices(column)]
    return Shingles(np.concatenate([s.rows + first for first, s in found]), *(np.concatenate([getattr(s, x) for _, s in found]) for x in ("hashes", "counts")))


def _alike(found: Shingles, outside: np.ndarray, rarity: Rarity, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows not ``outside`` and rows ``outside`` that are near-equal, by the same measure as ``similarity``."""
    weights = rarity.of(found)
    plain, weighted = (np.bincount(found.rows, x, len(outside)) for x in (None, weights))
    # The second and later occurrences of a shingle count as further ones, so that the lesser count is what two texts share.
    again = np.repeat(np.arange(len(found.rows)), found.counts)
    nth = np.arange(len(again)) - np.repeat(np.cumsum(found.counts) - found.counts, found.counts)
    weight = (weights / found.counts)[again]
    column, sizes = np.unique(found.hashes[again] + nth.astype(np.uint64) * W.GRAM_BASE, return_inverse=True, return_counts=True)[1:]
    shared = sizes > 1
    number = np.cumsum(shared) - 1
    kept = np.flatnonzero(shared[column])
    kept = kept[np.argsort(column[kept], kind="stable")]
    column, row, first, weight = number[column[kept]], found.rows[again[kept]], nth[kept] == 0, weight[kept]
    place = np.where(outside, np.cumsum(outside), np.cumsum(~outside)) - 1
    lefts, rights = np.flatnonzero(~outside), np.flatnonzero(outside)
    both = np.zeros((2, len(lefts), len(rights)))
    for start in range(0, int(shared.sum()), BLOCK_COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + BLOCK_COLUMNS]))
        at, own, right = column[part] - start, place[row[part]], outside[row[part]]
        width = int(at.max()) + 1
        left = np.zeros((len(lefts), width))
        left[own[~right], at[~right]] = 1
        for i, value in enumerate((first[part].astype(float), weight[part])):
            other = np.zeros((len(rights), width))
            other[own[right], at[right]] = value[right]
            both[i] += left @ other.T
    near = np.zeros(both.shape[1:], bool)
    for common, size in zip(both, (plain, weighted)):
        near |= common >= threshold * np.maximum(size[lefts][:, None] + size[rights] - common, 1e-9)
    one, other = np.nonzero(near)
    return lefts[one], rights[other]


def _compare(pairs: DataFrame, rows: DataFrame, rarity, threshold: float) -> DataFrame:
    """``pairs`` (leader, doc) with ``near``: whether their whole texts are similar enough."""
    leaders = rows.select(F.col("doc").alias("leader"), F.col("text").alias("leader_text"))
    # Sorted by leader, a batch computes each leader's shingles once.
    both = pairs.join(rows, "doc").join(leaders, "leader").sortWithinPartitions("leader")

    def compare(batch: pa.RecordBatch) -> dict[str, object]:
        known, shingles, near = None, None, []
        leader_text, text = batch.column("leader_text"), batch.column("text")
        for i, leader in enumerate(batch.column("leader").to_pylist()):
            if known != leader:
                known, shingles = leader, Shingles.of(next(W.slices(leader_text.slice(i, 1))))
            near.append(similarity(shingles, Shingles.of(next(W.slices(text.slice(i, 1)))), rarity.value) >= threshold)
        return {"near": near}

    field = StructType([StructField("near", BooleanType())])
    found = with_text_results(both, "found", field, lambda: compare, drop=("text", "leader_text"))
    return found.select("leader", "doc", "found.near").distinct()


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the first one with an equal text, and the first of its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The first document of each group, unchanged; documents without a ``doc_id`` stay."""
    later = near_duplicates(documents).where("doc_id != group_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(documents.columns)
