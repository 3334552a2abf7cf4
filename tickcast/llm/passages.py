"""Removing passages that repeat across a corpus with automata of recurring phrases.

A passage is a run of words that starts earlier in the corpus, too.  Any
``window`` words hold a short phrase chosen by their content alone, so equal
windows hold equal phrases.  Phrases that occur once can't lie in a repeated
passage; those that recur are compiled into an automaton for each slice of the
texts, which finds all their occurrences in it.  The windows around them are
then joined across the corpus, and all but the earliest go.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tickcast.llm import words as W
from tickcast.llm.batches import counted, with_text_results
from tickcast.session import run_dir
from tickcast.sources.tables import read_table

WINDOW_WORDS = 20
PHRASE_WORDS = 10
#: What recurs is marked by hash in tables of this fixed size (16 MB).  Two hashes may share a mark;
#: that only sends more rows to an exact join.
MARK_BITS, BLOCK_BITS = 27, 15


def _phrases(found: W.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of every window, where the phrase of each starts, and the hashes of phrases by start.

    The phrase of a window is that with the least hash, and the first of equal ones.
    """
    hashes = W.grams(found.hashes, PHRASE_WORDS)
    starts = W.gram_starts(found.offsets, window)
    n = max(len(hashes) - (window - PHRASE_WORDS), 0)
    least, at = hashes[:n].copy(), np.zeros(n, np.int64)
    for step in range(1, window - PHRASE_WORDS + 1):
        other = hashes[step : step + n]
        at[other < least] = step
        np.minimum(least, other, out=least)
    at = at[starts] + starts
    return starts, at, hashes


def _by_phrase(found: W.Words, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows around one phrase: where each begins among ``starts``, its windows, its text and its start in it."""
    begin = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
    row = found.rows[starts[begin]]
    return begin, np.diff(np.append(begin, len(at))), row, starts[begin] - found.offsets[row]


def _lists(parts: list[np.ndarray], sizes: list[np.ndarray]) -> pa.Array:
    """Consecutive numbers as lists of the given sizes."""
    return _nested(pa.array(np.concatenate(parts).view(np.int64)), sizes)


def _nested(values: pa.Array, sizes: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32()), values)


def _occurrences(found: W.Words, recurring: np.ndarray) -> np.ndarray:
    """Marks the starts of all occurrences of the phrases that start at ``recurring``."""
    marks = np.zeros(len(found.hashes), bool)
    if not len(recurring):
        return marks
    symbols = np.unique(found.hashes, return_inverse=True)[1].ravel()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for phrase in set(map(tuple, symbols[recurring[:, None] + np.arange(PHRASE_WORDS)].tolist())):
        automaton.add_word(phrase)
    automaton.make_automaton()
    texts = np.split(symbols, found.offsets[1:-1])
    for first, own in zip(found.offsets[:-1].tolist(), texts):
        ends = np.fromiter((end for end, _ in automaton.iter(tuple(own.tolist()))), np.int64)
        marks[first + ends - PHRASE_WORDS + 1] = True
    return marks


def _marked(hashes: DataFrame) -> Broadcast:
    """The table of marks, with those of the only column, ``hash``, set."""
    # Bitmaps number their bits from 1, and each row has those of one block.
    place = F.shiftrightunsigned("hash", 64 - MARK_BITS) + 1
    blocks = hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("block"))
    table = np.zeros((1 << (MARK_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():
        table[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(table.ravel())


def _has_mark(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes >> np.uint64(64 - MARK_BITS)
    return (marks[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _with_marks(table: DataFrame, hashes: Column, marks: Broadcast, marked: bool = True) -> DataFrame:
    """The rows of ``table`` whose hash has a mark, or those whose hash has none, without a shuffle."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            kept = batch.filter(pa.array(_has_mark(marks.value, own) == marked))
            yield kept.select(range(batch.num_columns - 1))

    return table.select("*", hashes.alias("_hash")).mapInArrow(keep, table.schema)


def _written(table: DataFrame) -> DataFrame:
    """``table`` as Parquet in the shared folder."""
    path = f"{run_dir(table.sparkSession, 'passages')}/table"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _run_windows(rows: DataFrame, marks: Broadcast, window: int) -> DataFrame:
    """``doc``, ``start`` and the ``hashes`` of all windows of each run with a mark for its text and start."""

    def hashes(batch: pa.RecordBatch) -> dict[str, object]:
        starts, own, sizes, counts = ([] for _ in range(4))
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        for texts in W.slices(batch.column("text")):
            found = W.split(texts, W.NOT_SPACE)
            first, at, _ = _phrases(found, window)
            begin, size, row, start = _by_phrase(found, first, at)
            places = seeds[texts.first + row] ^ (start.astype(np.uint64) << np.uint64(64 - MARK_BITS))
            kept = _has_mark(marks.value, places)
            own.append(W.grams(found.hashes, window)[first[W.ranges(begin[kept], size[kept])]])
            starts.append(start[kept])
            sizes.append(size[kept])
            counts.append(np.bincount(row[kept], minlength=texts.rows))
        return {"start": _lists(starts, counts), "hashes": _nested(_lists(own, sizes), counts)}

    number = ArrayType(LongType())
    fields = StructType([StructField("start", number), StructField("hashes", ArrayType(number))])
    found = with_text_results(rows.withColumn("seed", F.xxhash64("doc")), "found", fields, lambda: hashes, drop=("text", "seed"))
    return found.select("doc", F.explode(F.arrays_zip("found.start", "found.hashes")).alias("x")).select("doc", "x.*")


def repeated_windows(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``doc`` and ``starts``: where (in words) windows start whose words also start earlier, as runs of ``n`` starts.

    Earlier means in a document with a smaller key, or further up in the same
    one.  Keys must be unique; rows without one are left out.  Windows are told
    apart by 64-bit hashes of their words and of the phrase in them.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))

    def phrases_of(texts: W.Texts) -> np.ndarray:
        _, at, hashes = _phrases(W.split(texts, W.NOT_SPACE), window)
        return hashes[np.unique(at)]

    marks = _marked(counted(rows, "text", phrases_of).where("n > 1").select("hash"))

    def start():
        def runs(batch: pa.RecordBatch) -> dict[str, object]:
            phrases, keys, starts, sizes, counts = ([] for _ in range(5))
            for texts in W.slices(batch.column("text")):
                found = W.split(texts, W.NOT_SPACE)
                first, at, phrase = _phrases(found, window)
                anchors = np.unique(at)
                located = _occurrences(found, anchors[_has_mark(marks.value, phrase[anchors])])
                first, at = first[located[at]], at[located[at]]
                begin, size, row, start = _by_phrase(found, first, at)
                own = W.grams(found.hashes, window)
                # The first and the last window hold all words of a run.
                ends = own[first[begin]] + W.GRAM_BASE * (own[first[begin + size - 1]] + size.astype(np.uint64))
                keys.append(W.mix(ends))
                phrases.append(phrase[at[begin]])
                starts.append(start)
                sizes.append(size)
                counts.append(np.bincount(row, minlength=texts.rows))
            columns = {"phrase": phrases, "key": keys, "start": starts, "n": sizes}
            return {name: _lists(parts, counts) for name, parts in columns.items()}

        return runs

    # A run is all windows in a row with one and the same phrase.
    number = ArrayType(LongType())
    fields = StructType([StructField(n, number) for n in ("phrase", "key", "start", "n")])
    found = with_text_results(rows, "found", fields, start, drop=("text",))
    lists = F.arrays_zip(*(f"found.{f.name}" for f in fields))
    runs = _written(found.select("doc", F.explode(lists).alias("x")).select("doc", "x.*"))
    order = F.struct("doc", "start")
    # Equal runs have equal phrases, and so have equal windows.
    first = _written(runs.groupBy("key").agg(F.min(F.struct("doc", "start", "phrase")).alias("first")).select("key", "first.*"))
    kinds = first.select("key", order.alias("first"))
    later = runs.select("doc", "start", "n", "key").join(kinds, "key").where(order > F.col("first")).select("doc", "start", "n")
    # The first run of its kind may still share windows with other runs around the same phrase.
    several = first.groupBy(F.col("phrase").alias("hash")).agg(F.count("*").alias("n")).where("n > 1").select("hash")
    mixed = _written(_with_marks(first.select("doc", "start", "phrase"), F.col("phrase"), _marked(several)).select("doc", "start"))
    # Windows are many, so only those of such runs are hashed and sent.
    place = F.xxhash64("doc").bitwiseXOR(F.shiftleft("start", 64 - MARK_BITS))
    candidates = _run_windows(rows, _marked(mixed.select(place.alias("hash"))), window)
    windows = candidates.join(mixed, ["doc", "start"]).select("doc", "start", F.posexplode("hashes").alias("at", "hash"))
    windows = windows.select("doc", (F.col("start") + F.col("at")).alias("start"), "hash")
    earliest = windows.groupBy("hash").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = windows.join(earliest, "hash").where(order > F.col("first")).select("doc", "start", F.lit(1).cast("long").alias("n"))
    return later.union(shared).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("starts"))


def without_repeats(
    documents: DataFrame, key: str = "doc_id", text: str = "text", name: str = "kept", window: int = WINDOW_WORDS, drop: tuple[str, ...] = ()
) -> DataFrame:
    """``documents`` with a struct ``name``: the number of words, of removed words, and the text that is left.

    Words are parted by ASCII white space.  A word goes if any ``window`` words
    around it also start earlier in the corpus.  The words left are joined by
    single spaces.  NULL and empty texts have no words.
    """
    gone = _written(repeated_windows(documents, key, text, window).withColumnsRenamed({"doc": "_doc", "starts": "_starts"}))
    fields = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])

    def remove(batch: pa.RecordBatch) -> dict[str, object]:
        n_words, n_removed, kept = [], [], []
        starts = batch.column("_starts")
        for texts in W.slices(batch.column(text)):
            for row, own in enumerate(starts.slice(texts.first, texts.rows)):
                words = texts.text(row).split()
                n_words.append(len(words))
                if own.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at, n = (own.values.field(name).to_numpy() for name in ("start", "n"))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n - 1 + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
        return {"n_words": n_words, "n_removed": n_removed, "text": kept}

    # Only texts that may lose words are sent to the join.
    marks = _marked(gone.select(F.xxhash64("_doc").alias("hash")))
    touched, whole = (_with_marks(documents, F.xxhash64(key), marks, marked) for marked in (True, False))
    joined = touched.join(gone, F.col(key) == F.col("_doc"), "left").drop("_doc")
    whole = whole.withColumn("_starts", F.lit(None).cast(gone.schema["_starts"].dataType))
    return with_text_results(joined.union(whole), name, fields, lambda: remove, drop=("_starts", *drop))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of its words, of those in passages that start earlier, and a digest of the rest."""
    kept = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), drop=("text",))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))
