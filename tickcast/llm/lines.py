"""Removing repeated and near-equal lines with a deletion-neighbourhood join.

Two lines within one edit of each other become equal when one character is
deleted from one or both of them.  So each line emits the hash of every such
variant, equal variants are joined, and the pairs found are checked with the
edit distance.  The earliest line stays.

Variants are as many as characters, so only lines that can have a partner emit
them: two lines one edit apart share their first or their last half.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tickcast.llm import words as W
from tickcast.llm.batches import stored, with_text_results
from tickcast.sources.tables import read_table

#: Shorter lines are the same only if they are equal.
EDIT_CHARACTERS = 20
_NEWLINE = 10


class Characters:
    """Hashes of any run of characters of some texts."""

    def __init__(self, data: bytes) -> None:
        self.codes = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        n = len(self.codes)
        self.up, self.down = W._power_tables(W.GRAM_BASE, n + 2)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(W.mix(self.codes.astype(np.uint64) + np.uint64(1)) * self.up[:n], out=self.sums[1:])

    def run(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return W.mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def without_one(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every character of every run: the run, and the hash of the run without that character.

        Of equal characters in a row only the first is left out, as the others give the same.
        """
        lengths = ends - starts
        run, at = np.repeat(np.arange(len(starts)), lengths), W.ranges(starts, lengths)
        new = (at == starts[run]) | (self.codes[at] != self.codes[at - 1])
        run, at = run[new], at[new]
        first, last = starts[run], ends[run]
        rest = (self.sums[last] - self.sums[at + 1]) * self.down[1] + self.sums[at] - self.sums[first]
        return run, W.mix(rest * self.down[first] + (lengths[run] - 1).astype(np.uint64))


def _line_keys(batch: pa.RecordBatch) -> dict[str, object]:
    """Of each line that isn't blank: its number, its hash, and four half-line keys if it is long enough."""
    numbers, hashes, halves = [], [], []
    for texts in W.slices(batch.column("text")):
        characters = Characters(texts.data.tobytes())
        codes = characters.codes
        at = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
        breaks = np.flatnonzero(codes == _NEWLINE)
        rows = np.searchsorted(at, breaks, side="right") - 1
        # Each text's first line starts with the text; the others follow a line end.
        starts = np.concatenate([at[:-1], breaks + 1])
        owner = np.concatenate([np.arange(texts.rows), rows])
        order = np.lexsort((starts, owner))
        starts, owner = starts[order], owner[order]
        ends = np.append(starts[1:] - 1, at[-1])
        final = np.append(owner[1:] != owner[:-1], True)
        ends[final] = at[1:]
        number = np.arange(len(starts)) - np.searchsorted(owner, owner)
        filled = np.concatenate([[0], np.cumsum(codes > 32)])
        solid = filled[ends] > filled[starts]
        starts, ends, owner, number = starts[solid], ends[solid], owner[solid], number[solid]
        length = ends - starts
        keys = np.zeros((len(starts), 4), np.uint64)
        for i, longest in enumerate((length, length + 1)):
            half, salt = (longest - 1) // 2, longest.astype(np.uint64) * np.uint64(4)
            keys[:, 2 * i] = W.mix(characters.run(starts, starts + half) + salt)
            keys[:, 2 * i + 1] = W.mix(characters.run(ends - half, ends) + salt + np.uint64(1))
        cut = np.searchsorted(owner, np.arange(1, texts.rows))
        numbers += np.split(number.astype(np.int32), cut)
        hashes += np.split(characters.run(starts, ends).view(np.int64), cut)
        keys = keys.view(np.int64)
        halves += [[k if n >= EDIT_CHARACTERS - 1 else [] for k, n in zip(*x)] for x in zip(np.split(keys, cut), np.split(length, cut))]
    return {"line": numbers, "hash": hashes, "halves": halves}


def _variants(batch: pa.RecordBatch) -> dict[str, object]:
    """The hash of each line, and of each line without one character."""
    hashes = []
    for texts in W.slices(batch.column("text")):
        characters = Characters(texts.data.tobytes())
        at = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
        run, found = characters.without_one(at[:-1], at[1:])
        first = np.searchsorted(run, np.arange(texts.rows))
        whole = characters.run(at[:-1], at[1:])
        hashes += np.split(np.insert(found, first, whole).view(np.int64), first[1:] + np.arange(1, texts.rows))
    return {"hash": hashes}


def _pick(batch: pa.RecordBatch) -> dict[str, object]:
    texts, numbers = batch.column("text").to_pylist(), batch.column("lines").to_pylist()
    return {"lines": [list(map(text.split("\n").__getitem__, own)) for text, own in zip(texts, numbers)]}


def _cut(batch: pa.RecordBatch) -> dict[str, object]:
    kept = []
    for text, numbers in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist()):
        if numbers:
            gone = set(numbers)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        kept.append(text)
    return {"text": kept}


def line_links(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that repeats an earlier one, or is one edit from it, with that line.

    ``doc`` and ``line`` (from 0) name the later line, ``earlier`` the same of the
    other one.  A copy has one link, to the first line that equals it; first
    lines have a link to each other first line that is one edit away, so no two
    different lines lose theirs.

    Earlier means in a document with a smaller key, or further up in the same
    one.  All lines are judged as they are given, not by what others leave.
    Blank lines never repeat, and lines of fewer than 20 characters only if they
    are equal.  Keys must be unique; rows without one are left out.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    fields = StructType(
        [StructField("line", ArrayType(IntegerType())), StructField("hash", ArrayType(LongType())), StructField("halves", ArrayType(ArrayType(LongType())))]
    )
    found = with_text_results(rows, "found", fields, lambda: _line_keys, drop=("text",))
    lines = stored(found.select("doc", F.explode(F.arrays_zip("found.line", "found.hash", "found.halves")).alias("x")).select("doc", "x.*"))
    order = F.struct("doc", "line")
    firsts = stored(lines.groupBy("hash").agg(F.min(order).alias("first"), F.count("*").alias("n"), F.min("halves").alias("halves")))
    repeats = lines.join(firsts.where("n > 1").select("hash", "first"), "hash").where(order != F.col("first")).select("doc", "line", F.col("first").alias("earlier"))

    halves = firsts.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    hopeful = halves.join(shared, "half").select("first.*").distinct().groupBy("doc").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    picked = with_text_results(rows.join(hopeful, "doc"), "found", StructType([StructField("lines", ArrayType(StringType()))]), lambda: _pick, drop=("text",))
    texts = stored(picked.select("doc", F.explode(F.arrays_zip(F.col("lines").alias("line"), F.col("found.lines").alias("text"))).alias("x")).select(F.struct("doc", "x.line").alias("at"), "x.text"))

    made = with_text_results(texts, "found", StructType([StructField("hash", ArrayType(LongType()))]), lambda: _variants, drop=("text",))
    variants = made.select("at", F.explode("found.hash").alias("hash"))
    # Lines are distinct here, so few can share a variant: one for each character that can be put into it.
    equal = variants.groupBy("hash").agg(F.collect_list("at").alias("all")).where(F.size("all") > 1)
    member = equal.select("all", F.explode("all").alias("at"))
    pairs = member.select("at", F.explode(F.filter("all", lambda x: x < F.col("at"))).alias("earlier")).distinct()
    earlier = texts.select(F.col("at").alias("earlier"), F.col("text").alias("earlier_text"))
    near = pairs.join(texts, "at").join(earlier, "earlier").where(F.levenshtein("text", "earlier_text", 1) == 1)
    return repeats.union(near.select("at.*", "earlier"))


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and ``line`` of every line that has a link to an earlier one, once each (see ``line_links``)."""
    return line_links(documents, key, text).select("doc", "line").distinct()


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without repeated lines; documents that consist of nothing else go.

    All other columns stay as they are, but ``n_chars``, if there is one, is the
    new length.  Documents that were NULL or blank before stay.
    """
    gone = repeated_lines(documents, key, text).groupBy("doc").agg(F.collect_list("line").alias("lines"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(key).alias("doc"), F.col(text).alias("text")).join(gone, "doc", "left")
    cut = with_text_results(rows, "found", StructType([StructField("text", StringType())]), lambda: _cut, drop=("text",))
    kept = cut.where(F.col("lines").isNull() | F.col("found.text").rlike(r"[^\x00-\x20]"))
    new = {text.lower(): F.col("found.text"), "n_chars": F.length("found.text").cast("long")}
    changed = lambda c: F.when(F.col("lines").isNull(), F.col("row")[c]).otherwise(new[c.lower()]) if c.lower() in new else F.col("row")[c]
    return kept.select(*(changed(c).alias(c) for c in documents.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of every document, how many lines repeat an earlier one or nearly so, their numbers, and their links.

    A link gives the line's number and the document and number of the earlier line.
    """
    documents = read_table(spark, data_dir, "documents")
    link = F.struct("line", F.col("earlier.doc").alias("earlier_doc"), F.col("earlier.line").alias("earlier_line"))
    links = line_links(documents).groupBy(F.col("doc").alias("doc_id")).agg(F.sort_array(F.collect_list(link)).alias("links"))
    found = documents.select("doc_id").join(links, "doc_id", "left").select("doc_id", F.coalesce("links", F.array().cast(links.schema["links"].dataType)).alias("links"))
    lines = F.array_distinct("links.line")
    return found.select("doc_id", F.size(lines).cast("long").alias("n_repeated"), lines.alias("lines"), F.size("links").cast("long").alias("n_links"), "links")
