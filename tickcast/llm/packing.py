"""Packing documents into training sequences by the sum-of-squares rule.

A piece goes where the sum, over all gaps, of the squared number of open
sequences with that gap becomes smallest.  That keeps the open sequences spread
over many gaps, so that later pieces find one they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tickcast.llm import words as W
from tickcast.llm.batches import stored, with_text_results
from tickcast.llm.tokens import text_tokenizer, token_arrays
from tickcast.session import ship_library
from tickcast.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that one task packs together.
GROUP_PIECES = 250_000


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, for pieces in the order given."""
    counts = np.zeros(capacity + 1, np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        # Half the change of the sum: a gap of g loses a sequence, and one of g - length gains one.
        change = counts[: capacity + 1 - length] - counts[length:] + 1
        change = np.where(counts[length:] > 0, change, np.iinfo(np.int64).max)
        change[0] -= counts[0] + (counts[length] > 0)  # full sequences aren't open
        best = int(change.argmin())
        if counts[length + best] and (best == 0 or change[best] <= counts[capacity - length]):
            gap = length + best
            sequence = open_[gap].pop()
            counts[gap] -= 1
        else:
            gap, sequence = capacity, made
            made += 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > length:
            open_[gap - length].append(sequence)
            counts[gap - length] += 1
    return sequences, offsets


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence holds more than ``capacity`` tokens.

    Pieces are dealt at random into groups of about 250,000, and each group is
    packed by one task, longest pieces first; ``order`` names the columns that
    settle ties.  Every length must be from 1 to ``capacity``.
    """
    ship_library(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset", "_group")
    groups = pieces.count() // GROUP_PIECES + 1
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop(columns="_group").sort_values([length, *order], ascending=[False, *(True for _ in order)])
        sequences, offsets = place_pieces(frame[length].to_numpy(), capacity)
        return frame.assign(sequence_id=key[0] * (1 << 32) + sequences, offset=offsets)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(run, schema)


def token_pieces(
    documents: DataFrame, tokenizer: str, text: str = "text", capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = True
) -> DataFrame:
    """One row for each piece of at most ``capacity`` tokens: ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A text's ids end with ``end_id``; NULL and empty texts have only that.  The
    other columns of ``documents`` are kept, those with the names above replaced.
    """
    made = ["piece", "start", "length", "ids_crc32", "ids"]
    documents = documents.drop(*(c for c in documents.columns if c.lower() in made))
    fields = [StructField("length", ArrayType(IntegerType())), StructField("crc", ArrayType(LongType()))]
    if keep_ids:
        fields.append(StructField("ids", ArrayType(ArrayType(IntegerType()))))

    def start():
        encode = text_tokenizer(tokenizer)

        def cut(batch: pa.RecordBatch) -> dict[str, object]:
            lengths, sums, firsts, ids = [], [], [0], []
            for texts in W.slices(batch.column(text)):
                found, offsets = encode(texts, end_id)
                counts = -(-np.diff(offsets) // capacity)
                at = np.repeat(offsets[:-1] - (np.cumsum(counts) - counts) * capacity, counts) + np.arange(counts.sum()) * capacity
                stops = np.minimum(at + capacity, np.repeat(offsets[1:], counts))
                raw = found.astype("<u4").tobytes()
                sums += [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), stops.tolist())]
                lengths.append(stops - at)
                firsts += (firsts[-1] + np.cumsum(counts)).tolist()
                if keep_ids:
                    ids.append(token_arrays(found, np.append(at, len(found))))
            rows = pa.array(firsts, pa.int32())
            as_lists = lambda values: pa.ListArray.from_arrays(rows, values)
            result = {"length": as_lists(pa.array(np.concatenate([np.zeros(0, np.int32), *lengths]).astype(np.int32))), "crc": as_lists(pa.array(sums, pa.int64()))}
            return result | ({"ids": as_lists(pa.concat_arrays(ids))} if keep_ids else {})

        return cut

    found = with_text_results(documents, "_pieces", StructType(fields), start, drop=(text,))
    columns = ["_pieces.length", "_pieces.crc"] + ["_pieces.ids"] * keep_ids
    kept = [c for c in found.columns if c != "_pieces"]
    rows = found.select(*kept, F.posexplode(F.arrays_zip(*columns)).alias("piece", "_piece"))
    return rows.select(
        *kept, "piece", (F.col("piece").cast("long") * capacity).alias("start"), F.col("_piece.length").cast("long").alias("length"),
        F.col("_piece.crc").alias("ids_crc32"), *(["_piece.ids"] * keep_ids),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of at most 2,048 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(documents, tokenizer, keep_ids=False)), ["doc_id", "piece"])


def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of ``documents`` with their token ids and places: the rows a training run reads.

    Only lengths are packed; the ids join their places afterwards, by a number of
    each piece, as a ``doc_id`` can be NULL or occur more than once.
    """
    pieces = token_pieces(documents.select("doc_id", "text"), tokenizer, capacity=capacity)
    pieces = stored(pieces.withColumn("_number", F.monotonically_increasing_id()))
    places = pack(pieces.select(F.xxhash64("doc_id", "piece").alias("_hash"), "_number", "length"), ["_hash", "_number"], capacity=capacity)
    return pieces.join(places.drop("_hash", "length"), "_number").drop("_number")
