"""Running a function over the text column of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tickcast.llm import words as W
from tickcast.session import ensure_checkpoint_dir, ship_library

#: Takes a string column, gives one entry of each field for each row.
TextFunction = Callable[[pa.RecordBatch], dict[str, object]]


def with_text_results(
    table: DataFrame, name: str, fields: StructType, start: Callable[[], TextFunction], drop: tuple[str, ...] = ()
) -> DataFrame:
    """``table`` with one more struct column ``name``, computed from whole batches.

    ``start`` runs once in each task and returns the function for its batches;
    that function returns the fields of the struct by name.  A column of
    ``table`` that already has the name, in any case, is replaced.  Columns in
    ``drop`` go to the function but not into the result, which keeps long texts
    out of later shuffles.
    """
    ship_library(table.sparkSession)
    table = table.drop(*(c for c in table.columns if c.lower() == name.lower()))
    kept = [c for c in table.columns if c not in drop]
    schema = StructType([f for f in table.schema if f.name in kept] + [StructField(name, fields)])
    kinds = [pa.field(f.name, to_arrow_type(f.dataType), f.nullable) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            found = function(batch)
            columns = [c if isinstance(c := found[k.name], pa.Array) else pa.array(c, k.type) for k in kinds]
            struct = pa.StructArray.from_arrays([c.cast(k.type) for c, k in zip(columns, kinds)], fields=kinds)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), struct], names=[*kept, name])

    return table.mapInArrow(run, schema)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``table`` has."""
    while name.lower() in (c.lower() for c in table.columns):
        name = f"_{name}"
    return name


def stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def counted(documents: DataFrame, text: str, hashes_of: Callable[[W.Texts], np.ndarray]) -> DataFrame:
    """``hash`` and ``n``: how often each number that ``hashes_of`` gives occurs in all texts.

    Each batch is counted before anything is shuffled.
    """
    field = StructType([StructField("hash", ArrayType(LongType())), StructField("n", ArrayType(LongType()))])

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        found = np.concatenate([np.zeros(0, np.uint64), *(hashes_of(t) for t in W.slices(batch.column(text)))])
        hashes, counts = np.unique(found, return_counts=True)
        # The batch's counts go with its first row.
        ends = np.full(batch.num_rows + 1, len(hashes), np.int32)
        ends[0] = 0
        as_lists = lambda x: pa.ListArray.from_arrays(pa.array(ends), pa.array(x.view(np.int64)))
        return {"hash": as_lists(hashes), "n": as_lists(counts.astype(np.int64))}

    found = with_text_results(documents.select(text), "found", field, lambda: count, drop=(text,))
    pairs = found.select(F.explode(F.arrays_zip("found.hash", "found.n")).alias("x")).select("x.hash", "x.n")
    return pairs.groupBy("hash").agg(F.sum("n").alias("n"))
