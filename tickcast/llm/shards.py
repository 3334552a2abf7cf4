"""Range shards of near equal size from sampled splitters.

Keys are sampled with a chance in proportion to the size of their record, so
quantiles of the sample cut the table into ranges of about equal size.  The
ranges are then measured exactly, and those that are too full, or in which the
border of a shard falls, are cut again in the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.llm.batches import stored
from tickcast.session import ship_library
from tickcast.sources.tables import read_table

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
#: A border is cut finer until a shard's size is off by at most this part of it.
TOLERANCE = 0.0005
#: Groups up to this part of a shard's size, or up to the size of the largest record, are never cut.
WHOLE_GROUP = 0.02
RANGE_ROWS = 1_000_000
LOWEST = -(2**63)


def _sortable(group: np.ndarray, key: np.ndarray) -> np.ndarray:
    """(group, key) pairs as byte strings that sort in the same order."""
    pairs = np.stack([np.asarray(group, np.int64), np.asarray(key, np.int64)], 1).view(np.uint64) ^ np.uint64(1 << 63)
    return pairs.astype(">u8").view("S16").ravel()


def _with_range(records: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Adds ``range``: how many splitters are not above the record's (group, key)."""
    held = records.sparkSession.sparkContext.broadcast(_sortable(splitters[:, 0], splitters[:, 1]))

    @F.pandas_udf("long")
    def place(group: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(held.value, _sortable(group, key), side="right"))

    return records.withColumn("range", place("group", "key"))


def _cuts(sample: pd.DataFrame, single: bool, parts: int) -> np.ndarray:
    """Quantiles of a range's sampled keys; a group is cut only if it fills the range alone."""
    ordered = sample.sort_values(["group", "key"])[["group", "key"]].to_numpy(np.int64)
    chosen = ordered[(np.arange(1, parts) * len(ordered)) // parts] if len(ordered) else ordered
    if not single:
        chosen[:, 1] = LOWEST
    return chosen


def assign_shards(
    records: DataFrame, shards: int, group: str = "group", key: str = "key", size: str = "size"
) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards are ranges of (``group``, ``key``), two integer columns, and the sums
    of ``size`` are near equal.  Records of a group stay together unless the group
    is larger than a fiftieth of a shard and than the largest record; then it may
    be cut by ``key``.  NULL counts as the lowest value, and a NULL size as 0.
    Rows that are equal in both columns can't be parted.  Columns named ``shard``
    or ``slot`` are replaced.  An empty table stays empty.

    The driver holds the splitters and one sum for each range: ``shards`` times
    32, or one for each million records if that is more.
    """
    ship_library(records.sparkSession)
    taken = {"shard", "slot"}
    carried = [c for c in records.columns if c.lower() not in taken]
    rows = stored(
        records.select(
            F.struct(*carried).alias("record"),
            F.coalesce(F.col(group).cast("long"), F.lit(LOWEST)).alias("group"),
            F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("key"),
            F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
        )
    )
    total, largest, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    wanted = max(shards * RANGES_PER_SHARD, n_rows // RANGE_ROWS)
    share, fill = max(total, 1) / shards, 2 * max(total, 1) / wanted
    splitters = np.zeros((0, 2), np.int64)
    stuck: set[tuple[int, int]] = set()
    turn = 0
    while True:
        ranged = _with_range(rows, splitters)
        ranges = (
            ranged.groupBy("range")
            .agg(
                F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("group").alias("low"), F.max("group").alias("high"),
                F.min("key").alias("low_key"), F.max("key").alias("high_key"),
            )
            .toPandas()
            .sort_values("range", ignore_index=True)
        )
        above = ranges["size"].cumsum()
        below = above - ranges["size"]
        border = np.floor(above / share) > np.floor(below / share)
        alone = ranges["low"] == ranges["high"]
        # A small group goes whole to the shard that holds its middle, so no border needs to cut it.
        group_size = ranges["size"].where(alone, 0).groupby(ranges["low"]).transform("sum")
        whole = alone & (group_size <= max(WHOLE_GROUP * share, largest))
        border &= ~whole
        bad = (ranges["size"] > fill) | (border & (ranges["size"] > 2 * TOLERANCE * share))
        bad &= (ranges["rows"] > 1) & ~(alone & (ranges["low_key"] == ranges["high_key"]))
        bad &= ~pd.Series([pair in stuck for pair in zip(ranges["low"], ranges["low_key"])], index=ranges.index, dtype=bool)
        if not bad.any():
            break
        cut = ranges[bad].assign(single=alone[bad])
        # A range in which a border falls gets at least as many cuts as its precision needs.
        cut["parts"] = np.clip(np.ceil(cut["size"] / np.where(border[bad], TOLERANCE * share, fill / 2)), 2, 64 if turn else wanted).astype(int)
        plan = records.sparkSession.createDataFrame(
            [(int(r), min(float(p) * SAMPLES_PER_RANGE / max(int(s), 1), 1.0)) for r, p, s in zip(cut["range"], cut["parts"], cut["size"])],
            "range long, rate double",
        )
        chance = F.pmod(F.xxhash64("group", "key", F.lit(turn)), F.lit(1 << 40)) / float(1 << 40)
        sample = ranged.join(F.broadcast(plan), "range").where(chance < F.col("size") * F.col("rate")).select("range", "group", "key").toPandas()
        by_range = dict(list(sample.groupby("range")))
        new = [splitters]
        for r in cut.itertuples():
            found = _cuts(by_range.get(r.range, sample[:0]), r.single, r.parts)
            # The middle of the range's own bounds, where the sample gives no cut inside it.
            inside = found[(found[:, 0] > r.low) | (r.single & (found[:, 1] > r.low_key))]
            if not len(inside):
                middle = (int(r.low_key) + int(r.high_key) + 1) // 2 if r.single else (int(r.low) + int(r.high) + 1) // 2
                inside = np.array([[r.low, middle] if r.single else [middle, LOWEST]], np.int64)
            new.append(inside)
        before = len(splitters)
        splitters = np.unique(np.concatenate(new), axis=0)
        if len(splitters) == before:
            stuck.update(zip(cut["low"], cut["low_key"]))
        turn += 1
    start = below.groupby(ranges["low"]).transform("min")
    middle = (start + group_size / 2).where(whole, below + ranges["size"] / 2)
    ranges["shard"] = np.clip(np.floor(middle / share), 0, shards - 1).astype(int)
    ranges["first"] = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]
    places = records.sparkSession.createDataFrame(
        [(int(r), int(s), int(f)) for r, s, f in zip(ranges["range"], ranges["shard"], ranges["first"])], "range long, shard int, first long"
    )
    ordered = Window.partitionBy("range").orderBy("group", "key")
    return (
        ranged.withColumn("place", F.row_number().over(ordered) - 1)
        .join(F.broadcast(places), "range")
        .select("record.*", "shard", (F.col("first") + F.col("place")).alias("slot"))
    )


def write_shards(table: DataFrame, path: str) -> None:
    """Writes a table with ``shard`` and ``slot`` as one folder for each shard, in slot order.

    A shard is written by several tasks, each of which takes a run of slots.
    """
    run = F.floor(F.col("slot") / RANGE_ROWS)
    table.repartition("shard", run).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's place in shards of near equal numbers of bytes; equal texts are kept together."""
    documents = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    records = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    return assign_shards(records, shards, group="same_text", key="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
