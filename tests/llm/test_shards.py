"""Shards of near equal size, whatever the keys and sizes."""

import pytest
from pyspark.sql import functions as F

from tickcast.llm.shards import assign_shards, document_shards, write_shards

CASES = {
    "even": "select id as key, xxhash64(id) as group, 100 + id % 7 as size from range(6000)",
    "one group holds a third": "select id as key, if(id % 3 = 0, 5, xxhash64(id)) as group, 50 as size from range(6000)",
    "one large record": "select id as key, id as group, if(id = 7, 4000, 10) as size from range(6000)",
    "clustered keys": "select id * id * id as key, if(id < 3000, id, id * 1000000007) as group, 10 as size from range(6000)",
}


@pytest.mark.parametrize("case", CASES)
def test_sizes_are_near_equal_and_slots_gapless(spark, case):
    records = spark.sql(CASES[case]).withColumn("slot", F.lit("old"))
    got = assign_shards(records, 5).toPandas()
    assert len(got) == 6000 and sorted(got["key"]) == sorted(r.key for r in records.collect())
    sizes = got.groupby("shard")["size"].sum()
    share = sizes.sum() / 5
    largest = got["size"].max()
    assert len(sizes) == 5 and (abs(sizes - share) <= largest + 0.01 * share).all(), sizes
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    small = got.groupby("group").filter(lambda g: len(g) < 10)
    assert (small.groupby("group")["shard"].nunique() == 1).all()


def test_small_groups_stay_whole_at_borders(spark):
    # 250 groups of 40 rows in 5 shards: each group is a fiftieth of a shard.
    got = assign_shards(spark.sql("select id as key, id % 250 as group, 10 as size from range(10000)"), 5)
    assert got.groupBy("group").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert [r["count"] for r in got.groupBy("shard").count().collect()] == [2000] * 5


def test_equal_documents_share_a_shard(spark, data_root):
    got = document_shards(spark, f"{data_root}/sf0.01").toPandas()
    equal = got.groupby(["text_crc32", "size"]).agg(size=("size", "sum"), shards=("shard", "nunique"))
    assert (equal["shards"][equal["size"] <= got["size"].max()] == 1).all()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and (sizes - sizes.mean()).abs().max() <= got["size"].max() + 0.02 * sizes.mean()


def test_odd_rows(spark, tmp_path):
    assert assign_shards(spark.sql(CASES["even"]).limit(0), 3).count() == 0
    same = spark.createDataFrame([(None, None, None)] * 5 + [(1, 1, 0)] * 4, "group long, key long, size long")
    got = assign_shards(same, 3)
    assert got.count() == 9
    write_shards(got, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9
