"""The stages of the corpus pipeline, one after another."""

import importlib.util
from pathlib import Path


def test_each_stage_works_on_what_is_left(spark, data_root, tmp_path):
    spec = importlib.util.spec_from_file_location("corpus_pipeline", Path(__file__).parents[2] / "corpus_pipeline.py")
    pipeline = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(pipeline)
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in pipeline.STAGES:
        kept = stage(spark, docs, data)
        kept.write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.select("doc_id").distinct().join(before, "doc_id", "left_anti").isEmpty()
        counts.append(docs.select("doc_id").distinct().count())
        if name != "packing":
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > 0.5 * counts[0]
    sums = docs.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert sums.max() <= 2048
