"""The quality model on held-out ratings and on odd texts."""

from pyspark.sql import functions as F

from tickcast.llm.quality import fit_document_quality, fit_grades, grade, is_good, keep_good, with_quality


def test_held_out_ratings(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_document_quality(documents, labels.where(~held_out))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    graded = labels.where(held_out).select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))
    rated = with_quality(documents, model).join(graded, "doc_id").groupBy("grade").agg(F.avg(is_good().cast("double")))
    kept = dict(map(tuple, rated.collect()))
    assert kept[0] < 0.08 and kept[1] < 0.08 and kept[2] > 0.98


def test_odd_texts(spark):
    # Made-up ratings: a word tells the grade.
    rated = [(f"{word} text {i % 7}", g) for i in range(60) for g, word in enumerate(("vile", "dull", "fine"))] + [(None, 2), ("vile", None)]
    model = fit_grades(spark.createDataFrame(rated, "text string, grade int"))
    documents = spark.createDataFrame([(None, 1), ("", 1), ("fine text", 1), ("vile text", 1), ("dull " * 50_000, 1)], "text string, quality int")
    got = [r.quality for r in with_quality(documents, model).collect()]
    assert got[0] == got[1] and got[3].expected_grade < got[4].expected_grade < got[2].expected_grade
    assert all(1 >= a >= b >= 0 for a, b in (g.at_least for g in got)) and with_quality(documents.limit(0), model).count() == 0
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert keep_good(documents.selectExpr("1L as doc_id", "text"), empty).columns == ["doc_id", "text"]


def test_kept_documents_are_unchanged(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    kept = keep_good(documents.selectExpr("*", "'mine' as quality"), labels).collect()
    assert {r.quality for r in kept} == {"mine"}
