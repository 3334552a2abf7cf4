"""Language identification on held-out texts and on odd ones."""

from pyspark.sql import functions as F

from tickcast.llm.languages import LanguageModel, document_languages, fit_languages, with_language


def test_held_out_accuracy(spark, data_root):
    got = document_languages(spark, f"{data_root}/sf0.01")
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = got.join(known, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert right[0] > 0.97 and right[1] > 150


def test_odd_texts(spark):
    # Made-up texts in two made-up languages.
    training = [("kaka ruki maka", "aa"), ("ruki kaka", "aa"), ("zöp zül plöz", "bb"), ("plöz zül", "bb"), (None, "aa"), ("x", None), ("", "cc")]
    model = fit_languages(spark.createDataFrame(training, "text string, lang string"))
    texts = [None, "", "12 -- 34", "kaka maka", "ZÖP plöz", "ruki " * 30000]
    documents = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    got = [r.language for r in with_language(documents, model).orderBy("doc_id").collect()]
    assert [g.lang for g in got] == ["und", "und", "und", "aa", "bb", "aa"]
    assert all(0 <= g.score <= 1 for g in got) and with_language(documents.limit(0), model).count() == 0
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.language.lang for r in with_language(documents, nothing).collect()} == {"und"}


def test_copies_do_not_shrink_the_sample(spark, monkeypatch):
    # Made-up texts: one with 3,000 copies, and 400 others.
    texts = ["copied text"] * 3000 + [f"text number {i}" for i in range(400)]
    learned = []
    monkeypatch.setattr(LanguageModel, "fit", lambda texts, labels: learned.extend(texts))
    fit_languages(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"), per_language=200)
    assert 150 < len(learned) < 250
