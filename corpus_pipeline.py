"""Prepares a corpus for training a language model, from raw documents to token sequences.

Each stage gets the documents that the one before kept.  The stages:

1. drop documents that a quality model, fitted on labelled documents, doesn't call good;
2. drop lines that repeat an earlier line, or differ from one by a single character;
3. keep the first document of each group of near duplicates;
4. drop documents that hold passages of benchmark items;
5. cut the rest into pieces of token ids and pack them into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickcast.llm.decontaminate import drop_contaminated
from tickcast.llm.lines import drop_repeated_lines
from tickcast.llm.near_duplicates import drop_near_duplicates
from tickcast.llm.packing import packed_sequences
from tickcast.llm.quality import keep_good
from tickcast.session import run_dir
from tickcast.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each one keeps is written to the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
