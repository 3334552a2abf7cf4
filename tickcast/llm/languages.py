"""Language identification with a string kernel.

Two texts are alike by the n-grams (1 to 3 bytes, letters folded) that both
hold, over the geometric mean of how many each holds.  Kernel ridge regression
on this likeness separates each language from the rest; landmark texts stand in
for all training texts (the Nyström method).  As the kernel is a product of
presence vectors, the landmarks fold into one weight matrix, and a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickcast.llm import words as W
from tickcast.llm.batches import with_text_results
from tickcast.session import ship_library
from tickcast.sources.tables import read_table

UNKNOWN = "und"
#: Texts of each language that the model is fitted on, and those that are landmarks.
TRAINING_TEXTS, LANDMARKS = 600, 64
RIDGE = 1e-3
BINS = 1 << 15

_FOLDED = np.full(256, 32, np.uint32)
for _b in range(256):
    if _b >= 128 or chr(_b).isalpha():
        _FOLDED[_b] = _b | 32 if _b < 128 else _b
LANGUAGE = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def presence(texts: W.Texts) -> np.ndarray:
    """Which n-grams each text holds, as rows of zeros and ones over hashed bins; all but letters count as spaces."""
    rows = np.repeat(np.arange(texts.rows, dtype=np.int64) * BINS, np.diff(texts.offsets))
    found = np.zeros(texts.rows * BINS, np.float32)
    codes, last = _FOLDED[texts.data], np.repeat(texts.offsets[1:], np.diff(texts.offsets))
    gram = codes
    for size in (1, 2, 3):
        if size > 1:
            gram = (gram[:-1] << np.uint32(8)) | codes[size - 1 :]
        inside = np.arange(len(gram)) + size <= last[: len(gram)]
        bins = ((gram + np.uint32(size << 28)) * np.uint32(2654435761)) >> np.uint32(32 - 15)
        found[(rows[: len(gram)] + bins)[inside]] = 1
    return found.reshape(texts.rows, BINS)


def _blocks(column: pa.Array):
    """Presence rows of a column, scaled to length 1, a bounded number at a time."""
    for texts in W.slices(column):
        for first in range(0, texts.rows, 128):
            offsets = texts.offsets[first : first + 129]
            part = W.Texts(texts.first + first, texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            found = presence(part)
            yield part, found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    names: list[str]
    weights: np.ndarray

    @staticmethod
    def fit(texts: list[str], labels: list[str]) -> LanguageModel:
        names = sorted(set(labels))
        if not names:
            return LanguageModel([], np.zeros((BINS, 0), np.float32))
        rows = np.concatenate([x for _, x in _blocks(pa.array(texts, pa.large_string()))])
        known = np.array([names.index(x) for x in labels])
        chosen = np.concatenate([np.flatnonzero(known == i)[:LANDMARKS] for i in range(len(names))])
        landmarks = rows[chosen]
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        values = np.maximum(values, 1e-9 * values.max(initial=1))
        to_features = vectors / np.sqrt(values)
        features = (rows @ landmarks.T) @ to_features
        target = np.where(known[:, None] == np.arange(len(names)), 1.0, -1.0)
        # Each language weighs the same, however many texts it has.
        weight = (1 / np.bincount(known))[known][:, None]
        inner = features.T @ (features * weight) + RIDGE * np.eye(features.shape[1])
        solved = np.linalg.solve(inner, features.T @ (target * weight))
        return LanguageModel(names, (landmarks.T @ (to_features @ solved)).astype(np.float32))

    def predict(self, column: pa.Array) -> dict[str, object]:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        if self.names:
            for _, rows in _blocks(column):
                margins = rows @ self.weights
                best.append(margins.argmax(1))
                score.append(np.clip((margins.max(1) + 1) / 2, 0, 1))
            letters = pc.match_substring_regex(column, r"\p{L}").fill_null(False)
        else:
            best, score = [np.zeros(len(column), np.int64)], [np.zeros(len(column))]
            letters = pa.array(np.zeros(len(column), bool))
        names = pa.array([*self.names, UNKNOWN], pa.string()).take(pa.array(np.concatenate(best)))
        return {"lang": pc.if_else(letters, names, UNKNOWN), "score": pc.if_else(letters, pa.array(np.concatenate(score).astype(np.float64)), 0.0)}


def fit_languages(training: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fits on about ``per_language`` texts of each language, drawn by a hash of the text.

    Rows without a language or a text are left out.  The driver holds the sample.
    """
    rows = training.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    # Copies of a text are drawn together and count once.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    chance: Column = F.lit(1.0)
    for name, count in counts.items():
        chance = F.when(F.col("lang") == name, per_language / count).otherwise(chance)
    sample = sorted(rows.where(draw < chance).dropDuplicates(["text"]).collect(), key=lambda r: (r["lang"], r["text"]))
    # A fixed shuffle, so that landmarks aren't the first texts of the alphabet.
    order = np.random.default_rng(0).permutation(len(sample))
    return LanguageModel.fit([sample[i]["text"] for i in order], [sample[i]["lang"] for i in order])


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text", name: str = "language", drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with a struct ``name``: the language of each whole text and a score from 0 to 1.

    NULL texts, texts without a letter, and all texts where nothing was learned
    are ``und`` with score 0.
    """
    ship_library(documents.sparkSession)
    held = documents.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.RecordBatch], dict[str, object]]:
        return lambda batch: held.value.predict(batch.column(text))

    return with_text_results(documents, name, LANGUAGE, start, drop)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them and held out from the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.where(~held_out))
    found = with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model, drop=("text",))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
