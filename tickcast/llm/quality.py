"""A quality classifier for graded ratings.

An ordinal regression: one weight for each hashed text feature gives a text a
single score, and ordered thresholds cut the scores into grades.  The chance of
each grade or better follows from the distance to its threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tickcast.llm import words as W
from tickcast.llm.batches import free_name, with_text_results
from tickcast.sources.tables import read_table

BINS = 1 << 22
#: Rated documents that the model is fitted on, at most about so many.
RATED_SAMPLE = 12_000
#: A feature has a weight if it is in at least so many rated documents, and its
#: number in some grade is so many standard deviations from what chance gives.
LEAST_DOCUMENTS, DEVIATIONS = 4, 5.0
STEPS, RATE, PENALTY = 150, 0.05, 2e-5
GRADES = 3

#: Lower-case letters, capitals, digits and characters beyond ASCII count as one each; signs as themselves.
_SHAPES = np.arange(256)
_SHAPES[48:58], _SHAPES[65:91], _SHAPES[97:123], _SHAPES[128:] = 48, 65, 97, 97
QUALITY = StructType([StructField("expected_grade", DoubleType()), StructField("at_least", ArrayType(DoubleType()))])


def features(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bin of each feature; repeats are kept.

    Features are the words, and what shares of a text's words end in the same
    three kinds of characters or repeat the word before, in powers of two.
    """
    plain = W.split(texts, W.ALPHANUMERIC, fold=True)
    spaced = W.split(texts, W.NOT_SPACE)
    rows = spaced.rows
    shape = np.zeros(len(rows), np.int64)
    for back in (1, 2, 3):
        at = spaced.ends - back
        shape = shape * 256 + np.where(at >= spaced.starts, _SHAPES[texts.data[np.maximum(at, 0)]], 0)
    again = np.flatnonzero((spaced.hashes[1:] == spaced.hashes[:-1]) & (rows[1:] == rows[:-1]))
    kinds, counts = np.unique(np.concatenate([rows << 25 | shape, rows[again] << 25 | 1 << 24]), return_counts=True)
    share = np.log2(np.maximum(spaced.counts, 1)[kinds >> 25] / counts).astype(np.uint64)
    shares = W.mix((kinds & (1 << 25) - 1).astype(np.uint64) << np.uint64(6) | share)
    bins = np.concatenate([plain.hashes, shares]) >> np.uint64(64 - 22)
    return np.concatenate([plain.rows, kinds >> 25]), bins.astype(np.int64)


def distinct_features(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    rows, bins = features(texts)
    keys = np.unique(rows * BINS + bins)
    return keys // BINS, keys % BINS


def _telling(rows: np.ndarray, bins: np.ndarray, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """The bins whose documents are spread over the grades otherwise than features in general."""
    own, total = grades[rows], np.bincount(bins, minlength=BINS)
    found = np.zeros(BINS, bool)
    for grade in range(n_grades):
        share = (own == grade).sum() / max(len(own), 1)
        off = np.abs(np.bincount(bins[own == grade], minlength=BINS) - total * share)
        found |= off > DEVIATIONS * np.sqrt(np.maximum(total * share * (1 - share), 0.25))
    return found & (total >= LEAST_DOCUMENTS)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def fit(rows: np.ndarray, bins: np.ndarray, grades: np.ndarray, n_grades: int) -> GradeModel:
        """Gradient steps (Adam) on the likelihood of the grades; ``rows`` and ``bins`` list the features of each text."""
        seen = _telling(rows, bins, grades, n_grades)
        rows, used = rows[seen[bins]], np.flatnonzero(seen)
        columns = np.searchsorted(used, bins[seen[bins]])
        # Thresholds rise by the exponentials of free numbers, so they stay in order.
        share = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (len(grades) + n_grades)
        start = np.log(share / (1 - share))
        values = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
        n, mean, square = len(used), np.zeros(len(values)), np.zeros(len(values))
        thresholds = lambda v: v[n] + np.concatenate([[0.0], np.cumsum(np.exp(v[n + 1 :]))])
        for step in range(1, STEPS + 1 if len(grades) else 1):
            cuts = thresholds(values)
            scores = np.bincount(rows, values[columns], len(grades))
            below = 1 / (1 + np.exp(np.clip(scores[:, None] - cuts, -40, 40)))
            edges = np.concatenate([np.zeros((len(grades), 1)), below, np.ones((len(grades), 1))], 1)
            slopes = edges * (1 - edges)
            own = np.arange(len(grades))
            chance = np.maximum(edges[own, grades + 1] - edges[own, grades], 1e-9)
            upper, lower = slopes[own, grades + 1] / chance, slopes[own, grades] / chance
            by_cut = np.bincount(grades, -upper, n_grades + 1)[:-2] + np.bincount(grades, lower, n_grades + 1)[1:-1]
            by_rise = np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(values[n + 1 :])
            slope = np.concatenate([np.bincount(columns, (upper - lower)[rows], n), [by_cut.sum()], by_rise]) / len(grades)
            slope[:n] += PENALTY * values[:n]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(BINS, np.float32)
        weights[used] = values[:n]
        return GradeModel(weights, thresholds(values))

    def rate(self, column: pa.Array) -> dict[str, object]:
        scores = [np.zeros(0)]
        for texts in W.slices(column):
            rows, bins = features(texts)
            weighted = np.flatnonzero(self.weights[bins])
            keys = np.unique(rows[weighted] * BINS + bins[weighted])
            scores.append(np.bincount(keys // BINS, self.weights[keys % BINS], texts.rows))
        better = 1 / (1 + np.exp(np.clip(self.thresholds - np.concatenate(scores)[:, None], -40, 40)))
        return {"expected_grade": better.sum(1), "at_least": list(better)}


def fit_grades(rated: DataFrame, text: str = "text", grade: str = "grade", n_grades: int = GRADES) -> GradeModel:
    """Fits on all rows of ``rated``, which must be a bounded sample; grades run from 0 to ``n_grades`` - 1.

    Rows without a grade are left out; a NULL text is an empty one.
    """
    field = StructType([StructField("bins", ArrayType(IntegerType()))])

    def list_features(batch: pa.RecordBatch) -> dict[str, object]:
        found: list[np.ndarray] = []
        for texts in W.slices(batch.column("text")):
            rows, bins = distinct_features(texts)
            found += np.split(bins.astype(np.int32), np.searchsorted(rows, np.arange(1, texts.rows)))
        return {"bins": found}

    chosen = rated.where(F.col(grade).isNotNull()).select(F.col(grade).cast("int").alias("grade"), F.col(text).alias("text"))
    sample = with_text_results(chosen, "found", field, lambda: list_features, drop=("text",)).select("grade", "found.bins").toPandas()
    counts = sample["bins"].map(len).to_numpy(np.int64)
    bins = np.concatenate([np.zeros(0, np.int64), *sample["bins"]]).astype(np.int64)
    return GradeModel.fit(np.repeat(np.arange(len(sample)), counts), bins, sample["grade"].to_numpy(np.int64), n_grades)


def with_quality(documents: DataFrame, model: GradeModel, text: str = "text", name: str = "quality", drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with a struct ``name``: the expected grade, and the chance of each grade above 0 or better.

    NULL and empty texts have no features, so the thresholds alone rate them.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_results(documents, name, QUALITY, lambda: lambda batch: held.value.rate(batch.column(text)), drop)


def grade(quality: Column, toxic: Column) -> Column:
    """Grades of labelled documents: 0 toxic, 1 poor, 2 good; NULL where the labels don't tell."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when((quality == 1) & (toxic == 0), 2)


def fit_document_quality(documents: DataFrame, labels: DataFrame, sample: int = RATED_SAMPLE) -> GradeModel:
    """Fits on about ``sample`` labelled documents, each grade with up to a third of them."""
    graded = labels.where(F.col("doc_id").isNotNull()).select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade")).dropna()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chance = F.lit(0.0)
    for row in graded.groupBy("grade").count().collect():
        chance = F.when(F.col("grade") == row["grade"], sample / GRADES / row["count"]).otherwise(chance)
    # About ``sample`` rows of two numbers, whatever the size of the corpus.
    chosen = F.broadcast(graded.where(draw < chance))
    return fit_grades(documents.select("doc_id", "text").join(chosen, "doc_id"))


def is_good(name: str = "quality") -> Column:
    """Whether the highest grade is the likeliest side of its threshold."""
    return F.col(f"{name}.at_least")[GRADES - 2] >= 0.5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, the chances of being at least poor and of being good, and whether to keep it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_document_quality(documents, read_table(spark, data_dir, "labels"))
    rated = with_quality(documents, model, drop=("text",))
    chances = F.col("quality.at_least")
    return rated.select("doc_id", "quality.expected_grade", chances[0].alias("p_not_toxic"), chances[1].alias("p_good"), is_good().alias("keep"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely good than not, unchanged."""
    name = free_name(documents, "quality")
    return with_quality(documents, fit_document_quality(documents, labels), name=name).where(is_good(name)).select(documents.columns)
