"""Whitening of embedding vectors by shifted CholeskyQR.

Whitened vectors have uncorrelated entries of variance 1.  The components come
from the centred vectors A without ever gathering them: tasks sum the Gram matrix
of their rows, the driver takes its Cholesky factor R, and the next pass works on
A * R^-1, whose columns are closer to orthonormal.  The product of the factors is
the R of A's QR decomposition, and its singular value decomposition gives the
components.  Working on R loses half as many digits as an eigendecomposition of
the covariance.  A small multiple of the identity (the shift) is added to every
Gram matrix, so vectors that lie in a subspace have a factor, too.

Only matrices of dimension x dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.batches import stored
from tickcast.session import ship_library
from tickcast.sources.tables import read_table

COMPONENTS = 4
#: The first pass makes the columns nearly independent; the others make them orthonormal.
PASSES = 3
#: Directions with less than this share of the largest variance count as having none.
LEAST_VARIANCE = 1e-12
#: Entries are rounded down to multiples of 1/STEPS, which makes their sums exact.
STEPS = 256


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: subtract ``sums / rows``, then multiply by ``components / sqrt(variances)``."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(self.rows, 1)) @ (self.components / np.sqrt(self.variances))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """The vectors of a list column as rows; shorter ones end in zeros."""
    inside = np.arange(dimension) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]
    out = np.zeros(inside.shape)
    out[inside] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _gram(vectors: DataFrame, dimension: int, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of q * q^T over all rows q that ``change`` makes of the vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = change(_matrix(batch.column(0), dimension))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size * size)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total.reshape(size, size)


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> tuple[Whitening, float]:
    """The ``components`` directions of most variance, and how far the result is from white.

    Every row of ``vectors`` counts once; its column must hold arrays of finite
    numbers.  Shorter arrays count as ending in zeros.  Directions without variance
    are left out, so a table of equal or no rows gives no components.  The second
    value is the largest difference between the covariance of the whitened rows and
    the identity.
    """
    ship_library(vectors.sparkSession)
    vectors = stored(vectors.select(column))
    n = vectors.count()
    found = vectors.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = np.array([r["total"] for r in found])
    d, mean = len(sums), sums / max(n, 1)
    factor = np.eye(d)
    for scale in (11 * (d + 1), *[10] * (PASSES - 1)):
        # Solving with the triangular factor gives A * R^-1.
        gram = _gram(vectors, d, lambda x, r=factor: np.linalg.solve(r.T, (x - mean).T).T, d)
        if not gram.any():
            return Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), 0.0), 0.0
        shift = scale * d * np.finfo(float).eps * np.linalg.norm(gram, 2)
        factor = np.linalg.cholesky(gram + shift * np.eye(d)).T @ factor
    _, singular, directions = np.linalg.svd(factor)
    variances = singular**2 / n
    k = min(components, int((variances > LEAST_VARIANCE * variances[0]).sum()))
    model = Whitening(n, sums, directions[:k].T, variances[:k], float(variances.sum()))
    covariance = _gram(vectors, d, model.apply, k) / n
    return model, float(np.abs(covariance - np.eye(k)).max())


def with_whitened(table: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """``table`` with the whitened form of its vectors as an array; NULL stays NULL."""
    ship_library(table.sparkSession)

    @F.pandas_udf("array<double>")
    def whiten(vectors: pd.Series) -> pd.Series:
        white = model.apply(_matrix(pa.array(vectors, pa.list_(pa.float64())), len(model.sums)))
        return pd.Series([None if missing else row for missing, row in zip(vectors.isna(), white)])

    return table.withColumn(name, whiten(F.col(column).cast("array<double>")))


def fixed_point(vector: Column) -> Column:
    """A vector's entries as whole multiples of 1/STEPS, rounded down; NULL if an entry is NULL or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened entries of every embedding, one row for each.

    Equal vectors weigh once, so copies don't pull the components towards them.
    ``deviation`` is the squared distance from the mean, times the square of ``n``, exactly.
    Rows without a vector of finite numbers are left out.
    """
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x"))
    rows = rows.where("x is not null")
    model, error = fit_whitening(rows.select("x").distinct(), "x")
    n = F.lit(model.rows)
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<bigint>")
    apart = F.zip_with("x", sums, lambda x, s: n * F.coalesce(x, F.lit(0)) - s)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    white = with_whitened(rows, "x", model).withColumn("deviation", F.aggregate(apart, F.lit(0).cast("bigint"), lambda a, x: a + x * x))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), n.cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, "i").alias("explained"), F.lit(error).alias("identity_error"),
    )
