"""Whiten vectors: uncorrelated components of unit variance along the principal axes.

Spark adds up the mean and the covariance; only these small results reach the
driver, which finds the axes (see ``spectral``) and sends them to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm import spectral
from seriesmill.llm.shared import ship_by_value

COMPONENTS = 8
LEAST_VARIANCE = 1e-11  # of the largest; below it a component is only rounding

ship_by_value(__name__)


@dataclass
class Whitening:
    """What whitens vectors: their number, the sum per dimension, all variance, and the axes with theirs."""
    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    axes: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.n, self.sums) @ self.axes / np.sqrt(self.variances)


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less the mean; rounded once if their components are whole numbers."""
    return (vectors * n - sums) / n


def rows_of(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of one length as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def added_up(vectors: DataFrame, column: str, kind: str, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``terms``, which gives a matrix for some vectors. Each task adds up its own first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(rows_of(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "row"])

    cells = (vectors.select(column).mapInArrow(add, f"i int, row array<{kind}>")
             .select("i", F.posexplode("row").alias("j", "part")).groupBy("i", "j").agg(F.sum("part").alias("cell")).collect())
    whole = np.zeros((max((c.i for c in cells), default=-1) + 1, max((c.j for c in cells), default=-1) + 1),
                     np.int64 if kind == "bigint" else float)
    for c in cells:
        whole[c.i, c.j] = c.cell
    return whole


def covariance(vectors: DataFrame, column: str = "vector") -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sum per dimension and covariance (divided by the number) of a column of equally long lists."""
    kind = vectors.schema[column].dataType.elementType.simpleString()
    n = vectors.count()
    sums = added_up(vectors, column, kind, lambda part: part.sum(axis=0, keepdims=True)).reshape(-1)

    def products(part: np.ndarray) -> np.ndarray:
        apart = centred(part, n, sums)
        return apart.T @ apart

    return n, sums, added_up(vectors, column, "double", products) / max(n, 1)


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = COMPONENTS) -> Whitening:
    """The whitening of a column of lists of one length, bigint or double, fitted on all rows.

    There are fewer components than asked for if the vectors vary in fewer
    directions, and none without vectors.
    """
    n, sums, spread = covariance(vectors, column)
    variances, axes = spectral.principal_axes(spread, components) if spread.size else (np.empty(0), np.empty((0, 0)))
    real = variances > LEAST_VARIANCE * variances.max(initial=0)
    return Whitening(n, sums, float(np.trace(spread)), variances[real], axes[:, real])


def whiten(vectors: DataFrame, whitening: Whitening, column: str = "vector", into: str = "whitened") -> DataFrame:
    """``vectors`` with another column, the list of their whitened components from the largest variance down.

    Repeated rows get equal components; an empty table gives no rows. ``column`` has no nulls.
    """
    @F.pandas_udf("array<double>")
    def project(lists):
        return lists.iloc[:0] if lists.empty else type(lists)(list(whitening.apply(np.stack(lists))))

    return vectors.withColumn(into, project(column))
