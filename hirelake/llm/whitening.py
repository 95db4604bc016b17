"""Whitening vectors: uncorrelated components of variance 1, the strongest first.

The components are eigenvectors of the covariance of all distinct vectors, found by
spectrum slicing (``eigen``).  Vectors hold whole numbers (``vectors.fixed_point``
makes them), so sums and products are exact and don't depend on how rows are spread.

1. Distinct vectors are stored once; their number and sums follow from one pass.
2. A second pass adds up the products of centred vectors.  Each task returns one
   matrix, and Spark adds them entry by entry; only the total reaches the driver.
3. Vectors are projected where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.eigen import leading_eigenpairs
from hirelake.llm.tables import written
from hirelake.llm.vectors import matrix, of_common_size

COMPONENTS = 16
_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def _sum_of_products(vectors: DataFrame, size: int, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products p p^T, where p = ``prepare(x)`` has ``width`` entries, over all rows x."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = prepare(matrix(batch.column(0), size))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(list(total))], ["i", "row"])

    parts = (vectors.select("x").mapInArrow(add, "i int, row array<double>")
             .select("i", F.posexplode("row").alias("j", "value"))
             .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros((width, width))
    total[parts["i"], parts["j"]] = parts["value"]
    return total


def _sums(vectors: DataFrame, size: int) -> np.ndarray:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((matrix(batch.column(0), size).sum(0) for batch in batches), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)], ["i", "value"])

    parts = vectors.select("x").mapInArrow(add, "i int, value long").groupBy("i").agg(F.sum("value").alias("value"))
    return parts.orderBy("i").toPandas()["value"].to_numpy(np.int64)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of ``vectors`` (vec_id, x array<long>), one row for each row and component.

    Columns: vec_id; component, numbered from 1 by falling variance; n, the number of
    distinct vectors; deviation, the squared distance of n * x from the sum of all
    distinct vectors; whitened, the component's value; explained, its share of the
    total variance; identity_error, the largest difference between the covariance of
    the whitened distinct vectors and the identity matrix.

    * Null vectors and those with a null entry are left out, as are vectors of
      another length than most.
    * Repeated vectors count once in the fit; every row gets its own result.
    * Components without variance can't be scaled and are left out, so equal
      vectors, a single one or an empty table give no rows.
    * A deviation too large for a long is null.
    """
    rows = vectors.select("vec_id", "x").filter(F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull()))
    rows, size = of_common_size(written(rows, "whitening"), "x")
    if not size:
        return vectors.sparkSession.createDataFrame([], _SCHEMA)
    distinct = written(rows.select("x").distinct(), "whitening")
    n, sums = distinct.count(), _sums(distinct, size)

    # Products are taken around the nearest whole number to the mean, which keeps them exact.
    centre = (2 * sums + n) // (2 * n)
    rest = (sums - n * centre) / n
    covariance = _sum_of_products(distinct, size, size, lambda x: (x - centre).astype(float)) / n - np.outer(rest, rest)
    values, directions = leading_eigenpairs(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], _SCHEMA)
    scaled = directions.T / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - rest) @ scaled

    identity_error = float(np.abs(_sum_of_products(distinct, size, len(values), project) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            x = matrix(batch.column(1), size)
            gap = n * x - sums
            fits = (gap.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((gap * gap).sum(1), mask=~fits)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(result, _SCHEMA)
