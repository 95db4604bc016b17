"""Tables of vectors: which rows can be used, and their numbers as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True if ``vector`` is neither null nor holds a null, a NaN or an infinity."""
    limit = F.lit(float("inf"))
    inside = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < limit, F.lit(False)))
    return F.coalesce(inside, F.lit(False))


def fixed_point(vector: Column, scale: int) -> Column:
    """Every entry c as the whole number floor(scale * c), so that sums and products are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def of_common_size(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vectors have the commonest length above 0 (the largest of several), and that length."""
    size = F.size(column).alias("size")
    sizes = vectors.groupBy(size).count().filter("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    length = sizes["size"] if sizes else 0
    return vectors.filter(F.size(column) == length), length


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of lists that all have ``size`` entries as an array with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
