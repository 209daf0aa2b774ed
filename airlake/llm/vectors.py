"""Vectors as whole numbers, so that sums and distances are exact whatever order they are added in."""

from __future__ import annotations

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

Floats = npt.NDArray[np.float64]


def complete(vector: Column) -> Column:
    """True for a vector that is there, has components, and misses none: no null, NaN or infinity."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: the complete embeddings, each component times ``scale``, rounded down."""
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return vectors.where(complete(F.col("embedding"))).select("vec_id", "label", components.alias("vector"))


def common_length(vectors: DataFrame) -> int:
    """The length that most of the vectors have, the greater one of two; 0 without vectors."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def matrix(column: pa.ListArray | pa.ChunkedArray) -> Floats:
    """Vectors of one length as the rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
