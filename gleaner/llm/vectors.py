"""Stored embedding vectors: which ones take part in a search, and their form inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors without null or non-finite components.

    Null and empty vectors and vectors without an id take no part. Of rows that repeat an id, the one with the
    smallest vector counts. Other columns are dropped.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def as_matrix(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy()
    width = max(width, int(lengths.max(initial=0)))
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
