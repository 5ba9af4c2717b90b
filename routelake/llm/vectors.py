"""Validation, NumPy conversion and normalisation of embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import flatten_lists


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite values."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``embedding`` per non-null ``vec_id``, deduplicating to the minimum."""
    return (
        embeddings.filter(
            F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, dim or 0


def matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncated or zero-padded to ``dim`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    offsets, values = flatten_lists(vectors)
    lengths = np.diff(offsets)
    padded = np.zeros((len(lengths), lengths.max(initial=dim)))
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values.to_numpy()
    return padded[:, :dim]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    vectors = vectors / np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
