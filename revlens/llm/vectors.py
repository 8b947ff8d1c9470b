"""Reading embeddings: which vectors take part, and as which arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType


def finite(column: str, below: float = float("inf")) -> Column:
    """True for vectors whose every place holds a number smaller than ``below``, whatever its sign."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < below)), F.lit(False))


def usable(column: str) -> Column:
    """True for vectors with a finite number in every place and not all zero."""
    return finite(column) & F.exists(column, lambda x: x != 0)


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, *columns: str) -> tuple[DataFrame, int]:
    """The vectors that take part, as ``id``, ``vector`` and ``columns``, and their length.

    Vectors of another length than the most common one take no part either.
    Single-precision vectors stay so until ``matrix`` widens them, as they are
    shuffled often.
    """
    number = "float" if isinstance(df.schema[vector_col].dataType.elementType, FloatType) else "double"
    rows = df.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{number}>").alias("vector"), *columns)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0
    return rows.where(F.size("vector") == length), length


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """A list column as a double-precision matrix with one row per vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, length)
