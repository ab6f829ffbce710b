"""Embedding columns as integer matrices, shared by the operators on vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are held as whole multiples of 1 / SCALE.
SCALE = 1024
#: Largest size of a scaled component; anything beyond counts as this.
LIMIT = 1 << 26


def usable_vectors(df: DataFrame, key: str, vector: str, **more: Column) -> DataFrame:
    """Rows whose vector is not null and holds finite numbers only: ``id``, ``vector`` and ``more``."""
    bad = F.exists(F.col(vector), lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~bad).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
        *[column.alias(name) for name, column in more.items()])


def scaled(column: pa.ListArray, width: int) -> np.ndarray:
    """floor(SCALE * component) of every vector, one per row; missing components at the end are 0."""
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width), np.int32)
    values = np.floor(SCALE * np.asarray(column.flatten(), np.float64)).clip(-LIMIT, LIMIT)
    out[np.arange(width) < sizes[:, None]] = values
    return out
