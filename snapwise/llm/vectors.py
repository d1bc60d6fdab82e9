"""Clean embedding tables for the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.sources.sinks import materialize


def usable_vectors(table: DataFrame) -> dict[int, DataFrame]:
    """Stored ``(vec_id, vector)`` with one row per id, for each length of vector.

    Left out are rows without an id and vectors that are NULL, zero or hold NULL
    or non-finite components. Of several vectors of one id the smallest in
    element order counts. Vectors of different lengths have no cosine.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    rows = materialize(rows, "vectors", ["length"])
    lengths = [r["length"] for r in rows.select("length").distinct().collect()]
    return {n: rows.where(F.col("length") == n).drop("length") for n in sorted(lengths)}


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def cosines(rows: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Cosine of each row with one vector, summed in the same order for every row."""
    norms = np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((one * one).sum())
    return (rows * one).sum(axis=1) / norms
