"""Nearest neighbours from randomly rotated one-bit codes.

Every unit vector is rotated by one random rotation and stored as its signs, one
bit per dimension, with a scalar: the inner product of the vector and its code.
Dividing by it makes the estimated inner product with any query unbiased, with a
known error. A search estimates all products from the codes and computes exact
cosines only where the error bound leaves room for one of the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapwise.llm.groups import sorted_groups
from snapwise.llm.vectors import as_matrix, cosines

# Rows in one unit of work: a block of coded vectors against a block of queries.
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 1_024


def rotation(dimension: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine for a seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the correction scalars."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(codes: np.ndarray, scalars: np.ndarray, queries: np.ndarray, turn: np.ndarray, spread: float):
    """Estimated cosines (queries by vectors) and each vector's error bound."""
    d = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ turn
    found = turned.astype(np.float32) @ signs.T / (np.sqrt(d) * scalars)
    return found, spread * np.sqrt(np.maximum(1 - scalars**2, 0) / scalars**2 / max(d - 1, 1)) + 1e-5


def code_vectors(vectors: DataFrame, dimension: int, seed: int = 11) -> DataFrame:
    """The index: ``vectors(vec_id, vector)`` with ``code`` and ``scalar``."""
    turn = rotation(dimension, seed)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, scalars = encode(as_matrix(batch.column("vector")), turn)
                yield batch.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary())).append_column(
                    "scalar", pa.array(scalars)
                )

    return vectors.mapInArrow(task, "vec_id long, vector array<double>, code binary, scalar double")


def nearest(index: DataFrame, queries: DataFrame, dimension: int, k: int = 5, spread: float = 3.0, seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows of ``index`` for every row of ``queries(vec_id, vector)``.

    Returns ``query_id, rank, vec_id, score``: exact cosines, nearest first, ties
    to the smaller id; a query is no neighbour of itself. ``spread`` is the error
    bound in standard deviations: larger finds more and checks more. Both inputs
    come from :func:`usable_vectors`; an empty one gives no rows.
    """
    turn = rotation(dimension, seed) if dimension else np.zeros((0, 0))
    vector_blocks = -(-index.count() // VECTOR_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def spread_out(rows: DataFrame, own: int, other: int, mine: str, theirs: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("long").alias(mine)
        every = F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))
        return rows.select("*", block, F.explode(every).alias(theirs))

    coded = spread_out(index, vector_blocks, query_blocks, "vb", "qb")
    asked = queries.select("vec_id", "vector", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("scalar"))
    rows = coded.unionByName(spread_out(asked, query_blocks, vector_blocks, "qb", "vb"))
    rows = rows.withColumn("unit", F.col("vb") * query_blocks + F.col("qb")).drop("vb", "qb")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "unit"):
            is_query = group.column("code").is_null()
            asking, known = group.filter(is_query), group.filter(group.column("code").is_valid())
            if not asking.num_rows or not known.num_rows:
                continue
            ids, vectors = known.column("vec_id").to_numpy(), as_matrix(known.column("vector"))
            codes = np.frombuffer(b"".join(known.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            wanted, questions = asking.column("vec_id").to_numpy(), as_matrix(asking.column("vector"))
            found = []
            for at in range(0, len(wanted), 256):
                guess, error = estimate(codes, known.column("scalar").to_numpy(), questions[at : at + 256], turn, spread)
                for query, question, row in zip(wanted[at : at + 256], questions[at : at + 256], guess):
                    row = np.where(ids == query, -np.inf, row)
                    low = row - error
                    least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                    near = np.flatnonzero((row + error >= least) & (ids != query))
                    score = cosines(vectors[near], question)
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(best), query), ids[near][best], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    found = rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
