"""Select raw text that resembles a target set, by importance resampling.

Two generative models over hashed word unigrams and bigrams, one of the target
texts and one of all raw texts, give every document the log ratio of its
probabilities. Adding Gumbel noise and keeping the largest sums draws documents
without replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.llm.ngram_join import mixed
from snapwise.llm.words import bounded, coded_words, segment_sums
from snapwise.sources.sinks import materialize

BUCKETS = 10_000


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of each pair of neighbours, whether the pair
    lies within one text, and bounds between texts."""
    words, codes, bounds = coded_words(texts)
    value = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)
    value = mixed(value.astype(np.uint64))
    single = (value % np.uint64(BUCKETS)).astype(np.int64)[codes]
    own = value[codes]
    double = np.zeros(len(own), np.int64)
    double[:-1] = mixed(own[:-1] * np.uint64(3) + own[1:]) % np.uint64(BUCKETS)
    inside = np.ones(len(own), bool)
    inside[bounds[1:][np.diff(bounds) > 0] - 1] = False
    return single, double, inside, bounds


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``docs(text)``: ``BUCKETS`` numbers."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        with np.errstate(over="ignore"):
            for batch in bounded(batches):
                single, double, inside, _ = hashed_grams(batch.column("text"))
                counts += np.bincount(single, minlength=BUCKETS) + np.bincount(double[inside], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(task, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its share in the target over its share in the raw text."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def gumbel(seed: int, *keys: Column | str) -> Column:
    """Gumbel noise that depends on the row alone, so that a rerun draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Choose ``share`` of ``docs(doc_id, text)`` that resemble ``target(text)``.

    Returns one row per document: ``doc_id, n_words, log_ratio, key`` and
    ``kept``. Both models are fitted on whole texts. NULL and empty texts have
    ratio 0; equal rows have equal keys and share their fate, so that many more
    may be kept; other columns are ignored; empty tables give no rows.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    weights = log_ratio(gram_counts(target), gram_counts(source))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in bounded(batches):
                single, double, inside, bounds = hashed_grams(batch.column("text"))
                found = segment_sums(weights[single] + np.where(inside, weights[double], 0.0), bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(found)], ["doc_id", "n_words", "log_ratio"]
                )

    scored = source.mapInArrow(task, "doc_id long, n_words long, log_ratio double")
    scored = materialize(scored.withColumn("key", F.col("log_ratio") + gumbel(seed, "doc_id", "n_words")), "importance")
    return scored.withColumn("kept", F.col("key") >= F.lit(kth_largest(scored, "key", share)))


def kth_largest(rows: DataFrame, column: str, share: float) -> float:
    """The value that ``share`` of all rows reach, exactly.

    An approximate quantile brackets it; only rows in the bracket are sorted.
    """
    total = rows.count()
    wanted = round(share * total)
    if not wanted:
        return float("inf")
    accuracy, slack = 10_000, 3e-4
    ends = [min(1.0, max(0.0, 1 - share + s)) for s in (-slack, slack)]
    low, high = rows.agg(F.percentile_approx(column, ends, accuracy)).first()[0]
    above = rows.where(F.col(column) > high).count()
    near = rows.where((F.col(column) <= high) & (F.col(column) >= low)).select(column)
    found = near.orderBy(F.desc(column)).limit(max(wanted - above, 1)).agg(F.min(column)).first()[0]
    return float(found)
