"""Current value per quality measure key, where later loads restate earlier ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.operators.merge import merge_latest
from snapwise.plans.intermediate import QUALITY_COLUMNS, with_quality_key
from snapwise.plans.staging import MEASURE_SOURCES, stage_measures
from snapwise.sources.raw import RawTables

LATEST_COLUMNS = QUALITY_COLUMNS + ["loaded_at"]
KEY = ["quality_measure_key"]


def restatement_order() -> list[Column]:
    """Later load wins; then the greater score, then the greater footnote (NULL lowest)."""
    return [F.col("loaded_at"), F.col("score"), F.col("footnote_code")]


def staged_with_load_time(frames: dict[str, DataFrame]) -> DataFrame:
    """Stage raw measure frames (batch or streaming) keeping ``loaded_at``."""
    staged = [stage_measures(frames[t], MEASURE_SOURCES[t], keep=("loaded_at",)) for t in MEASURE_SOURCES]
    return with_quality_key(reduce(DataFrame.unionByName, staged), keep=("loaded_at",))


def upsert(spark: SparkSession, raw: RawTables, target: str) -> DataFrame:
    """Merge every staged measure row into the keyed table at ``target``."""
    updates = staged_with_load_time({t: raw.read(t) for t in MEASURE_SOURCES})
    return merge_latest(spark, updates.select(*LATEST_COLUMNS), target, KEY, restatement_order(), "vintage")
