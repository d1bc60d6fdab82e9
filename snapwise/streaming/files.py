"""Continuous ingest of delivered snapshot files into the raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapwise.plans.ingest import append_charges, append_files, snapshot_files, summarize_raw_tables
from snapwise.sources.delivered import SNAPSHOT_FILE_TABLES
from snapwise.streaming.io import run_to_completion, table_stream


def stream_snapshot_files(
    spark: SparkSession, source_path: str, root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Add delivered files to the raw tables as they arrive; return rows and columns per table.

    Every batch is a load of its own, which a replay after a stop replaces, and
    files that another load stored are skipped, so no file counts twice. A column
    first seen in a later file widens the table; earlier rows read NULL.
    """
    stream = table_stream(spark, source_path, max_files)
    run_to_completion(
        stream.writeStream.foreachBatch(lambda batch, number: append_files(spark, batch, root, f"batch-{number}")), checkpoint
    )
    return summarize_raw_tables(spark, root, sorted(SNAPSHOT_FILE_TABLES.values()))


def stream_deliveries(
    spark: SparkSession, source_path: str, root: str, checkpoint: str, refresh: Callable[[list[str]], None], max_files: int | None = None
) -> None:
    """Add snapshot and charges files to the raw tables as they arrive.

    After each batch ``refresh`` is called with the releases its snapshot files
    belong to. A batch counts as done only after that; a stop before repeats both.
    """

    def add(batch: DataFrame, number: int) -> None:
        append_files(spark, batch, root, f"delivery-{number}")
        append_charges(spark, batch, root, f"delivery-{number}")
        refresh([r["vintage"] for r in snapshot_files(batch).select("vintage").distinct().collect()])

    run_to_completion(table_stream(spark, source_path, max_files).writeStream.foreachBatch(add), checkpoint)
