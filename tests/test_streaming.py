"""Streaming jobs: resumed runs equal one batch run over the same rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapwise.plans import ingest, jobs
from snapwise.sources.raw import RAW_ALL_TABLES
from snapwise.streaming import files as files_stream
from snapwise.streaming import measures as measures_stream
from tests.compare import assert_same_rows, rows_of


def _write_part(spark, small_dir, root, part):
    """Append one third of every raw table (by row hash) as new files."""
    for t in RAW_ALL_TABLES:
        df = spark.read.parquet(os.path.join(small_dir, f"{t}.parquet"))
        piece = df.where(F.abs(F.xxhash64(*df.columns)) % 3 == part)
        piece.repartition(2).write.mode("append").parquet(os.path.join(root, t))


def _paths(root):
    return {t: os.path.join(root, t) for t in RAW_ALL_TABLES}


@pytest.mark.parametrize(
    "stream,batch",
    [
        (measures_stream.stream_suppression_counts, jobs.stream_suppression_counts),
        (measures_stream.stream_latest_measure_values, jobs.upsert_latest_measures),
        (measures_stream.stream_daily_load_volume, jobs.stream_daily_load_volume),
    ],
)
def test_stream_resumes_without_loss_or_double_counting(spark, small_dir, tmp_path, stream, batch):
    root = str(tmp_path / "tables")
    for part in (0, 1):
        _write_part(spark, small_dir, root, part)
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    first = rows_of(stream(spark, _paths(root), target, checkpoint, max_files=1))
    # Running again over the same input changes nothing.
    assert_same_rows(rows_of(stream(spark, _paths(root), target, checkpoint, max_files=1)), first)
    _write_part(spark, small_dir, root, 2)
    resumed = stream(spark, _paths(root), target, checkpoint, max_files=1)
    expected = batch(spark, small_dir)
    assert resumed.columns == expected.columns
    assert_same_rows(rows_of(resumed), rows_of(expected))


def test_file_stream_applies_each_file_once(spark, small_dir, tmp_path):
    source = spark.read.parquet(os.path.join(small_dir, "source_files.parquet"))
    src = str(tmp_path / "source_files")
    ordered = source.orderBy("modification_time", "path").collect()
    half = len(ordered) // 2
    schema = source.schema
    spark.createDataFrame(ordered[:half], schema).write.mode("append").parquet(src)
    root, checkpoint = str(tmp_path / "raw"), str(tmp_path / "ck")
    files_stream.stream_snapshot_files(spark, src, root, checkpoint, max_files=1)
    files_stream.stream_snapshot_files(spark, src, root, checkpoint, max_files=1)
    spark.createDataFrame(ordered[half:], schema).write.mode("append").parquet(src)
    got = files_stream.stream_snapshot_files(spark, src, root, checkpoint, max_files=1)
    expected = ingest.load_snapshot_files(spark, source, str(tmp_path / "batch"))
    assert_same_rows(rows_of(got), rows_of(expected.select(*got.columns)))
