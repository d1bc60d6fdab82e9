"""Row-level checks counted by the write of a table equal those counted by reading it."""

from __future__ import annotations

import pytest

from snapwise.operators.checks import ROW_LEVEL, Check, WriteCounts, run_checks
from snapwise.plans import jobs
from snapwise.plans.pipeline import Pipeline
from snapwise.plans.quality_checks import SUITE, run_suite
from snapwise.plans.resolved import ResolvedPipeline

CHECKS = [
    Check("t", "not_null", ("k",)),
    Check("t", "unique", ("k",)),
    Check("t", "accepted_range", ("v",), severity="warn", low=0, high=1),
    Check("other", "not_null", ("k",)),
]


@pytest.mark.parametrize("rows", [[("a", 0.5), ("a", 2.0), (None, -1.0), (None, None), (None, 1.0)], []])
def test_counts_equal_a_separate_scan(spark, tmp_path, rows):
    t = spark.createDataFrame(rows, "k string, v double").repartition(3)
    counts = WriteCounts(CHECKS)
    counts.watch("t", t).write.partitionBy("k").parquet(str(tmp_path / "t"))
    failures = counts.failures()
    assert set(failures) == {CHECKS[0], CHECKS[2]}
    tables = {"t": t, "other": t}
    assert run_checks(CHECKS, tables, failures).collect() == run_checks(CHECKS, tables).collect()


def test_a_table_without_row_checks_is_left_as_it_is(spark):
    df = spark.range(3)
    counts = WriteCounts(CHECKS)
    assert counts.watch("unknown", df) is df
    assert counts.failures() == {}


@pytest.mark.parametrize("kind", [Pipeline, ResolvedPipeline])
def test_warehouse_checks_need_no_scan_of_written_tables(spark, small_dir, kind):
    p = kind(spark, small_dir)
    if kind is ResolvedPipeline:
        p.materialize("resolved_measures")
    counts = jobs._write_marts(spark, small_dir, p, "counted/")
    failures = counts.failures()
    written = {"stg_provider", "int_quality_measures", "dim_provider", "fct_quality", "mart_cost_vs_quality", *p.UNITED}
    assert set(failures) == {c for c in SUITE if c.check in ROW_LEVEL and c.table in written}
    tables = jobs._suite_tables(p)
    found = run_suite(tables, failures).collect()
    assert len(found) == len(SUITE) == 33
    assert found == run_suite(tables).collect()
