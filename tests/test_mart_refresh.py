"""The refreshed mart equals a full rebuild, and changes equal a row-by-row comparison."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from snapwise.plans import jobs
from snapwise.plans.mart_refresh import SOURCES, changed_providers, refresh_mart
from snapwise.plans.pipeline import Pipeline
from snapwise.sources.raw import RAW_ALL_TABLES, RawTables, TablesAsOf, release_label
from snapwise.sources.sinks import read_table, write_table
from tests.compare import assert_same_rows, rows_of

JUNE_2025 = 1_748_736_000_000_000


def close(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9))


def expected_changes(before, after) -> dict:
    def grouped(rows):
        found = {}
        for r in rows:
            found.setdefault(r.provider_ccn, []).append(r)
        return found

    old, new = grouped(before.collect()), grouped(after.collect())
    changes = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key, []), new.get(key, [])
        columns = None
        if a and b:
            columns = sorted(
                c for c in after.columns
                if any(not any(close(x[c], y[c]) for y in q) for p, q in ((a, b), (b, a)) for x in p)
            )
        if len(a) != len(b) or columns:
            changes[key] = (len(a), len(b), columns)
    return changes


def test_refreshed_mart_equals_a_rebuild(spark, sf_dir):
    found = jobs.refresh_cost_quality_mart(spark, sf_dir)
    first = {r.provider_ccn: tuple(r)[1:] for r in found.collect()}
    full = Pipeline(spark, sf_dir).mart_cost_vs_quality
    stored = read_table(spark, f"{jobs.warehouse_root(spark, sf_dir)}/mart_cost_vs_quality")
    assert_same_rows(rows_of(stored), rows_of(full))
    last = RawTables(spark, sf_dir).inpatient_charges.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    since = (last // jobs.DAY_MICROS + 1) * jobs.DAY_MICROS
    before = Pipeline(spark, sf_dir, raw=TablesAsOf(spark, sf_dir, since - 1)).mart_cost_vs_quality
    assert first == expected_changes(before, full)
    assert {r.provider_ccn: tuple(r)[1:] for r in jobs.refresh_cost_quality_mart(spark, sf_dir).collect()} == first


def test_only_releases_with_new_rows_are_read(spark, small_dir, tmp_path):
    """After the first run the other releases may be gone from the source."""
    root, source, rest = str(tmp_path / "marts"), RawTables(spark, small_dir), str(tmp_path / "rest")
    late = F.col("loaded_at") >= F.timestamp_micros(F.lit(JUNE_2025))
    refresh_mart(spark, small_dir, root, JUNE_2025)
    for tables in SOURCES.values():
        labels = {r[0] for t in tables for r in source.read(t).where(late).select(release_label(t)).distinct().collect()}
        for t in tables:
            write_table(source.read(t).where(release_label(t).isin(labels)), f"{rest}/{t}.parquet")
    assert {f"{t}.parquet" for t in RAW_ALL_TABLES} <= set(os.listdir(rest))
    _, after = refresh_mart(spark, rest, root, JUNE_2025)
    assert_same_rows(rows_of(after), rows_of(Pipeline(spark, small_dir).mart_cost_vs_quality))


def test_changes_on_small_marts(spark):
    schema = "provider_ccn string, x double, y string"
    before = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, "s"), ("b", 2.0, "s"), ("c", None, "s"), ("d", 1.0, "s")], schema)
    after = spark.createDataFrame([("a", 1.0 + 1e-12, None), ("b", 2.0, "s"), ("c", 3.0, None), ("e", 1.0, "s")], schema)
    got = {r.provider_ccn: tuple(r)[1:] for r in changed_providers(before, after).collect()}
    assert got == {"b": (2, 1, []), "c": (1, 1, ["x", "y"]), "d": (1, 0, None), "e": (0, 1, None)}
