"""Plan and result invariants, and hand-worked edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapwise.operators import checks as C
from snapwise.operators import roster as R
from snapwise.plans import jobs
from snapwise.plans.intermediate import int_provider_costs
from tests.compare import assert_same_rows, rows_of

PLAN_JOBS = [
    "stg_provider", "stg_hcahps", "int_quality_measures", "int_provider_costs", "fct_quality",
    "cost_vs_quality_findings", "patient_experience_breakdown", "run_quality_checks", "snapshot_churn",
    "measure_percentile_ranks", "survey_coverage_by_vintage", "normalize_file_headers",
    "profile_snapshot_files", "ccn_normalization_conflicts", "late_arrival_summary",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_in_plans(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_results_do_not_depend_on_partition_count(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(jobs.mart_cost_vs_quality(spark, sf_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows_of(jobs.mart_cost_vs_quality(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b)


def test_check_counts_on_small_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "c string")
    assert C.not_null_violations(df, "c").count() == 2
    assert C.unique_violations(df, "c").count() == 1
    assert C.unique_combination_violations(df, ["c"]).count() == 2
    x = spark.createDataFrame([("x",), ("x",), (None,)], "c string")
    assert C.accepted_values_violations(x, "c", ["a"]).count() == 1
    r = spark.createDataFrame([(0.0,), (1.0,), (1.2,), (None,)], "v double")
    assert C.accepted_range_violations(r, "v", 0, 1).count() == 1
    child = spark.createDataFrame([("gone",), ("gone",), ("gone",), ("here",), (None,)], "p string")
    parent = spark.createDataFrame([("here",)], "p string")
    assert C.relationships_violations(child, "p", parent, "p").count() == 3
    suite = [
        C.Check("r", "accepted_range", ("v",), severity="warn", low=0, high=1),
        C.Check("d", "unique", ("c",)),
        C.Check("d", "not_null", ("c",)),
    ]
    out = {(row.table_name, row.check_name): (row.failures, row.status) for row in C.run_checks(suite, {"r": r, "d": df}).collect()}
    assert out == {("r", "accepted_range"): (1, "warn"), ("d", "unique"): (1, "error"), ("d", "not_null"): (2, "error")}


def test_roster_churn_and_stability(spark):
    roster = spark.createDataFrame(
        [("v1", "a"), ("v1", "b"), ("v2", "b"), ("v2", "c"), ("v3", "a"), ("v3", "b"), ("v3", "c")],
        "vintage string, k string",
    )
    churn = [tuple(r) for r in R.snapshot_churn(roster, "vintage", "k").collect()]
    assert churn == [("v1", 2, None, None), ("v2", 2, 1, 1), ("v3", 3, 1, 0)]
    stable = R.roster_stability(roster, "vintage", "k").first()
    assert (stable.n_vintages, stable.in_every, stable.in_any, stable.in_some) == (3, 1, 3, 2)
    spells = {(r.k, r.first_vintage): (r.last_vintage, r.n_vintages, r.entered, r.exited)
              for r in R.presence_spells(roster, "vintage", "k").collect()}
    assert spells == {
        ("a", "v1"): ("v1", 1, False, True),
        ("a", "v3"): ("v3", 1, True, False),
        ("b", "v1"): ("v3", 3, False, False),
        ("c", "v2"): ("v3", 2, True, False),
    }


def test_join_coverage_counts(spark):
    left = spark.createDataFrame([(x,) for x in "abcd"], "k string")
    right = spark.createDataFrame([(x,) for x in "abcef"], "k string")
    r = R.join_coverage(left, right, "k").first()
    assert (r.n_left, r.n_right, r.n_matched, r.n_left_only, r.n_right_only) == (4, 5, 3, 1, 2)


def test_weighted_rollup_examples(spark):
    rows = spark.createDataFrame(
        [("p1", "1", 10, 100.0, 1.0, 1.0, 2024), ("p1", "2", 30, 200.0, 1.0, 1.0, 2024),
         ("p2", "1", 10, 100.0, 1.0, 1.0, 2024), ("p2", "2", 30, None, 1.0, 1.0, 2024)],
        "provider_ccn string, drg_code string, discharges long, avg_submitted_charge double, "
        "avg_total_payment double, avg_medicare_payment double, release_year long",
    )
    got = {r.provider_ccn: r for r in int_provider_costs(rows).collect()}
    assert got["p1"].weighted_avg_charge == 175.0 and got["p1"].unweighted_avg_charge == 150.0
    assert got["p2"].weighted_avg_charge == 25.0 and got["p2"].unweighted_avg_charge == 100.0
    assert got["p2"].total_discharges == 40


def test_facts_take_the_footnote_of_their_own_release(spark):
    from snapwise.plans.marts import FACT_COLUMNS, fct_quality

    kept = [c for c in FACT_COLUMNS if c not in ("footnote_code", "footnote_text", "vintage", "provider_ccn")]
    rows = spark.createDataFrame(
        [("a", "1", "v1"), ("b", "1", "v2"), ("c", "2", "v1"), ("d", None, "v1"), ("e", "1, 2", "v1")],
        "provider_ccn string, footnote_code string, vintage string",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in kept], F.lit(7).alias("patients_returned"))
    notes = spark.createDataFrame(
        [("1", "old", "v1"), ("1", "new", "v2"), ("2", "x", "v1"), ("2", "y", "v1"), (None, "none", "v1")],
        "footnote_code string, footnote_text string, vintage string",
    )
    facts = fct_quality(rows, notes)
    assert facts.columns == FACT_COLUMNS
    assert sorted((r.provider_ccn, r.footnote_text) for r in facts.collect()) == sorted(
        [("a", "old"), ("b", "new"), ("c", "x"), ("c", "y"), ("d", None), ("e", None)], key=str
    )


def test_newest_release_missing_a_domain_gives_null(spark, small_dir):
    """When the newest release lacks a domain, its metric is NULL, not older data."""
    p = jobs.Pipeline(spark, small_dir)
    fact = p.fct_quality.where(~((F.col("measure_domain") == "Spending") & (F.col("vintage") == p.newest["fact_vintage"])))
    from snapwise.plans.marts import quality_metrics

    assert quality_metrics(fact).where(F.col("medicare_spending_ratio").isNotNull()).count() == 0


def test_keyed_merge_replaces_only_later_rows_and_touched_partitions(spark, tmp_path):
    from snapwise.operators.merge import merge_latest

    path = str(tmp_path / "current")
    order = [F.col("t")]
    first = spark.createDataFrame([("k1", "v1", 1, 10.0), ("k2", "v2", 1, 20.0)], "k string, v string, t int, x double")
    merge_latest(spark, first, path, ["k"], order, "v")
    untouched = sorted(os.listdir(os.path.join(path, "v=v2")))
    # An older restatement of k1 is ignored, a newer one replaces it, k3 is new.
    later = spark.createDataFrame([("k1", "v1", 0, 99.0), ("k1", "v1", 2, 11.0), ("k3", "v1", 1, 30.0)], first.schema)
    out = {r.k: (r.t, r.x) for r in merge_latest(spark, later, path, ["k"], order, "v").collect()}
    assert out == {"k1": (2, 11.0), "k2": (1, 20.0), "k3": (1, 30.0)}
    assert sorted(os.listdir(os.path.join(path, "v=v2"))) == untouched
    # Replaying the same input writes nothing.
    stamp = sorted(os.listdir(os.path.join(path, "v=v1")))
    merge_latest(spark, later, path, ["k"], order, "v")
    assert sorted(os.listdir(os.path.join(path, "v=v1"))) == stamp


def test_a_late_row_adds_one_file_and_many_changes_are_compacted(spark, tmp_path, monkeypatch):
    from pathlib import Path

    from snapwise.operators import merge

    path, order = str(tmp_path / "current"), [F.col("t")]
    rows = spark.range(200).selectExpr("concat('k', id) k", "concat('v', id % 2) v", "0 t", "double(id) x")
    merge.merge_latest(spark, rows, path, ["k"], order, "v")
    before = set(Path(path).rglob("*.parquet"))
    late = spark.createDataFrame([("k3", "v1", 1, -1.0)], rows.schema)
    merge.merge_latest(spark, late, path, ["k"], order, "v")
    assert before < set(Path(path).rglob("*.parquet")) and len(set(Path(path).rglob("*.parquet")) - before) == 1
    monkeypatch.setattr(merge, "MAX_CHANGES", 2)
    for t in (2, 3):
        late = spark.createDataFrame([("k3", "v1", t, float(t)), ("new", "v1", t, 0.5)], rows.schema)
        out = merge.merge_latest(spark, late, path, ["k"], order, "v")
    expected = {(f"k{i}", f"v{i % 2}", 0, float(i)) for i in range(200) if i != 3} | {("k3", "v1", 3, 3.0), ("new", "v1", 3, 0.5)}
    assert {tuple(r) for r in out.collect()} == expected and out.count() == 201
    assert spark.read.parquet(f"{path}/v=v1").select("_change").distinct().count() <= 2
    none = merge.merge_latest(spark, rows.limit(0), str(tmp_path / "none"), ["k"], order, "v")
    assert none.columns == ["k", "v", "t", "x"] and none.count() == 0


def test_check_suite_parses_each_measure_source_at_most_twice(spark, small_dir):
    """The shared stages are checkpointed, so only each source's own checks rescan it."""
    import re

    plan = jobs.run_quality_checks(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for table in ("complications_deaths", "unplanned_visits", "infections", "spending_per_patient"):
        assert len(re.findall(rf"/{table}\.parquet", plan)) <= 2, table
