"""Trend, correlation, case-mix, delivery and refresh jobs on hand-worked rows."""

from __future__ import annotations

import math
import os

import pytest

from snapwise.plans import delivery_check, jobs, trends
from snapwise.session import warehouse_root


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_survey_trend_counts_each_provider_once_and_skips_gaps(spark):
    rows = [
        ("a", " TX", "Q1", "2023", 10.0), ("a", "TX", "Q1", "2023", 30.0), ("b", "TX", "Q1", "2023", 60.0),
        ("a", "TX", "Q1", "2024", 50.0), ("a", "TX", "Q1", "2024", None),
        ("a", None, "Q2", "2023", 1.0), ("a", None, "Q2", "2025", 5.0),
    ]
    staged = spark.createDataFrame(rows, "provider_ccn string, state string, measure_id string, vintage string, answer_percent double")
    assert rows_of(trends.survey_item_trend_by_state(staged), "measure_id", "vintage") == [
        ("TX", "Q1", "2023", 40.0, None, None, None),
        ("TX", "Q1", "2024", 50.0, "2023", 40.0, 10.0),
        (None, "Q2", "2023", 1.0, None, None, None),
        (None, "Q2", "2025", 5.0, "2024", None, None),
    ]


def test_correlations_use_provider_means_of_the_newest_release(spark):
    scores = [("a", "m1", 1.0, "2"), ("a", "M1", 3.0, "2"), ("b", "m1", 4.0, "2"), ("c", "m1", 9.0, "2"), ("c", "m1", 0.0, "1"),
              ("a", "M2", 7.0, "2"), ("b", "M2", 7.0, "2"), ("a", "M3", 7.0, "2")]
    stars = [("a", "S", 1, "9"), ("b", "S", 2, "9"), ("c", "S", 4, "9"), ("c", "S", None, "9")]
    found = trends.measure_correlations(
        spark.createDataFrame(scores, "provider_ccn string, measure_id string, score double, vintage string"),
        spark.createDataFrame(stars, "provider_ccn string, measure_id string, star_rating long, vintage string"),
    )
    found = rows_of(found, "measure_a", "measure_b")
    assert [r[:3] for r in found] == [("M1", "M2", 2), ("M1", "S", 3), ("M2", "S", 2)]
    x, y = (2, 4, 9), (1, 2, 4)
    middle = lambda v: [a - sum(v) / 3 for a in v]
    dot = lambda a, b: sum(i * j for i, j in zip(a, b))
    r = dot(middle(x), middle(y)) / math.sqrt(dot(middle(x), middle(x)) * dot(middle(y), middle(y)))
    assert [c[3] for c in found] == [None, pytest.approx(r), None]


def test_charge_growth_against_change(spark):
    costs = [("a", 2022, 1.0), ("a", 2024, math.e), ("b", 2022, 1.0), ("b", 2024, 1.0), ("c", 2022, 0.0), ("c", 2024, 5.0)]
    fact = [(p, "Unplanned Visits", "READM_1", s, v) for p, v, s in [("a", "1", 10.0), ("a", "2", 7.0), ("b", "1", 10.0), ("b", "2", 9.0), ("c", "1", 1.0), ("c", "2", 2.0)]]
    survey = spark.createDataFrame([], "provider_ccn string, measure_id string, star_rating long, answer_percent double, completed_surveys long, vintage string")
    found = trends.charge_growth_vs_quality_change(
        spark.createDataFrame(costs, "provider_ccn string, release_year long, weighted_avg_charge double"),
        spark.createDataFrame(fact, "provider_ccn string, measure_domain string, measure_id string, score double, vintage string"),
        survey,
        spark.createDataFrame([("a", 3, "1"), ("a", 4, "1"), ("a", 5, "2")], "provider_ccn string, overall_star_rating long, vintage string"),
    )
    found = {r.outcome: tuple(r)[1:] for r in found.collect()}
    assert set(found) == set(trends.OUTCOMES)
    assert found["avg_readmission_rate"] == (2, -2.0, pytest.approx(-2.0), pytest.approx(-1.0))
    assert found["overall_star_rating"] == (1, 1.5, None, None)
    assert found["patient_experience_stars"] == (0, None, None, None)


def test_case_mix_compares_with_the_national_charge(spark):
    charges = [("a", "23", 1, 100.0, 2024), ("b", "023", 3, 200.0, 2024), ("b", "900", 1, 50.0, 2024), ("a", "23", 9, 9.0, 2023)]
    mart = [("a", 2, 1.0), ("b", 1, 2.0), ("z", 3, None)]
    mart = spark.createDataFrame(mart, "provider_ccn string, charge_quartile long, avg_readmission_rate double").selectExpr(
        "*", "'n' provider_name", "'TX' state", "'t' hospital_type", "'o' hospital_ownership", "3L overall_star_rating",
        "cast(null as double) avg_mortality_rate", "cast(null as double) medicare_spending_ratio",
    )
    staged = spark.createDataFrame(charges, "provider_ccn string, drg_code string, discharges long, avg_submitted_charge double, release_year long")
    found = rows_of(trends.case_mix_adjusted_findings(staged, mart), "adjusted_quartile")
    national = 700 / 4
    assert [(r[0], r[1], r[2], r[5]) for r in found] == [(1, 1, 1, 1.0), (2, 1, 1, 2.0), (3, 1, 0, None)]
    assert [r[3] for r in found] == [pytest.approx(100 / national), pytest.approx(650 / (3 * national + 50)), None]


def test_delivery_check_reports_gaps_changes_and_malformed_records(spark):
    # Made-up release files; the second has a short and a long record.
    files = [
        ("d/r/2023-01-06/Footnote_Crosswalk.csv", b'Footnote,Old\r\n1,"a\r\nb"\r\n\r\n'),
        ("d/r/2024-01-31/Footnote_Crosswalk.csv", b"New Name,Footnote\n1\n1,2\n1,,3\n"),
        ("d/r/2024-01-31/HCAHPS-Hospital.csv", b""),
    ]
    source = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in files], "path string, modification_time timestamp, length long, content binary")
    report, malformed = delivery_check.check_delivery(source)
    found = {(r.vintage, r.file_name): tuple(r)[3:] for r in report.collect()}
    assert len(found) == 14
    assert found["2023-01-06", "Footnote_Crosswalk.csv"] == (True, 1, 0, None, None)
    assert found["2024-01-31", "Footnote_Crosswalk.csv"] == (True, 3, 2, ["NEW_NAME"], ["OLD"])
    assert found["2024-01-31", "HCAHPS-Hospital.csv"] == (True, 0, 0, None, None)
    assert found["2023-01-06", "HCAHPS-Hospital.csv"] == (False, None, None, None, None)
    assert [r[1:] for r in rows_of(malformed, "record_no")] == [(1, ["1"]), (3, ["1", "", "3"])]


def test_refresh_rewrites_changed_releases_only(spark, small_dir):
    path = f"{warehouse_root(spark, small_dir)}/fct_quality"
    first = rows_of(jobs.refresh_changed_releases(spark, small_dir), "vintage")

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before = files()
    assert rows_of(jobs.refresh_changed_releases(spark, small_dir), "vintage") == first
    changed = {f"vintage={r[0]}" for r in first}
    assert {f for f in before if not any(c in f for c in changed)} <= files()
    stored = spark.read.parquet(path)
    whole = jobs.Pipeline(spark, small_dir).fct_quality
    assert stored.count() == whole.count()
    columns = [c for c in whole.columns if c != "vintage"]
    assert whole.select(columns).exceptAll(stored.select(columns)).isEmpty()


def test_published_figures_agree_with_the_findings(spark, small_dir):
    figures = jobs.publish_findings(spark, small_dir).where("figure = 'hospitals'").groupBy("analysis", "charge_quartile").sum("value")
    found = {(r[0], r[1]): r[2] for r in figures.collect()}
    findings = {r.charge_quartile: r.hospitals for r in jobs.cost_vs_quality_findings(spark, small_dir).collect()}
    for analysis in ("cost_vs_quality_findings", "safety_net_quality_gap"):
        assert {q: n for (a, q), n in found.items() if a == analysis} == findings


def test_findings_by_year_have_one_row_per_quartile(spark, small_dir):
    found = jobs.findings_by_release_year(spark, small_dir).collect()
    assert found and all(r.hospitals > 0 and r.as_of for r in found)
    assert len({(r.release_year, r.charge_quartile) for r in found}) == len(found)
