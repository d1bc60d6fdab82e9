"""Comparisons, hospital profiles and resolved builds on hand-worked and random rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from snapwise.plans import comparisons, latest_measures, profiles
from snapwise.plans.resolved import ResolvedPipeline, last_loaded
from snapwise.session import warehouse_root
from snapwise.sources.raw import RawTables


def test_charge_rise_splits_into_prices_and_mix(spark):
    rows = [
        ("a", 2020, "9", 7, 9.0),
        ("a", 2022, "23", 10, 100.0), ("a", 2022, "200", 10, 300.0), ("a", 2022, "9", 0, None),
        ("a", 2024, "023", 5, 200.0), ("a", 2024, "023", 5, 220.0), ("a", 2024, "9", 30, 420.0), ("a", 2024, None, 5, 1.0),
        ("b", 2022, "1", 5, 0.0), ("b", 2023, "1", 5, 10.0), ("c", 2022, "1", 5, 10.0), ("c", None, "1", 5, 10.0),
    ]
    charges = spark.createDataFrame(rows, "provider_ccn string, release_year long, drg_code string, discharges long, avg_submitted_charge double")
    found = {(r.provider_ccn, r.release_year): tuple(r)[2:] for r in comparisons.charge_rise_decomposition(charges).collect()}
    assert set(found) == {("a", 2022), ("a", 2024), ("b", 2023)}
    assert found["a", 2022] == (2020, pytest.approx(200 / 9), 0, None, None)
    # Group 9 was last billed in 2020, so only group 23 is in both years.
    assert found["a", 2024] == (2022, pytest.approx(367.5 / 200), 1, pytest.approx(2.1), pytest.approx(367.5 / 200 / 2.1))
    assert found["b", 2023] == (2022, None, 1, None, None)


def test_outcomes_meet_the_charges_of_their_period(spark):
    day = lambda y, m=1, d=1: dt.date(y, m, d)
    spending = [
        ("a", 1.0, day(2021), day(2022, 12, 31)), ("a", 3.0, day(2021), day(2022, 12, 31)), ("b", 2.0, day(2021), day(2022, 12, 31)),
        ("a", 5.0, day(2022, 12, 31), day(2023, 1, 1)), ("c", 9.0, day(2021), day(2022)), ("a", 9.0, None, day(2022)),
        ("a", None, day(2020), day(2022)), ("a", 7.0, day(2022, 5), day(2022, 4)),
    ]
    quality = spark.createDataFrame([("Spending", "MSPB", *r) for r in spending],
        "measure_domain string, measure_id string, provider_ccn string, score double, measurement_start date, measurement_end date")
    costs = [("a", 2021, 10.0, 10), ("a", 2022, 90.0, 10), ("a", 2023, None, 20), ("b", 2022, 20.0, 10), ("c", 2024, 1.0, 1)]
    costs = spark.createDataFrame(costs, "provider_ccn string, release_year long, total_submitted_charges double, total_discharges long")
    found = comparisons.findings_by_measurement_period(quality, costs)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (day(2021), day(2022, 12, 31), 1, 1, 2.0, 2.0), (day(2021), day(2022, 12, 31), 2, 1, 5.0, 3.0),
        (day(2022, 12, 31), day(2023, 1, 1), 1, 1, 3.0, 5.0),
    ]


def test_partners_are_the_nearest_in_size(spark):
    draw = random.Random(5)
    rows = [
        (draw.choice([1, 2, 4]), draw.choice([True, None]), draw.choice(["Acute", "ACUTE", "Other", None]), draw.randint(1, 40),
         draw.choice([None, 1, 2, 5]), None, draw.random(), None, 2.0)
        for _ in range(120)
    ]
    rows.append((4, False, "Acute", 3, 5, 4, 1.0, None, 2.0))
    mart = spark.createDataFrame(rows, "charge_quartile int, is_safety_net boolean, hospital_type string, total_discharges long, "
        "overall_star_rating long, patient_experience_stars long, avg_readmission_rate double, avg_mortality_rate double, medicare_spending_ratio double")
    found = {r.outcome: tuple(r)[1:] for r in comparisons.matched_quartile_comparison(mart).collect()}
    mean = lambda x: sum(x) / len(x) if x else None
    kind = lambda r: (r[1], r[2] and r[2].lower())
    for at, outcome in enumerate(comparisons.MATCHED_OUTCOMES, 4):
        low = [r for r in rows if r[0] == 1 and r[at] is not None]
        own, theirs, alone = [], [], 0
        for r in (r for r in rows if r[0] == 4 and r[at] is not None):
            gaps = [(abs(r[3] - p[3]), p[at]) for p in low if kind(p) == kind(r)]
            if gaps:
                own.append(r[at])
                theirs.append(mean([v for gap, v in gaps if gap == min(gaps)[0]]))
            alone += not gaps
        assert found[outcome] == pytest.approx((len(own), alone, mean(own), mean(theirs), mean([r[at] for r in low])))


class Repeated(RawTables):
    """Every raw row twice."""

    def read(self, name):
        return super().read(name).unionByName(super().read(name))


def test_profiles_list_everything_once(spark, small_dir):
    def built(raw):
        p = ResolvedPipeline(spark, small_dir, raw=raw)
        measures = latest_measures.staged_with_load_time({t: raw.read(t) for t in latest_measures.MEASURE_SOURCES})
        return profiles.hospital_profiles(p.stg_provider, p.int_provider_costs, measures, p.stg_footnotes, p.stg_hcahps), p, measures

    found, p, measures = built(RawTables(spark, small_dir))
    rows = {r.provider_ccn: r for r in found.collect()}
    assert set(rows) == {r[0] for r in p.stg_provider.select("provider_ccn").distinct().collect()}
    listed = measures.select("provider_ccn", "measure_id", "vintage").distinct().where(F.col("provider_ccn").isin(list(rows)))
    assert sum(len(r.measures) for r in rows.values()) == listed.count()
    assert any(r.costs == [] for r in rows.values())
    twice = built(Repeated(spark, small_dir))[0]
    assert {r.provider_ccn: r for r in twice.collect()} == rows


def test_the_last_loaded_row_wins(spark):
    rows = [("a", 1, None, 1), ("a", 1, "x", 2), ("a", 2, None, 2), ("a", 9, "z", None), (None, 1, "b", 1), (None, 1, "c", 1)]
    staged = spark.createDataFrame(rows, "key string, n long, text string, loaded_at long")
    assert {tuple(r) for r in last_loaded(staged, ["key"]).collect()} == {("a", 2, None), (None, 1, "c")}
