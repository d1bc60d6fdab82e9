"""DRG charge outliers against a brute-force recomputation and hand-made rows."""

from __future__ import annotations

import math
import os

import pytest

from snapwise.plans import jobs, reports
from tests.conftest import data_dir

SCHEMA = "release_year int, drg_code string, provider_ccn string, discharges int, avg_submitted_charge double"


def _lower_median(values):
    ordered = sorted(values)
    return ordered[math.ceil(0.5 * len(ordered)) - 1]


def _brute_force(rows, threshold=reports.OUTLIER_Z):
    """Plain-Python outliers from (year, drg, provider, discharges, charge) rows."""
    sums: dict[tuple, list[float]] = {}
    for year, drg, provider, discharges, charge in rows:
        if charge is None or drg is None:
            continue
        acc = sums.setdefault((year, drg, provider), [0.0, 0.0])
        acc[0] += discharges * charge
        acc[1] += discharges
    by_drg: dict[tuple, dict[str, float]] = {}
    for (year, drg, provider), (total, weight) in sums.items():
        by_drg.setdefault((year, drg), {})[provider] = total / weight
    out = {}
    for (year, drg), charges in by_drg.items():
        median = _lower_median(list(charges.values()))
        mad = _lower_median([abs(c - median) for c in charges.values()])
        if mad <= 0:
            continue
        for provider, c in charges.items():
            z = reports.MAD_SCALE * (c - median) / mad
            if z > threshold:
                out[(year, drg, provider)] = (c, median, mad, z, len(charges))
    return out


def _collected(df):
    return {
        (r.release_year, r.drg_code, r.provider_ccn): (
            r.weighted_avg_charge, r.median_charge, r.mad_charge, r.robust_z, r.n_providers
        )
        for r in df.collect()
    }


def _assert_same(got, expected):
    assert set(got) == set(expected)
    for key, values in expected.items():
        for g, e in zip(got[key], values):
            assert abs(g - e) <= 1e-6 * max(1.0, abs(e)), (key, got[key], values)


def test_outliers_on_hand_made_rows(spark):
    rows = [
        # DRG 001: six providers near 100, one far above; p1 has many rows.
        *[(2023, "001", "p1", 1, 100.0) for _ in range(30)],
        (2023, "001", "p2", 2, 98.0),
        (2023, "001", "p3", 1, 103.0),
        (2023, "001", "p4", 4, 101.0),
        (2023, "001", "p5", 1, 97.0),
        (2023, "001", "p6", 1, 500.0),
        (2023, "001", "p6", 3, None),
        # DRG 002: every provider charges the same, so the MAD is 0 and nobody is flagged.
        (2023, "002", "p1", 1, 50.0),
        (2023, "002", "p2", 1, 50.0),
        (2023, "002", "p3", 1, 50.0),
        (2023, "002", "p4", 1, 900.0),
        (2023, "002", "p5", 1, 50.0),
        # A row without a DRG is ignored.
        (2023, None, "p9", 1, 10_000.0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = _collected(reports.drg_charge_outliers(df))
    _assert_same(got, _brute_force(rows))
    assert set(got) == {(2023, "001", "p6")}


def _check_folder(spark, folder, expect_some):
    staged = jobs.stg_inpatient_charges(spark, folder).select(
        "release_year", "drg_code", "provider_ccn", "discharges", "avg_submitted_charge"
    )
    rows = [tuple(r) for r in staged.collect()]
    expected = _brute_force(rows)
    if expect_some:
        assert expected, "the charges should hold at least one outlier"
    _assert_same(_collected(jobs.drg_charge_outliers(spark, folder)), expected)


def test_outliers_equal_brute_force_over_all_charges(spark, sf_dir):
    _check_folder(spark, sf_dir, expect_some=True)


def test_outliers_equal_brute_force_on_odd_rows(spark):
    """The odd table set holds NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_dir(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir(), "..", "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd table set next to the test data")
    _check_folder(spark, os.path.normpath(folder), expect_some=False)
