"""Model jobs against brute-force versions, invariants and held-out error."""

from __future__ import annotations

import os

import pandas as pd

from snapwise.plans import jobs
from snapwise.plans.pipeline import Pipeline
from tests.conftest import data_dir


def _union_find_clusters(rows):
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners: dict[str, str] = {}
    for ccn, phone, address, zip_code in rows:
        parent.setdefault(ccn, ccn)
        keys = []
        if phone is not None:
            keys.append(("phone", phone))
        if address is not None and zip_code is not None:
            keys.append(("address", address.lower(), zip_code))
        for k in keys:
            if k in owners:
                union(ccn, owners[k])
            else:
                owners[k] = ccn
    members: dict[str, list[str]] = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


def test_identity_clusters_equal_union_find(spark, sf_dir):
    for folder in (sf_dir, os.path.join(data_dir(), "odd")):
        if not os.path.isdir(folder):
            continue
        stg = Pipeline(spark, folder).stg_provider
        rows = [tuple(r) for r in stg.select("provider_ccn", "phone_number", "address", "zip_code").collect()]
        expected = _union_find_clusters(rows)
        got = {r.provider_ccn: (r.cluster_id, r.cluster_size) for r in jobs.provider_identity_clusters(spark, folder).collect()}
        assert got == expected


def test_scorecard_cells(spark, sf_dir, duck):
    card = jobs.provider_measure_scorecard(spark, sf_dir)
    dim_ids = {r[0] for r in jobs.dim_provider(spark, sf_dir).select("provider_ccn").distinct().collect()}
    rows = {r.provider_ccn: r.asDict() for r in card.collect()}
    assert set(rows) == dim_ids
    check = duck.sql(
        "SELECT lpad(trim(facility_id, ' '), 6, '0') AS p, upper(trim(measure_id, ' ')) AS m, "
        "avg(CASE WHEN regexp_full_match(regexp_replace(score, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') "
        "THEN CAST(regexp_replace(score, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END) AS s "
        "FROM complications_deaths WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL "
        "AND vintage = (SELECT max(vintage) FROM complications_deaths) GROUP BY 1, 2"
    ).fetchall()
    seen = 0
    for p_, m, s in check:
        if p_ in rows and m in rows[p_]:
            v = rows[p_][m]
            assert (v is None and s is None) or abs(v - s) < 1e-9
            seen += 1
    assert seen > 0


def test_scorecard_has_every_measure(spark, sf_dir):
    spark.conf.set("spark.sql.pivotMaxValues", "3")
    try:
        assert len(jobs.provider_measure_scorecard(spark, sf_dir).columns) > 6
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")
