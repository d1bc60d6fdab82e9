"""Stored file profiles equal a profile of all files, and known files are not read again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapwise.functions import ccn_lenient
from snapwise.plans import ingest
from snapwise.plans.profile_store import refresh_profiles, summarize_profiles
from tests.compare import assert_same_rows

SCHEMA = "path string, modification_time timestamp, length long, content binary"


def made_up_file(release: str, ids: list[str], day: int = 1, name: str = "HCAHPS-Hospital.csv") -> tuple:
    content = "\n".join(["Facility ID,Score", *(f"{i},{n}" for n, i in enumerate(ids))]).encode()
    return f"deliveries/a/{release}/{name}", dt.datetime(2024, 1, day), len(content), bytearray(content)


def summary(profiles) -> dict[str, tuple]:
    return {r.file_name: tuple(r)[1:] for r in summarize_profiles(profiles).collect()}


def test_only_new_and_changed_files_are_profiled(spark, tmp_path):
    path, name = str(tmp_path / "profiles"), "HCAHPS-Hospital.csv"

    def refresh(*files):
        return summary(refresh_profiles(spark, spark.createDataFrame(list(files), SCHEMA), path))

    first = made_up_file("2023-01-06", ["010001", "010002", "010002"])
    second = made_up_file("2024-01-31", ["010002", "010003"])
    assert refresh(first) == {name: (1, 3, 2, 0.0)}
    # The known file comes with other content but the same time: its profile must stay.
    unread = (*first[:3], bytearray(b"Facility ID\n1"))
    assert refresh(unread, second) == {name: (2, 5, 3, 0.0)}
    assert refresh(first, second) == {name: (2, 5, 3, 0.0)}
    # Delivered again on a later day.
    assert refresh(made_up_file("2023-01-06", ["010009"], day=2), second) == {name: (2, 3, 3, 0.0)}


def test_files_without_rows_or_ids(spark, tmp_path):
    header_only = made_up_file("2023-01-06", [])
    no_key = ("deliveries/a/2023-01-06/Footnote_Crosswalk.csv", dt.datetime(2024, 1, 1), 3, bytearray(b"Footnote\n1"))
    empty = spark.createDataFrame([], SCHEMA)
    path = str(tmp_path / "profiles")
    assert summary(refresh_profiles(spark, empty, path)) == {}
    found = summary(refresh_profiles(spark, spark.createDataFrame([header_only, no_key], SCHEMA), path))
    assert found == {"HCAHPS-Hospital.csv": (1, 0, 0, 0.0), "Footnote_Crosswalk.csv": (1, 1, 0, 0.0)}


def test_delivered_files_in_two_steps(spark, sf_dir, tmp_path):
    source = spark.read.parquet(f"{sf_dir}/source_files.parquet")
    path = str(tmp_path / "profiles")
    refresh_profiles(spark, source.where(~F.col("path").contains("2026-02-25")), path)
    stored = refresh_profiles(spark, source, path)
    whole = ingest.profile_snapshot_files(source)
    assert_same_rows(stored.select(*whole.columns).collect(), whole.collect())

    ingest.load_snapshot_files(spark, source, str(tmp_path / "raw"))
    roster = spark.read.parquet(str(tmp_path / "raw" / "HOSPITAL_GENERAL_INFO"))
    exact = roster.select(ccn_lenient(F.col("FACILITY_ID"))).distinct().count()
    assert abs(summary(stored)["Hospital_General_Information.csv"][2] - exact) <= 0.05 * exact
