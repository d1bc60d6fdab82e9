"""Loading and reloading deliveries; all file contents are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from snapwise.plans import ingest, jobs, reports
from snapwise.session import warehouse_root
from snapwise.sources.raw_store import read_stored

OLD, NEW = "2024-01-31", "2025-02-19"


def deliver(spark, folder: Path, files: dict[str, str]) -> str:
    now = dt.datetime(2025, 3, 1)
    rows = [(f"deliveries/x/{p}.csv", now, len(t), bytearray(t.encode())) for p, t in files.items()]
    schema = "path string, modification_time timestamp, length long, content binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/source_files.parquet")
    return str(folder)


def stored(spark, folder: str, table: str) -> dict[str, list[str]]:
    root = Path(f"{warehouse_root(spark, folder)}/raw/{table}".removeprefix("file:"))
    return {p.name: sorted(f.name for f in p.rglob("*.parquet")) for p in root.glob("VINTAGE=*")}


def test_new_release_leaves_the_others_alone(spark, tmp_path):
    name = "Footnote_Crosswalk"
    both = {f"{OLD}/{name}": "Footnote,Text\n1,a\n2,b\n", f"{NEW}/{name}": "Footnote,Text\n1,c\n"}
    folder = deliver(spark, tmp_path, both)
    assert [r.n_rows for r in jobs.load_new_vintage(spark, folder).collect()] == [1]
    before = stored(spark, folder, "FOOTNOTE_CROSSWALK")[f"VINTAGE={OLD}"]
    jobs.load_new_vintage(spark, folder).collect()
    deliver(spark, tmp_path, {f"{NEW}/{name}": "Footnote,Text\n"})
    spark.catalog.clearCache()
    assert [r.n_rows for r in jobs.load_new_vintage(spark, folder).collect()] == [0]
    assert stored(spark, folder, "FOOTNOTE_CROSSWALK")[f"VINTAGE={OLD}"] == before


def test_nothing_delivered_is_lost(spark, tmp_path):
    text = 'Footnote,Vintage\n1,a,EXTRA\n1,5" pipe\n"q, ""x""\ny",3" b,c" d,e\n'
    folder = deliver(spark, tmp_path, {f"{NEW}/Footnote_Crosswalk": text})
    source = spark.read.parquet(f"{folder}/source_files.parquet")
    ingest.load_snapshot_files(spark, source, f"{folder}/raw")
    table = spark.read.parquet(f"{folder}/raw/FOOTNOTE_CROSSWALK")
    rows = table.select("FOOTNOTE", "SURPLUS__1", "SURPLUS__2").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("1", "EXTRA", None), ("1", None, None), ('q, "x"\ny', 'c" d', "e")], key=str
    )


def test_header_only_files_load_twice_through_every_loader(spark, tmp_path):
    files = {f"{NEW}/Footnote_Crosswalk": "Footnote,Text,Surplus 1\n", f"{OLD}/HCAHPS-Hospital": "Facility ID,Surplus 1\n1,a,b\n"}
    folder = deliver(spark, tmp_path, files)
    expected = {("FOOTNOTE_CROSSWALK", 0, 4), ("HCAHPS", 1, 4)}
    for job in (jobs.load_new_vintage, jobs.load_snapshot_files, jobs.stream_snapshot_files, jobs.load_new_vintage):
        first = {tuple(r) for r in job(spark, folder).collect()}
        assert first == {tuple(r) for r in job(spark, folder).collect()}
        assert first == ({("FOOTNOTE_CROSSWALK", NEW, 0)} if job == jobs.load_new_vintage else expected)
    root = f"{warehouse_root(spark, folder)}/raw"
    assert read_stored(spark, root, "FOOTNOTE_CROSSWALK", "VINTAGE").columns == ["FOOTNOTE", "TEXT", "SURPLUS_1", "VINTAGE"]
    assert read_stored(spark, root, "HCAHPS", "VINTAGE").collect() == [("1", "a", "b", OLD)]
    assert read_stored(spark, root, "INFECTIONS", "VINTAGE") is None


def test_streamed_files_join_the_tables_of_other_loads(spark, tmp_path):
    name = "Footnote_Crosswalk"
    folder = deliver(spark, tmp_path, {f"{OLD}/{name}": "Footnote\n1\n"})
    source = spark.read.parquet(f"{folder}/source_files.parquet")
    root = str(tmp_path / "raw")
    ingest.load_snapshot_files(spark, source, root)
    both = deliver(spark, tmp_path / "b", {f"{OLD}/{name}": "Footnote\n1\n", f"{NEW}/{name}": "Footnote,Text\n2,b\n3,c\n"})
    for _ in range(2):  # a replayed batch adds nothing
        ingest.append_files(spark, spark.read.parquet(f"{both}/source_files.parquet"), root, "batch-0")
        rows = read_stored(spark, root, "FOOTNOTE_CROSSWALK", "VINTAGE").orderBy("FOOTNOTE").collect()
        assert rows == [("1", None, OLD), ("2", "b", NEW), ("3", "c", NEW)]


@pytest.mark.parametrize("job", [jobs.stream_suppression_counts, jobs.stream_latest_measure_values, jobs.stream_snapshot_files])
def test_streams_resume(spark, small_dir, job):
    first = sorted(map(str, job(spark, small_dir).collect()))
    assert first and sorted(map(str, job(spark, small_dir).collect())) == first


def test_coverage_names_places_without_data(spark):
    roster = spark.createDataFrame([("1", "TX", "v"), ("2", "TX", "v"), ("3", None, "v")], "provider_ccn string, state string, vintage string")
    scores = [("1", "Spending", "v", 1.0), ("2", "Infections", "v", None)]
    quality = spark.createDataFrame(scores, "provider_ccn string, measure_domain string, vintage string, score double")
    got = {(r.state, r.measure_domain): (r.n_roster, r.n_scored, r.coverage) for r in reports.state_measure_coverage(roster, quality).collect()}
    assert got == {
        ("TX", "Spending"): (2, 1, 0.5), ("TX", "Infections"): (2, 0, 0.0), (None, "Spending"): (1, 0, 0.0), (None, "Infections"): (1, 0, 0.0),
    }


def test_ownership_spellings_are_one_type(spark):
    rows = [("Government - Local", 1, 10.0), (" government  - local", 1, 20.0), (None, 1, 5.0)]
    schema = "hospital_ownership string, charge_quartile int, weighted_avg_charge double, overall_star_rating double, avg_readmission_rate double, avg_mortality_rate double"
    mart = spark.createDataFrame([(*r, 3.0, 1.0, 1.0) for r in rows], schema)
    got = {r.hospital_ownership: (r.hospitals, r.avg_charge) for r in reports.ownership_quality_gap(mart).collect()}
    assert got == {"Government - Local": (2, 15.0), None: (1, 5.0)}


def test_renamed_columns_are_found_by_their_contents(spark, tmp_path):
    name = "Hospital_General_Information"
    folder = deliver(spark, tmp_path, {
        f"2023-01-06/{name}": "Facility ID,City,Phone,State\n1,New York,555,NY\n2,Élan-Ville,777,N/A\n2,Élan-Ville,777,TX\n3,Rome,1,GA\n",
        f"{OLD}/{name}": "Facility ID,City,Town,State\n1,New York,new  york,NY\n2,x,élan ville!,TX\n",
        f"{NEW}/{name}": "Facility ID,Town,Telephone,State\n000001.0,YORK,(555),NY\n2,Ulm,777,TX\n4,Rome,1,GA\n",
        f"{OLD}/Footnote_Crosswalk": "Footnote,Text\n1,a\n", f"{NEW}/Footnote_Crosswalk": "Footnote,Words\n1,a\n",
    })
    found = {(r.vintage, r.removed_column, r.new_column): tuple(r)[5:] for r in jobs.detect_renamed_columns(spark, folder).collect()}
    assert found == {
        (OLD, "PHONE", "TOWN"): (2, 0.0, False),
        (NEW, "CITY", "TOWN"): (2, 0.25, False),
        (NEW, "CITY", "TELEPHONE"): (2, 0.0, False),
    }


def test_findings_follow_files_in_any_order(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/source_files.parquet")
    path = tmp_path / "source_files.parquet"
    late = rows.path.contains("General") | rows.path.contains("Footnote")
    rows.where(~late).coalesce(1).write.parquet(str(path))
    jobs.stream_deliveries_to_findings(spark, str(tmp_path)).collect()
    rows.where(late).coalesce(1).write.mode("append").parquet(str(path))
    for _ in range(2):
        streamed = [tuple(r) for r in jobs.stream_deliveries_to_findings(spark, str(tmp_path)).collect()]
        assert streamed
    assert streamed == [tuple(r) for r in jobs.deliveries_to_findings(spark, small_dir).collect()]
