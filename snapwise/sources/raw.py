"""Access to the stacked all-text raw tables.

A raw table is one Parquet dataset per source, every value text exactly as
released, stacked across releases with a ``vintage`` (or ``release_year``)
label and a ``loaded_at`` load timestamp.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.functions import to_whole
from snapwise.sources.raw_store import read_stored

# The six snapshot sources that carry a provider id, in load order.
RAW_PROVIDER_TABLES = [
    "hospital_info",
    "complications_deaths",
    "unplanned_visits",
    "infections",
    "spending_per_patient",
    "hcahps",
]
RAW_MEASURE_TABLES = [
    "complications_deaths",
    "unplanned_visits",
    "infections",
    "spending_per_patient",
]
RAW_SNAPSHOT_TABLES = RAW_PROVIDER_TABLES + ["footnote_crosswalk"]
RAW_ALL_TABLES = RAW_SNAPSHOT_TABLES + ["inpatient_charges"]

_LOCATION = "facility_id, facility_name, address, city_town, state, zip_code, county_parish, telephone_number"
_MEASURE_TAIL = "footnote, start_date, end_date, vintage"


def _text(columns: str) -> str:
    return ", ".join(f"{c.strip()} STRING" for c in columns.split(","))


# Layout of each raw table: every released value is text; loads are stamped.
RAW_SCHEMAS = {
    "hospital_info": _text(
        "facility_id, facility_name, address, city, city_town, state, zip_code, county_name, county_parish, "
        "phone_number, telephone_number, hospital_type, hospital_ownership, emergency_services, "
        "meets_criteria_for_birthing_friendly_designation, hospital_overall_rating, "
        "hospital_overall_rating_footnote, vintage"
    ),
    "complications_deaths": _text(
        f"{_LOCATION}, measure_id, measure_name, compared_to_national, denominator, score, lower_estimate, "
        f"higher_estimate, {_MEASURE_TAIL}"
    ),
    "unplanned_visits": _text(
        f"{_LOCATION}, measure_id, measure_name, compared_to_national, denominator, score, lower_estimate, "
        f"higher_estimate, number_of_patients, number_of_patients_returned, {_MEASURE_TAIL}"
    ),
    "infections": _text(f"{_LOCATION}, measure_id, measure_name, compared_to_national, score, {_MEASURE_TAIL}"),
    "spending_per_patient": _text(f"{_LOCATION}, measure_id, measure_name, score, {_MEASURE_TAIL}"),
    "hcahps": _text(
        f"{_LOCATION}, hcahps_measure_id, hcahps_question, hcahps_answer_description, "
        "patient_survey_star_rating, patient_survey_star_rating_footnote, hcahps_answer_percent, "
        "hcahps_answer_percent_footnote, hcahps_linear_mean_value, number_of_completed_surveys, "
        "number_of_completed_surveys_footnote, survey_response_rate_percent, "
        "survey_response_rate_percent_footnote, start_date, end_date, vintage"
    ),
    "footnote_crosswalk": _text("footnote, footnote_text, vintage"),
    "inpatient_charges": _text(
        "rndrng_prvdr_ccn, rndrng_prvdr_org_name, rndrng_prvdr_city, rndrng_prvdr_st, drg_cd, drg_desc, "
        "tot_dschrgs, avg_submtd_cvrd_chrg, avg_tot_pymt_amt, avg_mdcr_pymt_amt, release_year"
    ),
}
RAW_SCHEMAS = {name: f"{ddl}, loaded_at TIMESTAMP" for name, ddl in RAW_SCHEMAS.items()}
RAW_SCHEMAS["source_files"] = "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"


def release_label(table: str) -> Column:
    """The release a raw row belongs to, in one spelling."""
    return to_whole("release_year").cast("string") if table == "inpatient_charges" else F.col("vintage")


class RawTables:
    """Lazy readers for the raw tables stored as ``<folder>/<name>.parquet``.

    Known tables are read with their declared layout, so no job is spent on
    schema inference and a column a release lacks reads as NULL.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in RAW_SCHEMAS:
            reader = reader.schema(RAW_SCHEMAS[name])
        return reader.parquet(self.path(name))

    @cached_property
    def hospital_info(self) -> DataFrame:
        return self.read("hospital_info")

    @cached_property
    def complications_deaths(self) -> DataFrame:
        return self.read("complications_deaths")

    @cached_property
    def unplanned_visits(self) -> DataFrame:
        return self.read("unplanned_visits")

    @cached_property
    def infections(self) -> DataFrame:
        return self.read("infections")

    @cached_property
    def spending_per_patient(self) -> DataFrame:
        return self.read("spending_per_patient")

    @cached_property
    def hcahps(self) -> DataFrame:
        return self.read("hcahps")

    @cached_property
    def footnote_crosswalk(self) -> DataFrame:
        return self.read("footnote_crosswalk")

    @cached_property
    def inpatient_charges(self) -> DataFrame:
        return self.read("inpatient_charges")

    @cached_property
    def source_files(self) -> DataFrame:
        return self.read("source_files")


class TablesAsOf(RawTables):
    """The raw tables as they stood at a time: rows loaded later are absent.

    ``as_of`` is in microseconds since 1970 UTC; charges of years above
    ``last_year`` are left out too.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: int, last_year: int | None = None):
        super().__init__(spark, folder)
        self.as_of = as_of
        self.last_year = last_year

    def read(self, name: str) -> DataFrame:
        rows = super().read(name).where(F.col("loaded_at") <= F.timestamp_micros(F.lit(self.as_of)))
        if name == "inpatient_charges" and self.last_year is not None:
            rows = rows.where(F.coalesce(to_whole("release_year") <= self.last_year, F.lit(True)))
        return rows


class TablesOfReleases(RawTables):
    """Only the rows of some releases; ``releases`` has the labels wanted of each table."""

    def __init__(self, spark: SparkSession, folder: str, releases: dict[str, list[str]]):
        super().__init__(spark, folder)
        self.releases = releases

    def read(self, name: str) -> DataFrame:
        return super().read(name).where(release_label(name).isin(self.releases.get(name, [])))


class LoadedTables(RawTables):
    """The raw tables that loading delivered files wrote under ``folder``.

    ``tables`` names those that had a file; the others are empty. A column that
    no file delivered is NULL.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: set[str]):
        super().__init__(spark, folder)
        self.tables = tables

    def read(self, name: str) -> DataFrame:
        table = "HOSPITAL_GENERAL_INFO" if name == "hospital_info" else name.upper()
        tag = "RELEASE_YEAR" if name == "inpatient_charges" else "VINTAGE"
        stored = read_stored(self.spark, self.folder, table, tag) if table in self.tables else None
        if stored is None:
            return self.spark.createDataFrame([], RAW_SCHEMAS[name])
        layout = self.spark.createDataFrame([], RAW_SCHEMAS[name]).schema
        have = {c.lower(): c for c in stored.columns}
        return stored.select(
            *[(F.col(f"`{have[f.name]}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in layout]
        )
