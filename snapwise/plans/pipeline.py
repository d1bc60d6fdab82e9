"""Lazy composition of the whole warehouse from one folder of raw tables.

Each property is a DataFrame plan built on first access; nothing runs until an
action. The same ``Pipeline`` object shares plans between marts, checks and
analyses, so Catalyst sees one plan and can reuse exchanges.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.operators.checks import WriteCounts
from snapwise.plans import intermediate, marts, staging
from snapwise.sources.raw import RawTables
from snapwise.sources.sinks import materialize


class Pipeline:
    """Staging, intermediate and mart plans over ``folder``'s raw tables, or over ``raw``."""

    # Stages whose rows all go into the quality measures, without a shuffle.
    UNITED = ("stg_complications_deaths", "stg_unplanned_visits", "stg_infections", "stg_spending_per_patient")

    def __init__(self, spark: SparkSession, folder: str, rows_per_range: int | None = None, raw: RawTables | None = None):
        self.spark = spark
        self.folder = folder
        self.raw = raw or RawTables(spark, folder)
        self.rows_per_range = rows_per_range

    def materialize(self, *names: str) -> Pipeline:
        """Store the named stages once; every plan built afterwards reads them.

        For jobs that consume a stage many times (the check suite reads the
        quality measures in a dozen aggregates), this replaces repeated scans
        and parsing of the raw text with one Parquet table in the shared
        scratch folder, of which each reader loads only its columns. Call it before touching any stage built on the named ones.
        """
        for name in names:
            self.__dict__[name] = materialize(getattr(self, name), name.replace("_", "-"))
        return self

    def materialize_counted(self, counts: WriteCounts) -> Pipeline:
        """Store the roster and the quality measures as :meth:`materialize` does,
        counting the row-level checks of both and of the stages united in the second."""
        self.stg_provider = counts.watch("stg_provider", self.stg_provider)
        plain = {name: getattr(self, name) for name in self.UNITED}
        self.__dict__.update({name: counts.watch(name, df) for name, df in plain.items()})
        self.int_quality_measures = counts.watch("int_quality_measures", self.int_quality_measures)
        self.__dict__.update(plain)
        return self.materialize("stg_provider", "int_quality_measures")

    # staging
    @cached_property
    def stg_provider(self) -> DataFrame:
        return staging.stg_provider(self.raw.hospital_info)

    @cached_property
    def stg_complications_deaths(self) -> DataFrame:
        return staging.stg_complications_deaths(self.raw.complications_deaths)

    @cached_property
    def stg_unplanned_visits(self) -> DataFrame:
        return staging.stg_unplanned_visits(self.raw.unplanned_visits)

    @cached_property
    def stg_infections(self) -> DataFrame:
        return staging.stg_infections(self.raw.infections)

    @cached_property
    def stg_spending_per_patient(self) -> DataFrame:
        return staging.stg_spending_per_patient(self.raw.spending_per_patient)

    @cached_property
    def stg_hcahps(self) -> DataFrame:
        return staging.stg_hcahps(self.raw.hcahps)

    @cached_property
    def stg_footnotes(self) -> DataFrame:
        return staging.stg_footnotes(self.raw.footnote_crosswalk)

    @cached_property
    def stg_inpatient_charges(self) -> DataFrame:
        return staging.stg_inpatient_charges(self.raw.inpatient_charges)

    @property
    def staged_measures(self) -> list[DataFrame]:
        return [
            self.stg_complications_deaths,
            self.stg_unplanned_visits,
            self.stg_infections,
            self.stg_spending_per_patient,
        ]

    # intermediate
    @cached_property
    def int_quality_measures(self) -> DataFrame:
        return intermediate.int_quality_measures(self.staged_measures)

    @cached_property
    def int_provider_costs(self) -> DataFrame:
        return intermediate.int_provider_costs(self.stg_inpatient_charges)

    @cached_property
    def footnote_rows(self) -> int:
        """Rows of the footnote lookup, counted once to decide its broadcast."""
        return self.stg_footnotes.count()

    @cached_property
    def newest(self) -> dict:
        """Newest release label of each input the marts filter on, computed
        together in one job."""
        parts = [
            self.stg_inpatient_charges.agg(F.max("release_year").cast("string").alias("v")).select(
                F.lit("release_year").alias("k"), "v"
            ),
            self.stg_provider.agg(F.max("vintage").alias("v")).select(F.lit("provider_vintage").alias("k"), "v"),
            self.int_quality_measures.agg(F.max("vintage").alias("v")).select(F.lit("fact_vintage").alias("k"), "v"),
            self.stg_hcahps.agg(F.max("vintage").alias("v")).select(F.lit("survey_vintage").alias("k"), "v"),
        ]
        found = {r["k"]: r["v"] for r in reduce(DataFrame.unionByName, parts).collect()}
        if found.get("release_year") is not None:
            found["release_year"] = int(found["release_year"])
        return found

    # marts
    @cached_property
    def dim_provider(self) -> DataFrame:
        return marts.dim_provider(self.stg_provider, self.newest.get("provider_vintage"))

    @cached_property
    def fct_quality(self) -> DataFrame:
        return marts.fct_quality(
            self.int_quality_measures, self.stg_footnotes, footnote_rows=self.footnote_rows
        )

    @cached_property
    def mart_cost_vs_quality(self) -> DataFrame:
        return marts.mart_cost_vs_quality(
            self.int_provider_costs,
            self.dim_provider,
            self.fct_quality,
            self.stg_hcahps,
            rows_per_range=self.rows_per_range,
            newest=self.newest,
        )
