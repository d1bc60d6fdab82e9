"""The warehouse's declared check suite and the reports built on its checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.operators.checks import Check, run_checks
from snapwise.plans.staging import MEASURE_DOMAINS

# The four snapshot releases the roster is expected to hold.
EXPECTED_VINTAGES = ("2023-01-06", "2024-01-31", "2025-02-19", "2026-02-25")
QUALITY_TIERS = ("High", "Average", "Low", "Not Rated")

# 17 staging, 6 intermediate and 10 mart checks, in declaration order.
SUITE = [
    Check("stg_provider", "not_null", ("provider_ccn",)),
    Check("stg_provider", "accepted_range", ("overall_star_rating",), low=1, high=5),
    Check("stg_provider", "not_null", ("vintage",)),
    Check("stg_provider", "accepted_values", ("vintage",), values=EXPECTED_VINTAGES),
    Check("stg_provider", "unique_combination", ("provider_ccn", "vintage")),
    Check("stg_complications_deaths", "not_null", ("provider_ccn",)),
    Check("stg_complications_deaths", "not_null", ("measure_id",)),
    Check("stg_complications_deaths", "unique_combination", ("provider_ccn", "measure_id", "vintage")),
    Check("stg_unplanned_visits", "not_null", ("provider_ccn",)),
    Check("stg_unplanned_visits", "not_null", ("measure_id",)),
    Check("stg_unplanned_visits", "unique_combination", ("provider_ccn", "measure_id", "vintage")),
    Check("stg_infections", "not_null", ("provider_ccn",)),
    Check("stg_infections", "not_null", ("measure_id",)),
    Check("stg_spending_per_patient", "not_null", ("provider_ccn",)),
    Check("stg_hcahps", "not_null", ("provider_ccn",)),
    Check("stg_footnotes", "not_null", ("footnote_code",)),
    Check("stg_footnotes", "unique_combination", ("footnote_code", "vintage")),
    Check("int_quality_measures", "unique", ("quality_measure_key",)),
    Check("int_quality_measures", "not_null", ("quality_measure_key",)),
    Check("int_quality_measures", "not_null", ("provider_ccn",)),
    Check("int_quality_measures", "accepted_values", ("measure_domain",), values=tuple(MEASURE_DOMAINS)),
    Check("int_provider_costs", "not_null", ("provider_ccn",)),
    Check(
        "int_provider_costs", "accepted_range", ("payment_to_charge_ratio",), severity="warn", low=0, high=1
    ),
    Check("dim_provider", "unique", ("provider_ccn",)),
    Check("dim_provider", "not_null", ("provider_ccn",)),
    Check("dim_provider", "accepted_values", ("quality_tier",), values=QUALITY_TIERS),
    Check("fct_quality", "unique", ("quality_measure_key",)),
    Check("fct_quality", "not_null", ("quality_measure_key",)),
    Check("fct_quality", "not_null", ("provider_ccn",)),
    Check(
        "fct_quality",
        "relationships",
        ("provider_ccn",),
        severity="warn",
        parent="dim_provider",
        parent_column="provider_ccn",
    ),
    Check("mart_cost_vs_quality", "unique", ("provider_ccn",)),
    Check("mart_cost_vs_quality", "not_null", ("provider_ccn",)),
    Check("mart_cost_vs_quality", "accepted_values", ("charge_quartile",), values=(1, 2, 3, 4)),
]


def run_suite(tables: dict[str, DataFrame], counted: Mapping[Check, int] | None = None) -> DataFrame:
    """Run the 33 declared checks over the named built tables, except those already ``counted``."""
    return run_checks(SUITE, tables, counted)


def payment_ratio_warnings(costs: DataFrame) -> DataFrame:
    """Provider-years paid above billed charges (or below zero)."""
    bad = F.col("payment_to_charge_ratio").isNotNull() & (
        (F.col("payment_to_charge_ratio") < 0) | (F.col("payment_to_charge_ratio") > 1)
    )
    return costs.where(bad).select(
        "provider_ccn",
        "release_year",
        "total_medicare_payment",
        "total_submitted_charges",
        "payment_to_charge_ratio",
    )


def orphan_quality_facts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose provider is not in the current dimension."""
    current = dim.select("provider_ccn").distinct()
    return (
        fact.where(F.col("provider_ccn").isNotNull())
        .join(current, "provider_ccn", "left_anti")
        .select("quality_measure_key", "provider_ccn", "measure_id", "vintage")
    )


def duplicate_provider_vintages(stg_provider: DataFrame) -> DataFrame:
    """Provider-release pairs staged more than once, and how many differ.

    Identical rows are collapsed first (a partial aggregate), so the second
    grouping only sees distinct records.
    """
    distinct_rows = stg_provider.groupBy(*stg_provider.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("provider_ccn", "vintage")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select("provider_ccn", "vintage", "n_rows", "n_distinct")
    )


def conflicting_footnote_definitions(footnotes: DataFrame) -> DataFrame:
    """Codes with two or more definitions in one release."""
    return (
        footnotes.groupBy("footnote_code", "vintage")
        .agg(
            F.count(F.lit(1)).alias("n_texts"),
            F.array_sort(F.collect_list("footnote_text")).alias("texts"),
        )
        .where(F.col("n_texts") >= 2)
    )


def duplicate_measure_keys(int_quality: DataFrame) -> DataFrame:
    """Quality keys that occur more than once, with their conflicting scores."""
    return (
        int_quality.groupBy("quality_measure_key")
        .agg(
            F.min("provider_ccn").alias("provider_ccn"),
            F.min("measure_id").alias("measure_id"),
            F.min("vintage").alias("vintage"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("score").alias("n_scores"),
        )
        .where(F.col("n_rows") > 1)
    )


def star_rating_out_of_range(stg_provider: DataFrame) -> DataFrame:
    """Roster rows whose star rating lies outside one to five."""
    r = F.col("overall_star_rating")
    return stg_provider.where(r.isNotNull() & ((r < 1) | (r > 5))).select(
        "provider_ccn", "vintage", "overall_star_rating"
    )


def unexpected_vintages(stg_provider: DataFrame) -> DataFrame:
    """Release labels in the roster other than the four expected ones."""
    v = F.col("vintage")
    return (
        stg_provider.where(v.isNotNull() & ~v.isin(list(EXPECTED_VINTAGES)))
        .groupBy("vintage")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
