"""Marts: the provider dimension, the quality fact and the cost-quality mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.functions import is_safety_net, quality_tier, round_half_away
from snapwise.operators.lookup import versioned_lookup
from snapwise.operators.ntile import ntile_buckets
from snapwise.operators.snapshot import first_seen, latest_snapshot

DIM_COLUMNS = [
    "provider_ccn",
    "provider_name",
    "city",
    "state",
    "zip_code",
    "county",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "overall_star_rating",
    "is_safety_net",
    "quality_tier",
    "first_seen_date",
    "current_as_of",
]

FACT_COLUMNS = [
    "quality_measure_key",
    "provider_ccn",
    "measure_id",
    "measure_name",
    "measure_domain",
    "score",
    "denominator",
    "lower_estimate",
    "higher_estimate",
    "compared_to_national",
    "is_suppressed",
    "footnote_code",
    "footnote_text",
    "measurement_start",
    "measurement_end",
    "vintage_date",
    "vintage",
]

MART_COLUMNS = [
    "provider_ccn",
    "provider_name",
    "state",
    "hospital_type",
    "hospital_ownership",
    "is_safety_net",
    "overall_star_rating",
    "quality_tier",
    "total_discharges",
    "drg_count",
    "weighted_avg_charge",
    "weighted_avg_medicare_payment",
    "payment_to_charge_ratio",
    "unweighted_avg_charge",
    "weighting_gap",
    "avg_readmission_rate",
    "avg_mortality_rate",
    "medicare_spending_ratio",
    "patient_experience_stars",
    "overall_hospital_rating_stars",
    "pct_would_recommend",
    "survey_responses",
    "charge_quartile",
    "release_year",
]


def dim_provider(stg_provider: DataFrame, newest_vintage: str | None = None) -> DataFrame:
    """Providers of the newest roster release with derived attributes.

    ``first_seen_date`` is the provider's earliest release over all history:
    a grouped ``min`` (partially aggregated, so a provider with very many
    rows costs one row per task) joined to the newest rows.
    """
    latest = latest_snapshot(stg_provider, "vintage", newest_vintage).join(
        first_seen(stg_provider, "provider_ccn", "vintage_date"), "provider_ccn", "left"
    )
    return latest.select(
        "provider_ccn",
        "provider_name",
        "city",
        "state",
        "zip_code",
        "county",
        "hospital_type",
        "hospital_ownership",
        "emergency_services",
        "overall_star_rating",
        is_safety_net("hospital_ownership").alias("is_safety_net"),
        quality_tier("overall_star_rating").alias("quality_tier"),
        "first_seen_date",
        F.col("vintage_date").alias("current_as_of"),
    )


def fct_quality(int_quality: DataFrame, footnotes: DataFrame, footnote_rows: int | None = None) -> DataFrame:
    """Every measure row decoded with its own release's footnote text."""
    lookup = footnotes.select("footnote_code", "vintage", "footnote_text")
    return versioned_lookup(
        int_quality, lookup, ["footnote_code", "vintage"], lookup_rows=footnote_rows
    ).select(*FACT_COLUMNS)


def quality_metrics(fact: DataFrame, newest_vintage: str | None = None) -> DataFrame:
    """Per provider, readmission and mortality means and the spending ratio
    of the fact's newest release."""
    return release_quality(latest_snapshot(fact, "vintage", newest_vintage)).drop("vintage")


def release_quality(fact: DataFrame) -> DataFrame:
    """The quality metrics of each provider in each release of the fact.

    One grouped pass computes all three with conditional aggregates.
    """
    domain, mid, score = F.col("measure_domain"), F.col("measure_id"), F.col("score")
    return fact.groupBy("provider_ccn", "vintage").agg(
        F.avg(F.when((domain == "Unplanned Visits") & mid.ilike("READM%"), score)).alias(
            "avg_readmission_rate"
        ),
        F.avg(F.when((domain == "Complications & Deaths") & mid.ilike("MORT%"), score)).alias(
            "avg_mortality_rate"
        ),
        F.max(F.when(domain == "Spending", score)).alias("medicare_spending_ratio"),
    )


def survey_metrics(hcahps: DataFrame, newest_vintage: str | None = None) -> DataFrame:
    """Per provider, the survey figures of the newest survey release, pivoted."""
    return release_survey(latest_snapshot(hcahps, "vintage", newest_vintage)).drop("vintage")


def release_survey(hcahps: DataFrame) -> DataFrame:
    """The survey figures of each provider in each survey release, pivoted.

    The grouped ``max`` is partially aggregated inside each task, so a
    provider that resubmits many survey rows does not overload one reducer.
    """
    mid = F.col("measure_id")
    return hcahps.groupBy("provider_ccn", "vintage").agg(
        F.max(F.when(mid == "H_STAR_RATING", F.col("star_rating"))).alias("patient_experience_stars"),
        F.max(F.when(mid == "H_HSP_RATING_STAR_RATING", F.col("star_rating"))).alias(
            "overall_hospital_rating_stars"
        ),
        F.max(F.when(mid == "H_RECMND_DY", F.col("answer_percent"))).alias("pct_would_recommend"),
        F.max("completed_surveys").alias("survey_responses"),
    )


QUARTILE_TIEBREAK = [
    "provider_ccn",
    "provider_name",
    "state",
    "hospital_type",
    "hospital_ownership",
    "overall_star_rating",
]


def mart_cost_vs_quality(
    costs: DataFrame,
    dim: DataFrame,
    fact: DataFrame,
    hcahps: DataFrame,
    rows_per_range: int | None = None,
    newest: dict | None = None,
) -> DataFrame:
    """One wide row per provider with newest-year costs and a current record."""
    newest = newest or {}
    return joined_mart(
        latest_snapshot(costs, "release_year", newest.get("release_year")),
        dim,
        quality_metrics(fact, newest.get("fact_vintage")),
        survey_metrics(hcahps, newest.get("survey_vintage")),
        rows_per_range,
    )


def joined_mart(
    latest_costs: DataFrame, dim: DataFrame, quality: DataFrame, survey: DataFrame, rows_per_range: int | None = None
) -> DataFrame:
    """The mart from its parts, each already at provider grain.

    All joins are on ``provider_ccn``; quartiles are assigned after them by the
    distributed NTILE.
    """
    joined = (
        latest_costs.join(dim, "provider_ccn", "inner")
        .join(quality, "provider_ccn", "left")
        .join(survey, "provider_ccn", "left")
        .withColumn(
            "weighting_gap",
            round_half_away(F.col("unweighted_avg_charge") - F.col("weighted_avg_charge"), 2),
        )
    )
    ranked = ntile_buckets(
        joined,
        4,
        "weighted_avg_charge",
        QUARTILE_TIEBREAK,
        "charge_quartile",
        **({"rows_per_range": rows_per_range} if rows_per_range else {}),
    )
    return ranked.select(*MART_COLUMNS)
