"""Roster profiling of the stacked provider table and the charges file.

Provider ids are normalised leniently here (strip whitespace, drop a
trailing ``.0``, pad to six), which is how the profiles compare releases
before any model runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.functions import ccn_lenient
from snapwise.operators import roster as ops
from snapwise.operators.snapshot import latest_snapshot

# Coverage below this share of the charges ids is flagged.
LOW_MATCH_PCT = 80.0


def key_roster(hospital_info: DataFrame) -> DataFrame:
    """Distinct (vintage, provider id) pairs of the provider roster."""
    return (
        hospital_info.where(F.col("facility_id").isNotNull())
        .select("vintage", ccn_lenient("facility_id").alias("provider_ccn"))
        .distinct()
    )


def snapshot_churn(hospital_info: DataFrame) -> DataFrame:
    return ops.snapshot_churn(key_roster(hospital_info), "vintage", "provider_ccn")


def roster_stability(hospital_info: DataFrame) -> DataFrame:
    return ops.roster_stability(key_roster(hospital_info), "vintage", "provider_ccn")


def provider_presence_spells(hospital_info: DataFrame) -> DataFrame:
    return ops.presence_spells(key_roster(hospital_info), "vintage", "provider_ccn")


def join_coverage(hospital_info: DataFrame, charges: DataFrame) -> DataFrame:
    """Match of the newest charges release against the newest roster."""
    latest_charges = latest_snapshot(charges, "release_year").where(F.col("rndrng_prvdr_ccn").isNotNull())
    left = latest_charges.select(ccn_lenient("rndrng_prvdr_ccn").alias("provider_ccn"))
    roster = key_roster(hospital_info)
    right = latest_snapshot(roster, "vintage")
    counts = ops.join_coverage(left, right, "provider_ccn")
    pct = F.when(F.col("n_left") == 0, F.lit(0.0)).otherwise(100.0 * F.col("n_matched") / F.col("n_left"))
    return counts.select(
        charges.select(F.max("release_year")).scalar().cast("string").alias("release_year"),
        roster.select(F.max("vintage")).scalar().alias("vintage"),
        F.col("n_left").cast("long").alias("n_left"),
        F.col("n_right").cast("long").alias("n_right"),
        F.col("n_matched").cast("long").alias("n_matched"),
        F.col("n_left_only").cast("long").alias("n_left_only"),
        F.col("n_right_only").cast("long").alias("n_right_only"),
        pct.alias("pct_matched"),
        (pct < LOW_MATCH_PCT).alias("low_match"),
    )
