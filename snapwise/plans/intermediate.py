"""Intermediate results: the long quality-measure table and provider costs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.functions import is_suppressed, safe_ratio, surrogate_key

QUALITY_COLUMNS = [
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
    "patients_returned",
    "footnote_code",
    "is_suppressed",
    "measurement_start",
    "measurement_end",
    "vintage_date",
    "vintage",
]


def union_conformed(frames: list[DataFrame]) -> DataFrame:
    """Concatenate same-shaped tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def with_quality_key(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the hash key (provider, measure, release) and the suppression flag."""
    return staged.select(
        surrogate_key("provider_ccn", "measure_id", "vintage").alias("quality_measure_key"),
        *[F.col(c) for c in QUALITY_COLUMNS[1:12]],
        is_suppressed("score", "footnote_code").alias("is_suppressed"),
        *[F.col(c) for c in QUALITY_COLUMNS[13:]],
        *[F.col(c) for c in keep],
    )


def int_quality_measures(staged_measures: list[DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Union the four staged measure sources (never the survey)."""
    return with_quality_key(union_conformed(staged_measures), keep)


def weighted_sum(weight: str, value: str):
    """Sum of weight * value over rows whose value is present."""
    return F.sum(F.when(F.col(value).isNotNull(), F.col(weight) * F.col(value)))


def int_provider_costs(charges: DataFrame) -> DataFrame:
    """Discharge-weighted charges and payments per provider and year.

    A row with a missing amount leaves that amount's weighted sum but its
    discharges still count in ``total_discharges``; this keeps the figures
    comparable with the published roll-up.
    """
    agg = charges.groupBy("provider_ccn", "release_year").agg(
        F.count_distinct("drg_code").alias("drg_count"),
        F.sum("discharges").alias("total_discharges"),
        weighted_sum("discharges", "avg_submitted_charge").alias("total_submitted_charges"),
        weighted_sum("discharges", "avg_medicare_payment").alias("total_medicare_payment"),
        weighted_sum("discharges", "avg_total_payment").alias("total_payment"),
        F.avg("avg_submitted_charge").alias("unweighted_avg_charge"),
    )
    return agg.select(
        "provider_ccn",
        "release_year",
        "drg_count",
        "total_discharges",
        F.col("total_submitted_charges").cast("double").alias("total_submitted_charges"),
        F.col("total_medicare_payment").cast("double").alias("total_medicare_payment"),
        F.col("total_payment").cast("double").alias("total_payment"),
        safe_ratio("total_submitted_charges", "total_discharges").alias("weighted_avg_charge"),
        safe_ratio("total_medicare_payment", "total_discharges").alias("weighted_avg_medicare_payment"),
        safe_ratio("total_medicare_payment", "total_submitted_charges").alias("payment_to_charge_ratio"),
        "unweighted_avg_charge",
    )
