"""Comparisons that look for other explanations of the cost-quality finding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwise.operators.ntile import ntile_buckets
from snapwise.plans.marts import release_quality


def billing_group(code: str) -> Column:
    """A billing group's code, with zeros filled up to three characters."""
    return F.when(F.length(code) < 3, F.lpad(code, 3, "0")).otherwise(F.col(code))


def charge_rise_decomposition(charges: DataFrame) -> DataFrame:
    """Split each provider's change in average charge into dearer stays and costlier billing groups.

    ``price_ratio`` compares the billing groups of both years at the earlier
    year's discharges, so only prices differ; ``mix_ratio`` is what remains.
    Each provider's years and groups are windows over its summed rows, which are
    as many as there are billing groups and years.
    """
    per_group = (
        charges.where("release_year is not null and drg_code is not null and avg_submitted_charge is not null")
        .groupBy("provider_ccn", "release_year", billing_group("drg_code").alias("drg"))
        .agg(F.sum(F.col("discharges") * F.col("avg_submitted_charge")).alias("billed"), F.sum("discharges").alias("stays"))
    )
    years = Window.partitionBy("provider_ccn").orderBy("release_year")
    group = Window.partitionBy("provider_ccn", "drg").orderBy("release_year")
    # A group counts as common only if it was billed in the year before, not in an earlier one.
    prev_year = F.max("release_year").over(years.rangeBetween(Window.unboundedPreceding, -1))
    paired = per_group.withColumn("prev_year", prev_year).withColumn("common", F.lag("release_year").over(group) == F.col("prev_year"))
    paired = paired.withColumns({"prev_stays": F.lag("stays").over(group), "prev_billed": F.lag("billed").over(group)})

    at_new_prices = F.sum(F.when(F.col("common"), F.col("prev_stays") * F.col("billed") / F.col("stays")))
    at_old_prices = F.sum(F.when(F.col("common"), F.col("prev_billed")))
    per_year = paired.groupBy("provider_ccn", "release_year", "prev_year").agg(
        (F.sum("billed") / F.sum("stays")).alias("charge"),
        F.count_if("common").alias("n_common_groups"),
        F.try_divide(at_new_prices, at_old_prices).alias("price_ratio"),
    )
    ratio = F.try_divide(F.col("charge"), F.lag("charge").over(years))
    return per_year.withColumn("charge_ratio", ratio).where("prev_year is not null").select(
        "provider_ccn", "release_year", "prev_year", "charge_ratio", "n_common_groups", "price_ratio",
        F.try_divide("charge_ratio", "price_ratio").alias("mix_ratio"),
    )


PERIOD_OUTCOMES = ("avg_readmission_rate", "avg_mortality_rate", "medicare_spending_ratio")


def findings_by_measurement_period(int_quality: DataFrame, costs: DataFrame) -> DataFrame:
    """Outcomes per quartile of what providers charged in the years in which the outcome was measured."""
    period = F.struct("measurement_start", "measurement_end")
    measured = int_quality.where("score is not null and measurement_start <= measurement_end")
    values = release_quality(measured.withColumn("vintage", period)).select("provider_ccn", "vintage.*", *PERIOD_OUTCOMES)
    during = F.col("release_year").between(F.year("measurement_start"), F.year("measurement_end"))
    charged = (
        values.join(costs.select("provider_ccn", "release_year", "total_submitted_charges", "total_discharges"), "provider_ccn")
        .where(during)
        .groupBy("provider_ccn", "measurement_start", "measurement_end", *PERIOD_OUTCOMES)
        .agg(F.try_divide(F.sum("total_submitted_charges"), F.sum("total_discharges")).alias("period_charge"))
        .where("period_charge is not null")
    )
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(c).alias("value")) for c in PERIOD_OUTCOMES]))
    rows = charged.select("provider_ccn", "measurement_start", "measurement_end", "period_charge", each).where("value is not null")
    keys = ["outcome", "measurement_start", "measurement_end"]
    ranked = ntile_buckets(rows, 4, "period_charge", ["provider_ccn"], "charge_quartile", keys)
    return ranked.groupBy(*keys, "charge_quartile").agg(
        F.count(F.lit(1)).alias("hospitals"), F.avg("period_charge").alias("avg_charge"), F.avg("value").alias("avg_value")
    )


MATCHED_OUTCOMES = (
    "overall_star_rating",
    "patient_experience_stars",
    "avg_readmission_rate",
    "avg_mortality_rate",
    "medicare_spending_ratio",
)


def matched_quartile_comparison(mart: DataFrame) -> DataFrame:
    """Outcomes of the dearest quartile against the cheapest hospitals of the same kind and nearest size.

    Hospitals are first summed per kind and number of discharges. The windows
    that look for the nearest size thus read one row per number, however many
    hospitals share it.
    """
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(c).cast("double").alias("value")) for c in MATCHED_OUTCOMES]))
    rows = mart.where("charge_quartile in (1, 4)").select(
        "charge_quartile", "is_safety_net", F.lower("hospital_type").alias("kind"), F.col("total_discharges").alias("size"), each
    )

    def total(quartile: int) -> Column:
        value = F.when(F.col("charge_quartile") == quartile, F.col("value"))
        return F.struct(F.count(value).alias("n"), F.coalesce(F.sum(value), F.lit(0.0)).alias("total"))

    sizes = rows.where("value is not null").groupBy("outcome", "is_safety_net", "kind", "size").agg(total(4).alias("q4"), total(1).alias("q1"))
    kind = Window.partitionBy("outcome", "is_safety_net", "kind")
    partner = F.when(F.col("q1.n") > 0, F.struct("size", "q1.n", "q1.total"))
    sizes = sizes.withColumns({
        "below": F.last(partner, ignorenulls=True).over(kind.orderBy(F.col("size").asc()).rowsBetween(Window.unboundedPreceding, 0)),
        "above": F.last(partner, ignorenulls=True).over(kind.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, 0)),
    })
    down, up = F.col("size") - F.col("below.size"), F.col("above.size") - F.col("size")
    # Of two sizes equally near, all hospitals of both are partners.
    near = F.when(down < up, F.col("below")).when(up < down, F.col("above")).when(
        down == up,
        F.struct(F.col("size"), (F.col("below.n") + F.col("above.n")).alias("n"), (F.col("below.total") + F.col("above.total")).alias("total")),
    ).otherwise(F.coalesce("below", "above"))
    matched = F.col("near").isNotNull()
    found = sizes.withColumn("near", near).groupBy("outcome").agg(
        F.sum(F.when(matched, F.col("q4.n")).otherwise(0)).alias("n_matched"),
        F.sum(F.when(matched, 0).otherwise(F.col("q4.n"))).alias("n_unmatched"),
        F.sum(F.when(matched, F.col("q4.total"))).alias("q4"),
        F.sum(F.when(matched, F.col("q4.n") * F.col("near.total") / F.col("near.n"))).alias("partners"),
        F.try_divide(F.sum("q1.total"), F.sum("q1.n")).alias("q1_mean"),
    )
    names = mart.sparkSession.createDataFrame([(c,) for c in MATCHED_OUTCOMES], "outcome string")
    return names.join(found, "outcome", "left").select(
        "outcome",
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        F.coalesce("n_unmatched", F.lit(0)).cast("long").alias("n_unmatched"),
        F.try_divide("q4", "n_matched").alias("q4_mean"),
        F.try_divide("partners", "n_matched").alias("partner_mean"),
        "q1_mean",
    )
