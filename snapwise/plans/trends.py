"""Reports that test the cost-quality finding over time, case mix and measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwise.functions import space_trim
from snapwise.operators.ntile import ntile_buckets
from snapwise.operators.snapshot import latest_snapshot
from snapwise.plans.marts import QUARTILE_TIEBREAK, quality_metrics, survey_metrics


def survey_item_trend_by_state(hcahps: DataFrame) -> DataFrame:
    """Change of each state's mean answer share per survey item since the release before.

    ``hcahps`` is the staged survey with the raw ``state``. Each provider counts
    once per item and release, however often it resubmits.
    """
    keys = ["state", "measure_id", "vintage"]
    per_provider = (
        hcahps.where(F.col("answer_percent").isNotNull())
        .groupBy(space_trim("state").alias("state"), "measure_id", "vintage", "provider_ccn")
        .agg(F.avg("answer_percent").alias("percent"))
    )
    means = per_provider.groupBy(*keys).agg(F.avg("percent").alias("mean_percent"))
    # One row per release: a single window over a handful of labels.
    releases = hcahps.select("vintage").distinct()
    releases = releases.withColumn("prev_vintage", F.lag("vintage").over(Window.orderBy("vintage")))
    item = Window.partitionBy("state", "measure_id").orderBy("vintage")
    follows = F.lag("vintage").over(item) == F.col("prev_vintage")
    out = means.join(releases, "vintage").withColumn(
        "prev_mean_percent", F.when(follows, F.lag("mean_percent").over(item))
    )
    change = (F.col("mean_percent") - F.col("prev_mean_percent")).alias("change")
    return out.select(*keys, "mean_percent", "prev_vintage", "prev_mean_percent", change)


def pearson(x: Column, y: Column) -> Column:
    """Correlation of pairs without NULLs; NULL where a side has one value only.

    The built-in ``corr`` divides by zero there.
    """
    varies = (F.min(x) != F.max(x)) & (F.min(y) != F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def measure_correlations(int_quality: DataFrame, hcahps: DataFrame) -> DataFrame:
    """Pearson correlation over providers of every two measures or survey stars.

    A provider's measures form one short list (as long as the measure catalogue),
    whose pairs are aggregated before they are shuffled.
    """
    scores = latest_snapshot(int_quality, "vintage").select("provider_ccn", "measure_id", F.col("score").alias("value"))
    stars = latest_snapshot(hcahps, "vintage").select(
        "provider_ccn", "measure_id", F.col("star_rating").cast("double").alias("value")
    )
    means = (
        scores.unionByName(stars)
        .where(F.col("value").isNotNull())
        .groupBy("provider_ccn", F.upper("measure_id").alias("measure"))
        .agg(F.avg("value").alias("value"))
    )
    held = means.groupBy("provider_ccn").agg(F.array_sort(F.collect_list(F.struct("measure", "value"))).alias("held"))
    firsts = held.select("held", F.posexplode("held").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("held", F.col("at") + 2, F.size("held"))).alias("b")).select(
        F.col("a.measure").alias("measure_a"), F.col("b.measure").alias("measure_b"),
        F.col("a.value").alias("x"), F.col("b.value").alias("y"),
    )
    return pairs.groupBy("measure_a", "measure_b").agg(
        F.count(F.lit(1)).alias("n_providers"), pearson(F.col("x"), F.col("y")).alias("correlation")
    ).where("n_providers > 1")


OUTCOMES = (
    "avg_readmission_rate",
    "avg_mortality_rate",
    "medicare_spending_ratio",
    "patient_experience_stars",
    "overall_star_rating",
)


def charge_growth_vs_quality_change(costs: DataFrame, fact: DataFrame, hcahps: DataFrame, roster: DataFrame) -> DataFrame:
    """Whether providers that raised charges most improved most.

    Per outcome, its change from the first to the last release against the log
    growth of the provider's weighted charge from the first to the last year.
    """

    def ends(df: DataFrame, label: str) -> tuple:
        return tuple(df.agg(F.min(label), F.max(label)).first())

    def stars(df: DataFrame, vintage: str | None) -> DataFrame:
        return latest_snapshot(df, "vintage", vintage).groupBy("provider_ccn").agg(
            F.avg("overall_star_rating").alias("overall_star_rating")
        )

    first, last = ends(costs, "release_year")

    def charge(year: int | None) -> Column:
        return F.max(F.when((F.col("release_year") == F.lit(year)) & (F.col("weighted_avg_charge") > 0), F.col("weighted_avg_charge")))

    joined = costs.groupBy("provider_ccn").agg(F.log(charge(last) / charge(first)).alias("growth")).where("growth is not null")
    for source, metrics in ((fact, quality_metrics), (hcahps, survey_metrics), (roster, stars)):
        first, last = ends(source, "vintage")
        old, new = metrics(source, first), metrics(source, last)
        names = [c for c in new.columns if c in OUTCOMES]
        change = new.alias("new").join(old.alias("old"), "provider_ccn").select(
            "provider_ccn", *[(F.col(f"new.{c}") - F.col(f"old.{c}")).cast("double").alias(c) for c in names]
        )
        joined = joined.join(change, "provider_ccn", "left")

    def fit(c: str) -> Column:
        change, growth = F.col(c), F.when(F.col(c).isNotNull(), F.col("growth"))
        slope = F.try_divide(F.covar_pop(change, growth), F.var_pop(growth))
        return F.struct(
            F.lit(c).alias("outcome"),
            F.count(change).alias("n"),
            F.avg(change).alias("mean_change"),
            F.when(F.min(growth) != F.max(growth), slope).alias("slope"),
            pearson(change, growth).alias("correlation"),
        )

    return joined.agg(F.array(*map(fit, OUTCOMES)).alias("fits")).select(F.inline("fits"))


def case_mix_adjusted_findings(charges: DataFrame, mart: DataFrame) -> DataFrame:
    """Quality per quartile of charges relative to the national charge for the same billing groups."""
    group = F.when(F.length("drg_code") < 3, F.lpad("drg_code", 3, "0")).otherwise(F.col("drg_code"))
    billed = F.sum(F.col("discharges") * F.col("avg_submitted_charge"))
    per_group = (
        latest_snapshot(charges, "release_year")
        .where("drg_code is not null and avg_submitted_charge is not null")
        .groupBy("provider_ccn", group.alias("drg"))
        .agg(billed.alias("billed"), F.sum("discharges").alias("discharges"))
    )
    national = per_group.groupBy("drg").agg((F.sum("billed") / F.sum("discharges")).alias("national"))
    expected = F.sum(F.col("discharges") * F.col("national"))
    index = per_group.join(national, "drg").groupBy("provider_ccn").agg(
        F.when(expected != 0, F.sum("billed") / expected).alias("charge_index")
    )
    ranked = ntile_buckets(mart.join(index, "provider_ccn", "left"), 4, "charge_index", QUARTILE_TIEBREAK, "adjusted_quartile")
    return ranked.groupBy("adjusted_quartile").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.count_if(F.col("adjusted_quartile") != F.col("charge_quartile")).alias("n_moved"),
        F.avg("charge_index").alias("avg_charge_index"),
        F.avg("overall_star_rating").alias("avg_stars"),
        F.avg("avg_readmission_rate").alias("avg_readmission"),
        F.avg("avg_mortality_rate").alias("avg_mortality"),
        F.avg("medicare_spending_ratio").alias("avg_spending_ratio"),
    )


def as_figures(analysis: str, result: DataFrame) -> DataFrame:
    """One row per result row and figure, so that different analyses fit one table."""
    labels = {"is_safety_net": "boolean", "charge_quartile": "bigint", "measure_name": "string"}
    figures = [
        F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in result.columns if c not in labels
    ]
    named = [(F.col(c) if c in result.columns else F.lit(None)).cast(kind).alias(c) for c, kind in labels.items()]
    return result.select(F.lit(analysis).alias("analysis"), *named, F.inline(F.array(*figures)))
