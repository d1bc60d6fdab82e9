"""Operational and analytical reports over the staged and built tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwise.functions import ccn, safe_ratio
from snapwise.operators.lookup import bounded_broadcast
from snapwise.operators.ntile import ntile_buckets, numbered
from snapwise.operators.releases import next_label_of, position_of, release_labels, with_position
from snapwise.operators.runs import validity_intervals
from snapwise.operators.snapshot import latest_snapshot
from snapwise.plans.intermediate import weighted_sum
from snapwise.plans.marts import QUARTILE_TIEBREAK
from snapwise.session import checkpoint_root
from snapwise.sources.raw import RAW_PROVIDER_TABLES, RAW_SNAPSHOT_TABLES, RawTables

DAY_MICROS = 86_400 * 1_000_000


def suppression_rates(int_quality: DataFrame) -> DataFrame:
    """Per release and domain: rows, suppressed values and missing scores."""
    agg = int_quality.groupBy("vintage", "measure_domain").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_suppressed").alias("n_suppressed"),
        F.count_if(F.col("score").isNull()).alias("n_null_score"),
    )
    return agg.withColumn("suppressed_share", F.col("n_suppressed") / F.col("n_rows"))


def drg_weighted_charges(charges: DataFrame) -> DataFrame:
    """Discharge-weighted charges and payments per billing group and year."""
    agg = charges.groupBy("release_year", "drg_code").agg(
        F.count_distinct("provider_ccn").alias("n_providers"),
        F.sum("discharges").alias("total_discharges"),
        weighted_sum("discharges", "avg_submitted_charge").alias("_charge"),
        weighted_sum("discharges", "avg_medicare_payment").alias("_payment"),
        F.avg("avg_submitted_charge").alias("unweighted_avg_charge"),
    )
    return agg.select(
        "release_year",
        "drg_code",
        "n_providers",
        "total_discharges",
        safe_ratio("_charge", "total_discharges").alias("weighted_avg_charge"),
        safe_ratio("_payment", "total_discharges").alias("weighted_avg_medicare_payment"),
        "unweighted_avg_charge",
    )


def provider_charge_trend(costs: DataFrame) -> DataFrame:
    """Year-over-year change of each provider's weighted average charge."""
    w = Window.partitionBy("provider_ccn").orderBy("release_year")
    prev = F.lag("weighted_avg_charge").over(w)
    out = costs.select(
        "provider_ccn",
        "release_year",
        "weighted_avg_charge",
        F.lag("release_year").over(w).alias("prev_year"),
        prev.alias("prev_weighted_avg_charge"),
    )
    cur, old = F.col("weighted_avg_charge"), F.col("prev_weighted_avg_charge")
    change = F.when(cur.isNotNull() & old.isNotNull() & (old != 0), 100 * (cur - old) / old)
    return out.withColumn("pct_change", change)


def measure_benchmarks(int_quality: DataFrame) -> DataFrame:
    """Exact score distribution per measure and release.

    Rows are numbered in score order over ranges, so no task holds a whole
    measure; each percentile interpolates between the two rows around it.
    """
    keys = ["measure_domain", "measure_id", "vintage"]
    scored = int_quality.where(F.col("score").isNotNull()).select(*keys, "score", "provider_ccn")
    placed = numbered(scored, ["score", "provider_ccn"], keys)
    at = {name: share * (F.col("_total") - 1) for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))}

    def score_at(place: Column) -> Column:
        return F.max(F.when(F.col("_position") == place, F.col("score")))

    agg = placed.groupBy(*keys, "_total").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        *[score_at(F.floor(place)).alias(f"_{name}_low") for name, place in at.items()],
        *[score_at(F.ceil(place)).alias(f"_{name}_high") for name, place in at.items()],
    )

    def between(name: str) -> Column:
        low, high = F.col(f"_{name}_low"), F.col(f"_{name}_high")
        return (low + (at[name] - F.floor(at[name])) * (high - low)).alias(name)

    return agg.select(*keys, "n_scored", "min_score", "max_score", "mean_score", *map(between, at))


def measure_percentile_ranks(int_quality: DataFrame) -> DataFrame:
    """Percentile rank of every newest-release score within its measure.

    Rows are numbered in score order over ranges, so no task holds a whole
    measure. The first place of a score counts the lower ones, and is joined
    back to the rows on (measure, score).
    """
    keys = ["measure_domain", "measure_id"]
    columns = ["quality_measure_key", "provider_ccn", *keys, "score"]
    rows = latest_snapshot(int_quality, "vintage").where(F.col("score").isNotNull()).select(*columns)
    placed = numbered(rows, ["score", "provider_ccn"], keys)
    lower = placed.groupBy(*keys, "score").agg(F.min("_position").alias("_lower"))
    pct = F.when(F.col("_total") == 1, F.lit(0.0)).otherwise(F.col("_lower") / (F.col("_total") - 1))
    return placed.join(lower, keys + ["score"]).select(*columns, pct.alias("pct_rank"))


def safety_net_payment_ratio(costs: DataFrame, dim: DataFrame) -> DataFrame:
    """Pooled payment-to-charge ratio per year, safety-net against others."""
    pairs = costs.join(dim.select("provider_ccn", "is_safety_net"), "provider_ccn")
    both = F.col("total_medicare_payment").isNotNull() & F.col("total_submitted_charges").isNotNull()
    pay = F.sum(F.when(both, F.col("total_medicare_payment")))
    charge = F.sum(F.when(both, F.col("total_submitted_charges")))
    return pairs.groupBy("release_year", "is_safety_net").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when(charge != 0, pay / charge).alias("pooled_ratio"),
        F.count_if(F.col("payment_to_charge_ratio") > 1).alias("n_above_one"),
    )


def charge_quartile_transitions(costs: DataFrame, dim: DataFrame) -> DataFrame:
    """Moves between charge quartiles from one release year to the next.

    Quartiles are assigned per year with the distributed NTILE; pairs are
    counted from per (year, provider, quartile) counts, so repeated rows
    multiply without being joined row by row.
    """
    pairs = costs.join(
        dim.select("provider_ccn", *[c for c in QUARTILE_TIEBREAK if c != "provider_ccn"]), "provider_ccn"
    )
    ranked = ntile_buckets(
        pairs, 4, "weighted_avg_charge", QUARTILE_TIEBREAK, "quartile", partition_by=["release_year"]
    )
    counted = ranked.groupBy("release_year", "provider_ccn", "quartile").agg(F.count(F.lit(1)).alias("_n"))
    numbered, _ = with_position(counted, "release_year")
    a = numbered.select(
        F.col("_idx").alias("_i"),
        F.col("release_year").alias("from_year"),
        "provider_ccn",
        F.col("quartile").alias("from_quartile"),
        F.col("_n").alias("_na"),
    )
    b = numbered.select(
        (F.col("_idx") - 1).alias("_i"),
        F.col("release_year").alias("to_year"),
        "provider_ccn",
        F.col("quartile").alias("to_quartile"),
        F.col("_n").alias("_nb"),
    )
    return (
        a.join(b, ["_i", "provider_ccn"])
        .groupBy("from_year", "to_year", "from_quartile", "to_quartile")
        .agg(F.sum(F.col("_na") * F.col("_nb")).alias("n_providers"))
    )


def compared_to_national_distribution(int_quality: DataFrame) -> DataFrame:
    """Share of rows in each comparison-to-national category per release and domain."""
    counts = int_quality.groupBy("vintage", "measure_domain", "compared_to_national").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy("vintage", "measure_domain"))
    return counts.withColumn("share", F.col("n_rows") / total)


def estimate_interval_violations(int_quality: DataFrame) -> DataFrame:
    """Scores outside their own confidence interval, or swapped bounds."""
    s, lo, hi = F.col("score"), F.col("lower_estimate"), F.col("higher_estimate")
    bad = s.isNotNull() & lo.isNotNull() & hi.isNotNull() & ((s < lo) | (s > hi))
    return int_quality.where(bad).select(
        "quality_measure_key",
        "provider_ccn",
        "measure_id",
        "vintage",
        "score",
        "lower_estimate",
        "higher_estimate",
        (lo > hi).alias("swapped"),
    )


def survey_coverage_by_vintage(hcahps: DataFrame) -> DataFrame:
    """Per release: survey rows, providers, items and the busiest provider.

    Rows are counted per (release, provider) first; the busiest provider is
    the smallest ``(-rows, id)`` of those counts, so no group is ever
    collected.
    """
    per_provider = hcahps.groupBy("vintage", "provider_ccn").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_provider.groupBy("vintage").agg(
        F.sum("_n").alias("n_rows"),
        F.count("provider_ccn").alias("n_providers"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("provider_ccn").alias("id"))).alias("_top"),
    )
    items = hcahps.groupBy("vintage").agg(F.count_distinct("measure_id").alias("n_items"))
    return summary.join(items, "vintage").select(
        "vintage",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_providers").cast("long").alias("n_providers"),
        F.col("n_items").cast("long").alias("n_items"),
        F.col("_top.id").alias("top_provider"),
        (-F.col("_top.neg")).cast("long").alias("top_rows"),
        (-F.col("_top.neg") / F.col("n_rows")).alias("top_share"),
    )


def late_arrival_summary(raw: RawTables) -> DataFrame:
    """Per snapshot table and release, rows loaded after the next release.

    A release's boundary is 00:00 UTC of the next greater release label in
    the same table; the per-table release list is a handful of rows that is
    broadcast to the scan.
    """
    parts = []
    for table in RAW_SNAPSHOT_TABLES:
        df = raw.read(table).select("vintage", "loaded_at")
        labels = release_labels(df, "vintage")
        if labels is not None:
            bounded = df.withColumn("_next", next_label_of("vintage", labels))
        else:
            nexts = df.select("vintage").distinct().select(
                "vintage", F.lead("vintage").over(Window.orderBy("vintage")).alias("_next")
            )
            bounded = df.join(nexts, "vintage")
        bounded = bounded.withColumn(
            "_late_from", F.unix_date(F.try_to_date("_next", "yyyy-MM-dd")).cast("long") * DAY_MICROS
        ).withColumn("_start", F.unix_date(F.try_to_date("vintage", "yyyy-MM-dd")).cast("long") * DAY_MICROS)
        loaded = F.unix_micros("loaded_at")
        agg = (
            bounded.groupBy("vintage")
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("_late_from").isNotNull() & (loaded >= F.col("_late_from"))).alias("n_late"),
                F.floor((F.max(loaded) - F.min("_start")) / DAY_MICROS).alias("max_delay_days"),
            )
        )
        parts.append(
            agg.select(
                F.lit(table).alias("table_name"),
                "vintage",
                "n_rows",
                "n_late",
                F.col("max_delay_days").cast("long").alias("max_delay_days"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def measure_retirement_drift(hcahps: DataFrame) -> DataFrame:
    """Survey items per release: rows, providers, first and last release, retired."""
    per = hcahps.groupBy("measure_id", "vintage").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("provider_ccn").alias("n_providers")
    )
    w = Window.partitionBy("measure_id")
    newest = hcahps.select(F.max("vintage")).scalar()
    return per.select(
        "measure_id",
        "vintage",
        "n_rows",
        "n_providers",
        F.min("vintage").over(w).alias("first_vintage"),
        F.max("vintage").over(w).alias("last_vintage"),
    ).withColumn("is_retired", F.col("last_vintage") < newest)


def footnote_definition_changes(footnotes: DataFrame) -> DataFrame:
    """Codes whose set of definitions differs between adjacent releases."""
    sets = footnotes.groupBy("footnote_code", "vintage").agg(
        F.array_sort(F.collect_set("footnote_text")).alias("_texts")
    )
    numbered, _ = with_position(sets, "vintage")
    old = numbered.select(
        "footnote_code", F.col("_idx").alias("_i"), F.col("vintage").alias("from_vintage"), F.col("_texts").alias("old_texts")
    )
    new = numbered.select(
        "footnote_code",
        (F.col("_idx") - 1).alias("_i"),
        F.col("vintage").alias("to_vintage"),
        F.col("_texts").alias("new_texts"),
    )
    return (
        old.join(new, ["footnote_code", "_i"])
        .where(F.col("old_texts") != F.col("new_texts"))
        .select("footnote_code", "from_vintage", "to_vintage", "old_texts", "new_texts")
    )


TRACKED_ATTRIBUTES = [
    "provider_name",
    "city",
    "state",
    "zip_code",
    "county",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "overall_star_rating",
]


def provider_attribute_history(stg_provider: DataFrame) -> DataFrame:
    """Versioned provider history: one validity interval per attribute combination."""
    return validity_intervals(
        stg_provider, ["provider_ccn", *TRACKED_ATTRIBUTES], "vintage", "vintage_date"
    )


MEASURE_KEYS = ["provider_ccn", "measure_domain", "measure_id"]


def release_means(int_quality: DataFrame) -> DataFrame:
    """Mean score per provider, measure and release, over scored rows only.

    Partial aggregation runs before the shuffle, so a provider holding many
    rows sends at most one partial row per release from each task.
    """
    return (
        int_quality.where(F.col("score").isNotNull())
        .groupBy(*MEASURE_KEYS, "vintage")
        .agg(F.avg("score").alias("mean_score"))
    )


def quality_trend_by_provider(int_quality: DataFrame) -> DataFrame:
    """Change of each provider's mean score from the previous scored release."""
    keys = MEASURE_KEYS
    means = release_means(int_quality)
    w = Window.partitionBy(*keys).orderBy("vintage")
    out = means.select(
        *keys,
        "vintage",
        "mean_score",
        F.lag("vintage").over(w).alias("prev_vintage"),
        F.lag("mean_score").over(w).alias("prev_score"),
    )
    return out.withColumn("delta", F.col("mean_score") - F.col("prev_score"))


def approx_distinct_providers(raw: RawTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct providers per raw table and release."""
    parts = [
        raw.read(t)
        .where(F.col("facility_id").isNotNull())
        .groupBy("vintage")
        .agg(F.approx_count_distinct(ccn("facility_id"), rsd).cast("double").alias("approx_providers"))
        .select(F.lit(t).alias("table_name"), "vintage", "approx_providers")
        for t in RAW_PROVIDER_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_score_quantiles(int_quality: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile score per measure and release."""
    agg = (
        int_quality.where(F.col("score").isNotNull())
        .groupBy("measure_domain", "measure_id", "vintage")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy).alias("_p"),
        )
    )
    return agg.select(
        "measure_domain",
        "measure_id",
        "vintage",
        "n_scored",
        F.col("_p")[0].alias("p10"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p90"),
    )


def approx_charge_quartile_bounds(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate charge values at the mart's quartile boundaries."""
    charge = F.col("weighted_avg_charge")
    agg = mart.where(charge.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("weighted_avg_charge", [0.25, 0.5, 0.75], accuracy).alias("_p"),
    )
    return agg.select(
        "n", F.col("_p")[0].alias("cut_25"), F.col("_p")[1].alias("cut_50"), F.col("_p")[2].alias("cut_75")
    )


REGRESSION_OUTCOMES = [
    "avg_readmission_rate",
    "avg_mortality_rate",
    "overall_star_rating",
    "medicare_spending_ratio",
    "patient_experience_stars",
]


def charge_quality_regression(mart: DataFrame) -> DataFrame:
    """Least-squares fit of each outcome on the log of the weighted charge.

    All five fits come from one aggregate pass of moment statistics
    (``var_pop``, ``covar_pop``, ``corr``), which merge exactly across tasks.
    """
    rows = mart.where(F.col("weighted_avg_charge") > 0).withColumn("_x", F.log("weighted_avg_charge"))
    aggs = []
    for i, y in enumerate(REGRESSION_OUTCOMES):
        yv = F.col(y).cast("double")
        x = F.when(yv.isNotNull(), F.col("_x"))
        aggs += [
            F.count(yv).alias(f"n{i}"),
            F.avg(x).alias(f"mx{i}"),
            F.avg(yv).alias(f"my{i}"),
            F.var_pop(x).alias(f"vx{i}"),
            F.var_pop(yv).alias(f"vy{i}"),
            F.covar_pop(x, yv).alias(f"cxy{i}"),
        ]
    wide = rows.agg(*aggs)
    fits = []
    for i, y in enumerate(REGRESSION_OUTCOMES):
        n, mx, my = F.col(f"n{i}"), F.col(f"mx{i}"), F.col(f"my{i}")
        vx, vy, cxy = F.col(f"vx{i}"), F.col(f"vy{i}"), F.col(f"cxy{i}")
        fit_ok = (n >= 2) & (vx > 0)
        slope = F.when(fit_ok, cxy / vx)
        corr = F.when(fit_ok & (vy > 0), cxy / F.sqrt(vx * vy))
        fits.append(
            F.struct(
                F.lit(y).alias("outcome"),
                n.cast("long").alias("n"),
                F.when(fit_ok, my - slope * mx).alias("intercept"),
                slope.alias("slope"),
                F.when(fit_ok & (vy > 0), cxy * cxy / (vx * vy)).alias("r_squared"),
                corr.alias("correlation"),
            )
        )
    return wide.select(F.explode(F.array(*fits)).alias("f")).select("f.*")


def footnote_usage_by_release(fact: DataFrame) -> DataFrame:
    """Per release and footnote code, how many measure values cite it.

    Shows which missing-data reasons dominate each release: rows citing the
    code (as written, so multi-code cells count as their own code), how many
    of them are suppressed, how many providers they cover, and the code's
    definition in that release (NULL when the crosswalk lacks it; a code
    with two definitions appears once per definition).
    """
    cited = fact.where(F.col("footnote_code").isNotNull())
    return cited.groupBy("vintage", "footnote_code", "footnote_text").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_suppressed").alias("n_suppressed"),
        F.count_distinct("provider_ccn").alias("n_providers"),
    )


PEER_METRICS = ["weighted_avg_charge", "overall_star_rating", "avg_readmission_rate", "avg_mortality_rate"]


def provider_peer_comparison(mart: DataFrame) -> DataFrame:
    """Each mart provider against peers in the same state and charge quartile.

    Peer means are aggregated per (state, quartile) and joined back, so a
    large state is reduced inside each task instead of being windowed in one.
    Differences are the provider's value minus the peer mean (NULL when
    either is missing); ``n_peers`` counts the group's rows.
    """
    keys = ["state", "charge_quartile"]
    peers = mart.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_peers"),
        *[F.avg(m).alias(f"peer_{m}") for m in PEER_METRICS],
    )
    # NULL states and quartiles are peers of each other, as in the grouping.
    joined = mart.join(peers, [mart[k].eqNullSafe(peers[k]) for k in keys], "left").drop(
        *[peers[k] for k in keys]
    )
    return joined.select(
        "provider_ccn",
        "state",
        "charge_quartile",
        "n_peers",
        *[F.col(f"peer_{m}") for m in PEER_METRICS],
        *[(F.col(m) - F.col(f"peer_{m}")).alias(f"diff_{m}") for m in PEER_METRICS],
    )


def provider_quality_volatility(int_quality: DataFrame) -> DataFrame:
    """How much each provider's score on each measure moves across releases.

    Flags unstable reporting: per provider and measure, the number of scored
    releases, the first and last of them, and the lowest, highest, mean and
    sample standard deviation of the per-release mean scores.
    ``score_range`` is highest minus lowest; ``relative_spread`` is the
    standard deviation over the absolute mean (NULL for one release or a
    zero mean). Both steps are ordinary aggregates, so a provider with a
    large share of the rows is reduced map-side before each shuffle. With a
    bounded number of releases, first and last are taken over the release's
    integer position, which keeps the second step a hash aggregate.
    """
    means = release_means(int_quality)
    # Labels of every release in the input (a superset of the scored ones).
    labels = release_labels(int_quality, "vintage")
    if labels is not None:
        means = means.withColumn("_idx", position_of("vintage", labels))
        label_at = F.array(*[F.lit(v) for v in labels])
        first = F.min("_idx").alias("_first")
        last = F.max("_idx").alias("_last")
    else:
        first = F.min("vintage").alias("first_vintage")
        last = F.max("vintage").alias("last_vintage")
    out = means.groupBy(*MEASURE_KEYS).agg(
        F.count(F.lit(1)).alias("n_releases"),
        first,
        last,
        F.min("mean_score").alias("min_score"),
        F.max("mean_score").alias("max_score"),
        F.avg("mean_score").alias("mean_score"),
        F.stddev_samp("mean_score").alias("stddev_score"),
    )
    if labels is not None:
        out = out.withColumn("first_vintage", F.get(label_at, F.col("_first"))).withColumn(
            "last_vintage", F.get(label_at, F.col("_last"))
        )
    return out.select(
        *MEASURE_KEYS,
        "n_releases",
        "first_vintage",
        "last_vintage",
        "min_score",
        "max_score",
        (F.col("max_score") - F.col("min_score")).alias("score_range"),
        "mean_score",
        "stddev_score",
        F.when(F.col("mean_score") != 0, F.col("stddev_score") / F.abs(F.col("mean_score"))).alias(
            "relative_spread"
        ),
    )


def state_measure_coverage(stg_provider: DataFrame, int_quality: DataFrame) -> DataFrame:
    """Share of each state's roster with scored measures, per release and domain.

    Shows where quality data is thin: for every state and release, the
    roster's distinct providers (``n_roster``), and per measure domain how
    many of them have at least one scored value in that release
    (``n_scored``) and the share (``coverage``), 0 where none has. Domains are
    those the release reports anywhere; providers scored but absent from the
    release's roster are not counted. A provider listed under two states in
    one release counts in both. Both sides are reduced to distinct provider
    and release rows before the join, so a provider with many measure rows is
    collapsed map-side.
    """
    roster = stg_provider.where(F.col("provider_ccn").isNotNull()).select("provider_ccn", "state", "vintage").distinct()
    sizes = roster.groupBy("state", "vintage").agg(F.count(F.lit(1)).alias("n_roster"))
    scored = (
        int_quality.where(F.col("score").isNotNull())
        .select("provider_ccn", "measure_domain", "vintage")
        .distinct()
    )
    covered = (
        roster.join(scored, ["provider_ccn", "vintage"])
        .groupBy("state", "vintage", "measure_domain")
        .agg(F.count(F.lit(1)).alias("n_scored"))
    )
    domains = int_quality.select("vintage", "measure_domain").distinct()
    places = sizes.join(domains, "vintage")
    same = [places[c].eqNullSafe(covered[c]) for c in ("state", "vintage", "measure_domain")]
    joined = places.join(covered, same, "left").select(
        *[places[c] for c in places.columns], F.coalesce("n_scored", F.lit(0).cast("long")).alias("n_scored")
    )
    return joined.select(
        "state",
        "vintage",
        "measure_domain",
        "n_roster",
        "n_scored",
        (F.col("n_scored") / F.col("n_roster")).alias("coverage"),
    )


# Scale factor that makes the median absolute deviation comparable with a
# standard deviation under normality (Iglewicz and Hoaglin's modified z-score).
MAD_SCALE = 0.6745
# Modified z-scores above this mark a provider as a charge outlier.
OUTLIER_Z = 3.5


def drg_charge_outliers(
    charges: DataFrame, threshold: float = OUTLIER_Z, accuracy: int = 10_000
) -> DataFrame:
    """Providers whose average charge for a DRG is far above that DRG's norm.

    Per release year and DRG, each provider's discharge-weighted average
    charge is compared with the median over the DRG's providers through the
    modified z-score ``0.6745 * (charge - median) / MAD`` (MAD: median
    absolute deviation). Rows above ``threshold`` are returned; a DRG whose
    MAD is 0 flags nobody. Medians are Spark's approximate percentile
    (lower median, rank error at most ``1 / accuracy`` of the group), which
    is a bounded, mergeable sketch: a DRG holding a large share of the rows
    is summarised inside each task, never gathered into one. The per-DRG
    statistics are joined back as a size-checked broadcast, so the provider
    rows are not reshuffled by DRG.
    """
    keys = ["release_year", "drg_code"]
    checkpoint_root(charges.sparkSession)
    per_provider = (
        charges.where(F.col("avg_submitted_charge").isNotNull() & F.col("drg_code").isNotNull())
        .groupBy(*keys, "provider_ccn")
        .agg(
            weighted_sum("discharges", "avg_submitted_charge").alias("_charge"),
            F.sum("discharges").alias("_discharges"),
        )
        .select(*keys, "provider_ccn", (F.col("_charge") / F.col("_discharges")).alias("weighted_avg_charge"))
        .checkpoint(eager=True)
    )
    medians = per_provider.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_providers"),
        F.percentile_approx("weighted_avg_charge", 0.5, accuracy).alias("median_charge"),
    )
    with_median = per_provider.join(bounded_broadcast(medians), keys)
    spread = with_median.groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("weighted_avg_charge") - F.col("median_charge")), 0.5, accuracy).alias(
            "mad_charge"
        )
    )
    scored = with_median.join(bounded_broadcast(spread), keys).withColumn(
        "robust_z",
        F.when(
            F.col("mad_charge") > 0,
            F.lit(MAD_SCALE) * (F.col("weighted_avg_charge") - F.col("median_charge")) / F.col("mad_charge"),
        ),
    )
    return scored.where(F.col("robust_z") > threshold).select(
        *keys,
        "provider_ccn",
        "weighted_avg_charge",
        "median_charge",
        "mad_charge",
        "robust_z",
        "n_providers",
    )


def ownership_quality_gap(mart: DataFrame) -> DataFrame:
    """Cost and outcomes per hospital ownership type within each charge quartile.

    Shows whether ownership explains the cost-quality pattern: per ownership
    type (spellings that differ in case or spacing are one type, NULL its own) and charge quartile, the number of
    hospitals and the means of weighted charge, star rating, readmission
    and mortality (NULL values are left out of each mean). The mart has one
    row per provider, so this is one partially aggregated pass.
    """
    spelling = F.initcap(F.trim(F.regexp_replace("hospital_ownership", r"\s+", " "))).alias("hospital_ownership")
    return mart.groupBy(spelling, "charge_quartile").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.avg("weighted_avg_charge").alias("avg_charge"),
        F.avg("overall_star_rating").alias("avg_stars"),
        F.avg("avg_readmission_rate").alias("avg_readmission"),
        F.avg("avg_mortality_rate").alias("avg_mortality"),
    )
