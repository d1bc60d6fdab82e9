"""Runnable jobs: each takes a Spark session and a folder of raw tables.

Every function here reads the raw tables stored as ``<folder>/<name>.parquet``
and returns a DataFrame. Jobs whose purpose is a stored table (the marts, the
quarantine, the versioned history) write it under the session's warehouse
folder and return the table read back.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.operators.checks import WriteCounts
from snapwise.plans import (
    analyses, comparisons, delivery_check, ingest, latest_measures, mart_refresh, models, profile_store, profiles, profiling,
    quality_checks, rejections, reports, staging, trends
)
from snapwise.plans.pipeline import Pipeline
from snapwise.plans.resolved import ResolvedPipeline
from snapwise.session import warehouse_root
from snapwise.sources.delivered import CHARGES_TABLE, SNAPSHOT_FILE_TABLES
from snapwise.sources.raw import RAW_ALL_TABLES, RAW_MEASURE_TABLES, LoadedTables, RawTables, TablesAsOf
from snapwise.sources.raw_store import stored_files
from snapwise.streaming import files as files_stream
from snapwise.streaming import measures as measures_stream
from snapwise.sources.sinks import read_table, table_exists, write_table


DAY_MICROS = 86_400_000_000


def _micros(moment: datetime) -> int:
    return int(moment.replace(microsecond=0).timestamp()) * 1_000_000 + moment.microsecond


def _written(spark: SparkSession, folder: str, name: str, df: DataFrame, partition_by=()) -> DataFrame:
    path = f"{warehouse_root(spark, folder)}/{name}"
    write_table(df, path, partition_by)
    return read_table(spark, path).select(*df.columns)


# staging --------------------------------------------------------------------


def stg_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Typed provider roster, renamed columns merged, provider id normalised."""
    return Pipeline(spark, folder).stg_provider


def stg_complications_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Complications and deaths measures in the shared measure shape."""
    return Pipeline(spark, folder).stg_complications_deaths


def stg_unplanned_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission and unplanned-return measures in the shared measure shape."""
    return Pipeline(spark, folder).stg_unplanned_visits


def stg_infections(spark: SparkSession, folder: str) -> DataFrame:
    """Infection measures in the shared measure shape, absent columns padded."""
    return Pipeline(spark, folder).stg_infections


def stg_spending_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Spending-per-patient measure in the shared measure shape."""
    return Pipeline(spark, folder).stg_spending_per_patient


def stg_hcahps(spark: SparkSession, folder: str) -> DataFrame:
    """Typed patient-survey rows with their four footnotes."""
    return Pipeline(spark, folder).stg_hcahps


def stg_footnotes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct footnote definitions per release."""
    return Pipeline(spark, folder).stg_footnotes


def stg_inpatient_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Typed inpatient charges with a provider id and positive discharges."""
    return Pipeline(spark, folder).stg_inpatient_charges


# intermediate ---------------------------------------------------------------


def int_quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The four measure sources unioned, with hash key and suppression flag."""
    return Pipeline(spark, folder).int_quality_measures


def int_provider_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge-weighted costs per provider and release year."""
    return Pipeline(spark, folder).int_provider_costs


# marts ----------------------------------------------------------------------


def dim_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current provider dimension."""
    return _written(spark, folder, "dim_provider", Pipeline(spark, folder).dim_provider)


def fct_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quality fact, partitioned by release."""
    return _written(spark, folder, "fct_quality", Pipeline(spark, folder).fct_quality, ["vintage"])


def mart_cost_vs_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cost-versus-quality mart."""
    return _written(
        spark, folder, "mart_cost_vs_quality", Pipeline(spark, folder).mart_cost_vs_quality
    )


# analyses -------------------------------------------------------------------


def cost_vs_quality_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Headline finding: hospitals and mean charge and quality per quartile."""
    return analyses.cost_vs_quality_findings(Pipeline(spark, folder).mart_cost_vs_quality)


def safety_net_quality_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals, mean charge and stars per safety-net flag and quartile."""
    return analyses.safety_net_quality_gap(Pipeline(spark, folder).mart_cost_vs_quality)


def patient_experience_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Survey star items ranked by their quartile 4 minus quartile 1 gap."""
    p = Pipeline(spark, folder)
    return analyses.patient_experience_breakdown(
        p.mart_cost_vs_quality, p.stg_hcahps, p.newest.get("survey_vintage")
    )


def quartile_experience_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Survey figures per charge quartile."""
    return analyses.quartile_experience_summary(Pipeline(spark, folder).mart_cost_vs_quality)


def quartile_percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of headline metrics from quartile 1 to quartile 4."""
    return analyses.quartile_percent_change(Pipeline(spark, folder).mart_cost_vs_quality)


def state_cost_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Charge and quality summary per state."""
    return analyses.state_cost_quality_summary(Pipeline(spark, folder).mart_cost_vs_quality)


def top_charging_providers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-charging providers of each state."""
    return analyses.top_charging_providers_by_state(Pipeline(spark, folder).mart_cost_vs_quality)


# checks ---------------------------------------------------------------------


def _suite_tables(p: Pipeline) -> dict[str, DataFrame]:
    return {
        "stg_provider": p.stg_provider,
        "stg_complications_deaths": p.stg_complications_deaths,
        "stg_unplanned_visits": p.stg_unplanned_visits,
        "stg_infections": p.stg_infections,
        "stg_spending_per_patient": p.stg_spending_per_patient,
        "stg_hcahps": p.stg_hcahps,
        "stg_footnotes": p.stg_footnotes,
        "int_quality_measures": p.int_quality_measures,
        "int_provider_costs": p.int_provider_costs,
        "dim_provider": p.dim_provider,
        "fct_quality": p.fct_quality,
        "mart_cost_vs_quality": p.mart_cost_vs_quality,
    }


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 33 declared checks over freshly computed results."""
    counts = WriteCounts(quality_checks.SUITE)
    p = Pipeline(spark, folder).materialize_counted(counts)
    return quality_checks.run_suite(_suite_tables(p), counts.failures())


def _write_marts(spark: SparkSession, folder: str, p: Pipeline, under: str = "") -> WriteCounts:
    """Write the three marts, each read back by all that follows; return what the writes counted."""
    counts = WriteCounts(quality_checks.SUITE)
    p.materialize_counted(counts)
    for name, partition_by in (("dim_provider", ()), ("fct_quality", ["vintage"]), ("mart_cost_vs_quality", ())):
        setattr(p, name, _written(spark, folder, f"{under}{name}", counts.watch(name, getattr(p, name)), partition_by))
    return counts


def _build(spark: SparkSession, folder: str, p: Pipeline, under: str = "") -> DataFrame:
    """Write the three marts and check everything built."""
    counts = _write_marts(spark, folder, p, under)
    return quality_checks.run_suite(_suite_tables(p), counts.failures())


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild: write the three marts, then check everything built.

    Staging and intermediate results stay views; the marts are written
    (replacing earlier versions) and read back, so the checks and any later
    analysis see exactly the stored tables. A rerun rebuilds from scratch.
    """
    return _build(spark, folder, Pipeline(spark, folder))


def build_resolved_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse with one row per key, and compare its headline finding with the plain build's.

    The resolved marts and the results of their checks are stored under
    ``resolved``, beside the plain marts.
    """
    plain = Pipeline(spark, folder)
    _write_marts(spark, folder, plain)
    resolved = ResolvedPipeline(spark, folder).materialize("resolved_measures")
    _written(spark, folder, "resolved/quality_checks", _build(spark, folder, resolved, "resolved/"))

    def figures(p: Pipeline, name: str) -> DataFrame:
        found = trends.as_figures(name, analyses.cost_vs_quality_findings(p.mart_cost_vs_quality))
        return found.select("charge_quartile", "figure", F.col("value").alias(name))

    return figures(plain, "as_loaded").join(figures(resolved, "resolved"), ["charge_quartile", "figure"], "full")


def payment_ratio_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Provider-years whose Medicare payment exceeds billed charges."""
    return quality_checks.payment_ratio_warnings(Pipeline(spark, folder).int_provider_costs)


def orphan_quality_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality fact rows whose provider is not in the current dimension."""
    p = Pipeline(spark, folder)
    return quality_checks.orphan_quality_facts(p.fct_quality, p.dim_provider)


def duplicate_provider_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Provider-release pairs staged more than once."""
    return quality_checks.duplicate_provider_vintages(Pipeline(spark, folder).stg_provider)


def conflicting_footnote_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Footnote codes with several definitions in one release."""
    return quality_checks.conflicting_footnote_definitions(Pipeline(spark, folder).stg_footnotes)


def duplicate_measure_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Quality keys repeated by restated or duplicated rows."""
    return quality_checks.duplicate_measure_keys(Pipeline(spark, folder).int_quality_measures)


def star_rating_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows whose star rating lies outside one to five."""
    return quality_checks.star_rating_out_of_range(Pipeline(spark, folder).stg_provider)


def unexpected_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Release labels other than the four expected releases."""
    return quality_checks.unexpected_vintages(Pipeline(spark, folder).stg_provider)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every raw row staging drops, with its reason."""
    raw = Pipeline(spark, folder).raw
    return _written(spark, folder, "quarantine", rejections.rejected_rows(raw), ["table_name"])


def ccn_normalization_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw provider ids whose strict and lenient normal forms differ."""
    return rejections.ccn_normalization_conflicts(Pipeline(spark, folder).raw)


# profiling ------------------------------------------------------------------


def key_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct leniently normalised provider ids per release."""
    return profiling.key_roster(Pipeline(spark, folder).raw.hospital_info)


def snapshot_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Roster size and new and dropped providers per release."""
    return profiling.snapshot_churn(Pipeline(spark, folder).raw.hospital_info)


def roster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Providers present in every, any and only some releases."""
    return profiling.roster_stability(Pipeline(spark, folder).raw.hospital_info)


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How well the newest charges release matches the newest roster."""
    raw = Pipeline(spark, folder).raw
    return profiling.join_coverage(raw.hospital_info, raw.inpatient_charges)


def provider_presence_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive releases in which each provider is listed."""
    return profiling.provider_presence_spells(Pipeline(spark, folder).raw.hospital_info)


# reports --------------------------------------------------------------------


def suppression_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Suppressed and missing measure values per release and domain."""
    return reports.suppression_rates(Pipeline(spark, folder).int_quality_measures)


def drg_weighted_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge-weighted charges per billing group and year."""
    return reports.drg_weighted_charges(Pipeline(spark, folder).stg_inpatient_charges)


def provider_charge_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each provider's weighted charge."""
    return reports.provider_charge_trend(Pipeline(spark, folder).int_provider_costs)


def measure_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Exact score distribution per measure and release."""
    return reports.measure_benchmarks(Pipeline(spark, folder).int_quality_measures)


def measure_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile rank of each newest-release score within its measure."""
    return reports.measure_percentile_ranks(Pipeline(spark, folder).int_quality_measures)


def safety_net_payment_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled payment-to-charge ratio per year, safety-net against others."""
    p = Pipeline(spark, folder)
    return reports.safety_net_payment_ratio(p.int_provider_costs, p.dim_provider)


def charge_quartile_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between charge quartiles from year to year."""
    p = Pipeline(spark, folder)
    return reports.charge_quartile_transitions(p.int_provider_costs, p.dim_provider)


def compared_to_national_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison-to-national categories per release and domain."""
    return reports.compared_to_national_distribution(Pipeline(spark, folder).int_quality_measures)


def estimate_interval_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Scores outside their confidence interval, or swapped bounds."""
    return reports.estimate_interval_violations(Pipeline(spark, folder).int_quality_measures)


def survey_coverage_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows, providers, items and the busiest provider per release."""
    return reports.survey_coverage_by_vintage(Pipeline(spark, folder).stg_hcahps)


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded after the next release was published, per table and release."""
    return reports.late_arrival_summary(Pipeline(spark, folder).raw)


def measure_retirement_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Survey items tracked across releases, with retirement."""
    return reports.measure_retirement_drift(Pipeline(spark, folder).stg_hcahps)


def footnote_definition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Footnote codes whose definitions changed between adjacent releases."""
    return reports.footnote_definition_changes(Pipeline(spark, folder).stg_footnotes)


def provider_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the versioned provider attribute history."""
    history = reports.provider_attribute_history(Pipeline(spark, folder).stg_provider)
    return _written(spark, folder, "provider_attribute_history", history)


def quality_trend_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each provider's measure score from its previous scored release."""
    return reports.quality_trend_by_provider(Pipeline(spark, folder).int_quality_measures)


def approx_distinct_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct providers per raw table and release."""
    return reports.approx_distinct_providers(Pipeline(spark, folder).raw)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score percentiles per measure and release."""
    return reports.approx_score_quantiles(Pipeline(spark, folder).int_quality_measures)


def approx_charge_quartile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate weighted-charge quartile boundaries of the mart."""
    return reports.approx_charge_quartile_bounds(Pipeline(spark, folder).mart_cost_vs_quality)


def charge_quality_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fits of quality outcomes on log weighted charge."""
    return reports.charge_quality_regression(Pipeline(spark, folder).mart_cost_vs_quality)


def upsert_latest_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all staged measure rows into the current-value measure table."""
    p = Pipeline(spark, folder)
    target = f"{warehouse_root(spark, folder)}/latest_measures"
    return latest_measures.upsert(spark, p.raw, target)


# ingest of delivered files --------------------------------------------------


def _raw_root(spark: SparkSession, folder: str) -> str:
    return f"{warehouse_root(spark, folder)}/raw"


def detect_file_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 or Latin-1, and byte-order mark, for every delivered file."""
    return ingest.detect_file_encodings(Pipeline(spark, folder).raw.source_files)


def normalize_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of every delivered CSV with their raw-table column names."""
    return ingest.normalize_file_headers(Pipeline(spark, folder).raw.source_files)


def load_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write one stacked all-text raw table per snapshot file type."""
    return ingest.load_snapshot_files(spark, Pipeline(spark, folder).raw.source_files, _raw_root(spark, folder))


def load_charge_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stacked all-text inpatient charges raw table."""
    return ingest.load_charge_releases(spark, Pipeline(spark, folder).raw.source_files, _raw_root(spark, folder))


def load_new_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the newest delivered release into existing raw tables.

    Tables that do not exist yet are first built from all delivered files.
    Existing ones are never rebuilt: only the newest release is replaced.
    """
    source = Pipeline(spark, folder).raw.source_files
    root = _raw_root(spark, folder)
    files = ingest.snapshot_files(source)
    tables = [r["table_name"] for r in files.select("table_name").distinct().collect()]
    new = [t for t in tables if stored_files(spark, root, t, "VINTAGE") is None]
    if new:
        ingest.load_files(files.where(F.col("table_name").isin(new)), root, "vintage", "VINTAGE")
    return ingest.load_new_vintage(spark, source, root)


def profile_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, key column, distinct ids and worst missing share per file."""
    return ingest.profile_snapshot_files(Pipeline(spark, folder).raw.source_files)


def refresh_file_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind of delivered file: files, rows and providers over all releases. Only files not profiled before are read."""
    path = f"{warehouse_root(spark, folder)}/file_profiles"
    return profile_store.summarize_profiles(profile_store.refresh_profiles(spark, RawTables(spark, folder).source_files, path))


# streaming ------------------------------------------------------------------


def _stream_run(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Target and checkpoint of a stream: the same for every run over ``folder``,
    so that a restart resumes where the last run stopped."""
    run = f"{warehouse_root(spark, folder)}/streams/{name}"
    return f"{run}/table", f"{run}/checkpoint"


def _raw_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    raw = RawTables(spark, folder)
    return {t: raw.path(t) for t in RAW_ALL_TABLES}


def stream_latest_measure_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw measure tables and keep the current value per key."""
    target, checkpoint = _stream_run(spark, folder, "latest-measures")
    return measures_stream.stream_latest_measure_values(spark, _raw_paths(spark, folder), target, checkpoint)


def stream_suppression_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw measure tables and keep suppression counts."""
    target, checkpoint = _stream_run(spark, folder, "suppression")
    return measures_stream.stream_suppression_counts(spark, _raw_paths(spark, folder), target, checkpoint)


def stream_daily_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw tables and count loads per table and UTC day."""
    target, checkpoint = _stream_run(spark, folder, "load-volume")
    return measures_stream.stream_daily_load_volume(spark, _raw_paths(spark, folder), target, checkpoint)


def stream_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered files into the raw tables; rows and columns per table."""
    _, checkpoint = _stream_run(spark, folder, "snapshot-files")
    source = RawTables(spark, folder).path("source_files")
    return files_stream.stream_snapshot_files(spark, source, _raw_root(spark, folder), checkpoint)


# models ---------------------------------------------------------------------


def provider_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Provider ids that appear to be one facility (shared phone or address)."""
    return models.provider_identity_clusters(Pipeline(spark, folder).stg_provider)


def star_rating_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Five k-means star groups over providers' summary quality scores."""
    p = Pipeline(spark, folder)
    return models.star_rating_clusters(p.int_quality_measures, p.stg_hcahps)


def impute_missing_star_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted star ratings for current providers without one."""
    p = Pipeline(spark, folder)
    return models.impute_missing_star_ratings(p.stg_provider, p.int_quality_measures, p.stg_hcahps)[0]


def provider_measure_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Wide scorecard: current providers by newest-release measures."""
    p = Pipeline(spark, folder)
    return models.provider_measure_scorecard(p.dim_provider, p.int_quality_measures, p.stg_hcahps)


def footnote_usage_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """How many measure values cite each footnote code, per release."""
    return reports.footnote_usage_by_release(Pipeline(spark, folder).fct_quality)


def provider_peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's charge and quality against its state-and-quartile peers."""
    return reports.provider_peer_comparison(Pipeline(spark, folder).mart_cost_vs_quality)


def provider_quality_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each provider's measure scores across releases."""
    return reports.provider_quality_volatility(Pipeline(spark, folder).int_quality_measures)


def state_measure_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each state's providers with scored measures, per release and domain."""
    p = Pipeline(spark, folder)
    return reports.state_measure_coverage(p.stg_provider, p.int_quality_measures)


def drg_charge_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Providers charging far above the median for a DRG, per release year."""
    return reports.drg_charge_outliers(Pipeline(spark, folder).stg_inpatient_charges)


def ownership_quality_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Charges and outcomes per ownership type and charge quartile."""
    return reports.ownership_quality_gap(Pipeline(spark, folder).mart_cost_vs_quality)


# trends and robustness of the finding ----------------------------------------


def survey_item_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each state's mean survey answers from release to release."""
    return trends.survey_item_trend_by_state(staging.stg_hcahps(RawTables(spark, folder).hcahps, keep=("state",)))


def measure_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Which measures and survey stars move together across providers."""
    p = Pipeline(spark, folder)
    return trends.measure_correlations(p.int_quality_measures, p.stg_hcahps)


def charge_growth_vs_quality_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of quality outcomes against growth of charges, over the same providers."""
    p = Pipeline(spark, folder)
    return trends.charge_growth_vs_quality_change(p.int_provider_costs, p.fct_quality, p.stg_hcahps, p.stg_provider)


def case_mix_adjusted_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The headline finding with charges relative to the billing groups treated."""
    p = Pipeline(spark, folder)
    return trends.case_mix_adjusted_findings(p.stg_inpatient_charges, p.mart_cost_vs_quality)


def charge_rise_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each provider's charges rose through dearer stays or costlier billing groups."""
    return comparisons.charge_rise_decomposition(Pipeline(spark, folder).stg_inpatient_charges)


def findings_by_measurement_period(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes against the charges of the years in which they were measured."""
    p = Pipeline(spark, folder)
    return comparisons.findings_by_measurement_period(p.int_quality_measures, p.int_provider_costs)


def matched_quartile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The dearest hospitals against the cheapest of the same kind and size."""
    return comparisons.matched_quartile_comparison(Pipeline(spark, folder).mart_cost_vs_quality)


def hospital_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one nested record per hospital.

    Files hold ranges of provider ids in order, so a lookup by id reads one of them.
    """
    p = Pipeline(spark, folder)
    measures = latest_measures.staged_with_load_time({t: p.raw.read(t) for t in RAW_MEASURE_TABLES})
    found = profiles.hospital_profiles(p.stg_provider, p.int_provider_costs, measures, p.stg_footnotes, p.stg_hcahps)
    return _written(spark, folder, "hospital_profiles", found.repartitionByRange("provider_ccn").sortWithinPartitions("provider_ccn"))


def findings_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """The headline finding as it stood when each year's charges had been loaded."""
    charges = staging.stg_inpatient_charges(RawTables(spark, folder).inpatient_charges, keep=("loaded_at",))
    loaded = charges.where("release_year is not null").groupBy("release_year").agg(F.unix_micros(F.max("loaded_at")).alias("as_of"))

    def findings(year: int, as_of: int) -> DataFrame:
        p = Pipeline(spark, folder, raw=TablesAsOf(spark, folder, as_of, year))
        found = analyses.cost_vs_quality_findings(p.mart_cost_vs_quality)
        return found.select(F.lit(year).cast("long").alias("release_year"), F.timestamp_micros(F.lit(as_of)).alias("as_of"), *found.columns)

    years = [findings(r["release_year"], r["as_of"]) for r in loaded.orderBy("release_year").collect()]
    # Without charges there is no year; the finding over all rows is then empty too.
    return reduce(DataFrame.unionByName, years) if years else findings(0, 0)


def publish_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the mart once, and publish the figures of the three analyses over it."""
    p = Pipeline(spark, folder)
    mart = _written(spark, folder, "mart_cost_vs_quality", p.mart_cost_vs_quality)
    results = {
        "cost_vs_quality_findings": analyses.cost_vs_quality_findings(mart),
        "safety_net_quality_gap": analyses.safety_net_quality_gap(mart),
        "patient_experience_breakdown": analyses.patient_experience_breakdown(mart, p.stg_hcahps, p.newest.get("survey_vintage")),
    }
    figures = [trends.as_figures(name, result) for name, result in results.items()]
    return _written(spark, folder, "published_findings", reduce(DataFrame.unionByName, figures))


def refresh_changed_releases(spark: SparkSession, folder: str, since: datetime | None = None) -> DataFrame:
    """Rewrite the releases of the stored quality fact that rows loaded at or after ``since`` touch.

    ``since`` defaults to midnight UTC on the newest release. Where no fact is
    stored yet, it is first built from the rows loaded before. Returns the rows
    of each changed release before and after.
    """
    p = Pipeline(spark, folder)
    measures = reduce(DataFrame.unionByName, [p.raw.read(t).select("vintage", "loaded_at") for t in RAW_MEASURE_TABLES])
    if since is None:
        newest = measures.agg(F.max("vintage")).first()[0] or "1970-01-01"
        since = datetime.fromisoformat(newest).replace(tzinfo=timezone.utc)
    moment = _micros(since)
    loads = measures.unionByName(p.raw.footnote_crosswalk.select("vintage", "loaded_at"))
    late = loads.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(moment))).select("vintage").distinct()
    changed = [r["vintage"] for r in late.collect()]  # release labels, a handful

    path = f"{warehouse_root(spark, folder)}/fct_quality"
    earlier = Pipeline(spark, folder, raw=TablesAsOf(spark, folder, moment - 1)).fct_quality
    if not table_exists(spark, path):
        write_table(earlier, path, ["vintage"])
    touched = F.col("vintage").isin(changed)
    write_table(p.fct_quality.where(touched), path, ["vintage"], replace_partitions_only=True)

    def sizes(fact: DataFrame, name: str) -> DataFrame:
        return fact.where(touched).groupBy("vintage").agg(F.count(F.lit(1)).alias(name))

    releases = spark.createDataFrame([(v,) for v in changed], "vintage string")
    counted = releases.join(sizes(earlier, "before"), "vintage", "left").join(sizes(read_table(spark, path, earlier.schema), "after"), "vintage", "left")
    return counted.select(
        "vintage", F.coalesce("before", F.lit(0)).cast("long").alias("n_rows_before"), F.coalesce("after", F.lit(0)).cast("long").alias("n_rows_after")
    )


def refresh_cost_quality_mart(spark: SparkSession, folder: str, since: datetime | None = None) -> DataFrame:
    """Apply rows loaded at or after ``since`` to the stored mart; return the providers whose figures changed.

    ``since`` defaults to midnight UTC after the last load of charges.
    """
    if since is None:
        last = RawTables(spark, folder).inpatient_charges.agg(F.max("loaded_at")).select(F.unix_micros("max(loaded_at)")).first()[0] or 0
        moment = (last // DAY_MICROS + 1) * DAY_MICROS
    else:
        moment = _micros(since)
    before, after = mart_refresh.refresh_mart(spark, folder, f"{warehouse_root(spark, folder)}/mart_refresh", moment)
    write_table(after, f"{warehouse_root(spark, folder)}/mart_cost_vs_quality")
    return mart_refresh.changed_providers(before, after)


# deliveries -----------------------------------------------------------------


def check_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Missing files, changed columns and malformed records of every delivered release.

    Malformed records are kept in the table ``malformed_records``.
    """
    report, malformed = delivery_check.check_delivery(RawTables(spark, folder).source_files)
    write_table(malformed, f"{warehouse_root(spark, folder)}/malformed_records")
    return report


def deliveries_to_findings(spark: SparkSession, folder: str) -> DataFrame:
    """From the delivered files to the headline finding: load, build, check, answer.

    The marts and the results of the checks are stored under ``delivered``.
    """
    tables = {r["table_name"] for r in load_snapshot_files(spark, folder).collect()}
    if load_charge_releases(spark, folder).count():
        tables.add("INPATIENT_CHARGES")
    p = Pipeline(spark, folder, raw=LoadedTables(spark, _raw_root(spark, folder), tables))
    _written(spark, folder, "delivered/quality_checks", _build(spark, folder, p, "delivered/"))
    return analyses.cost_vs_quality_findings(p.mart_cost_vs_quality)


def detect_renamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that a delivered release renamed, found by their contents."""
    return delivery_check.detect_renamed_columns(RawTables(spark, folder).source_files)


def stream_deliveries_to_findings(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Keep raw tables and marts current while files arrive; return the headline finding.

    Of the quality fact, only the releases that a batch of files touches are
    written again. The marts are those that ``deliveries_to_findings`` stores.
    """
    raw_root, marts = _raw_root(spark, folder), f"{warehouse_root(spark, folder)}/delivered"
    tables = {*SNAPSHOT_FILE_TABLES.values(), CHARGES_TABLE}

    def refresh(releases: list[str]) -> None:
        p = Pipeline(spark, folder, raw=LoadedTables(spark, raw_root, tables))
        fact = p.fct_quality
        write_table(fact.where(F.col("vintage").isin(releases)), f"{marts}/fct_quality", ["vintage"], replace_partitions_only=True)
        p.fct_quality = read_table(spark, f"{marts}/fct_quality", fact.schema)
        p.dim_provider = _written(spark, folder, "delivered/dim_provider", p.dim_provider)
        write_table(p.mart_cost_vs_quality, f"{marts}/mart_cost_vs_quality")

    _, checkpoint = _stream_run(spark, folder, "deliveries")
    files_stream.stream_deliveries(spark, RawTables(spark, folder).path("source_files"), raw_root, checkpoint, refresh, max_files)
    if not table_exists(spark, f"{marts}/mart_cost_vs_quality"):
        refresh([])
    return analyses.cost_vs_quality_findings(read_table(spark, f"{marts}/mart_cost_vs_quality"))
