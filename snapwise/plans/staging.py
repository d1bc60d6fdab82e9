"""Staging: type and clean each raw source, one function per source.

Every staging function is a pure projection and filter (no shuffle), so it
works on batch and streaming DataFrames alike. Shared rules live in
:mod:`snapwise.functions`: ``space_trim`` (outer U+0020 only), ``ccn``
(strict six-character provider id), ``to_number``, ``to_whole`` (rounded
half away from zero) and ``to_day`` (ISO or ``M/d/yyyy``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.functions import ccn, space_trim, to_day, to_number, to_vintage_date, to_whole

MEASURE_COLUMNS = [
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
    "measurement_start",
    "measurement_end",
    "vintage_date",
    "vintage",
]


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def _maybe(df: DataFrame, name: str) -> Column | None:
    return F.col(name) if name in df.columns else None


def coalesce_renamed(df: DataFrame, old: str, new: str) -> Column:
    """Merge a column renamed between releases; the old name wins.

    Either column may be absent from a given table version.
    """
    parts = [space_trim(F.col(c)) for c in (old, new) if c in df.columns]
    if not parts:
        return _null("string")
    return parts[0] if len(parts) == 1 else F.coalesce(*parts)


def stg_provider(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Provider roster: one row per raw row with a provider id."""
    return raw.where(F.col("facility_id").isNotNull()).select(
        ccn("facility_id").alias("provider_ccn"),
        space_trim("facility_name").alias("provider_name"),
        space_trim("address").alias("address"),
        coalesce_renamed(raw, "city", "city_town").alias("city"),
        space_trim("state").alias("state"),
        space_trim("zip_code").alias("zip_code"),
        coalesce_renamed(raw, "county_name", "county_parish").alias("county"),
        coalesce_renamed(raw, "phone_number", "telephone_number").alias("phone_number"),
        space_trim("hospital_type").alias("hospital_type"),
        space_trim("hospital_ownership").alias("hospital_ownership"),
        space_trim("emergency_services").alias("emergency_services"),
        to_whole("hospital_overall_rating").alias("overall_star_rating"),
        to_vintage_date("vintage").alias("vintage_date"),
        F.col("vintage"),
        *[F.col(c) for c in keep],
    )


@dataclass(frozen=True)
class MeasureSource:
    """How one raw measure file maps onto the shared measure shape."""

    table: str
    domain: str
    has_denominator: bool
    has_estimates: bool
    has_comparison: bool
    returned_column: str | None = None


MEASURE_SOURCES = {
    "complications_deaths": MeasureSource(
        "complications_deaths", "Complications & Deaths", True, True, True
    ),
    "unplanned_visits": MeasureSource(
        "unplanned_visits", "Unplanned Visits", True, True, True, "number_of_patients_returned"
    ),
    "infections": MeasureSource(
        "infections", "Healthcare-Associated Infections", False, False, True
    ),
    "spending_per_patient": MeasureSource("spending_per_patient", "Spending", False, False, False),
}

MEASURE_DOMAINS = [s.domain for s in MEASURE_SOURCES.values()]


def stage_measures(raw: DataFrame, source: MeasureSource, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a raw measure table onto the fifteen shared columns.

    Rows need a provider id and a measure id; repeated and restated rows stay.
    Columns a source does not carry are typed NULLs. ``keep`` passes extra
    raw columns (such as ``loaded_at``) through unchanged.
    """
    s = source
    return raw.where(F.col("facility_id").isNotNull() & F.col("measure_id").isNotNull()).select(
        ccn("facility_id").alias("provider_ccn"),
        space_trim("measure_id").alias("measure_id"),
        space_trim("measure_name").alias("measure_name"),
        F.lit(s.domain).alias("measure_domain"),
        to_number("score").alias("score"),
        (to_whole("denominator") if s.has_denominator else _null("long")).alias("denominator"),
        (to_number("lower_estimate") if s.has_estimates else _null("double")).alias("lower_estimate"),
        (to_number("higher_estimate") if s.has_estimates else _null("double")).alias("higher_estimate"),
        (space_trim("compared_to_national") if s.has_comparison else _null("string")).alias(
            "compared_to_national"
        ),
        (to_whole(s.returned_column) if s.returned_column else _null("long")).alias("patients_returned"),
        space_trim("footnote").alias("footnote_code"),
        to_day("start_date").alias("measurement_start"),
        to_day("end_date").alias("measurement_end"),
        to_vintage_date("vintage").alias("vintage_date"),
        F.col("vintage"),
        *[F.col(c) for c in keep],
    )


def stg_complications_deaths(raw: DataFrame) -> DataFrame:
    return stage_measures(raw, MEASURE_SOURCES["complications_deaths"])


def stg_unplanned_visits(raw: DataFrame) -> DataFrame:
    return stage_measures(raw, MEASURE_SOURCES["unplanned_visits"])


def stg_infections(raw: DataFrame) -> DataFrame:
    return stage_measures(raw, MEASURE_SOURCES["infections"])


def stg_spending_per_patient(raw: DataFrame) -> DataFrame:
    return stage_measures(raw, MEASURE_SOURCES["spending_per_patient"])


def stg_hcahps(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Patient survey: five numeric values and four separate footnotes.

    Retired survey items are kept; the marts pick what they need. ``keep``
    passes extra raw columns through unchanged.
    """
    return raw.where(
        F.col("facility_id").isNotNull() & F.col("hcahps_measure_id").isNotNull()
    ).select(
        ccn("facility_id").alias("provider_ccn"),
        space_trim("hcahps_measure_id").alias("measure_id"),
        space_trim("hcahps_question").alias("measure_name"),
        F.lit("Patient Experience").alias("measure_domain"),
        space_trim("hcahps_answer_description").alias("answer_description"),
        to_number("hcahps_answer_percent").alias("answer_percent"),
        to_number("hcahps_linear_mean_value").alias("linear_mean_value"),
        to_whole("patient_survey_star_rating").alias("star_rating"),
        to_whole("number_of_completed_surveys").alias("completed_surveys"),
        to_number("survey_response_rate_percent").alias("response_rate_percent"),
        space_trim("patient_survey_star_rating_footnote").alias("star_rating_footnote"),
        space_trim("hcahps_answer_percent_footnote").alias("answer_percent_footnote"),
        space_trim("number_of_completed_surveys_footnote").alias("completed_surveys_footnote"),
        space_trim("survey_response_rate_percent_footnote").alias("response_rate_footnote"),
        to_day("start_date").alias("measurement_start"),
        to_day("end_date").alias("measurement_end"),
        to_vintage_date("vintage").alias("vintage_date"),
        F.col("vintage"),
        *[F.col(c) for c in keep],
    )


def stg_footnotes(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct footnote definitions per release.

    Whole-row distinct after trimming: two different texts for one code in
    one release both survive (and later double the decoded fact rows).
    """
    return (
        raw.where(F.col("footnote").isNotNull())
        .select(
            space_trim("footnote").alias("footnote_code"),
            space_trim("footnote_text").alias("footnote_text"),
            to_vintage_date("vintage").alias("vintage_date"),
            F.col("vintage"),
            *[F.col(c) for c in keep],
        )
        .distinct()
    )


def valid_discharges(raw: DataFrame) -> Column:
    """A charge row is usable when its discharge count is a positive number."""
    return F.coalesce(to_whole("tot_dschrgs") > 0, F.lit(False))


def stg_inpatient_charges(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inpatient charges: rows with a provider id and positive discharges."""
    return raw.where(F.col("rndrng_prvdr_ccn").isNotNull() & valid_discharges(raw)).select(
        ccn("rndrng_prvdr_ccn").alias("provider_ccn"),
        space_trim("drg_cd").alias("drg_code"),
        space_trim("drg_desc").alias("drg_description"),
        to_whole("tot_dschrgs").alias("discharges"),
        to_number("avg_submtd_cvrd_chrg").alias("avg_submitted_charge"),
        to_number("avg_tot_pymt_amt").alias("avg_total_payment"),
        to_number("avg_mdcr_pymt_amt").alias("avg_medicare_payment"),
        to_whole("release_year").alias("release_year"),
        *[F.col(c) for c in keep],
    )
