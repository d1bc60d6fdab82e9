"""Rows staging drops, and provider ids the two normalisers disagree on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.functions import ccn, ccn_lenient
from snapwise.plans.staging import valid_discharges
from snapwise.sources.raw import RAW_MEASURE_TABLES, RawTables


def _reason(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rejected_rows(raw: RawTables) -> DataFrame:
    """Every raw row its staging step drops, with the reason.

    The reasons mirror the staging filters one to one, so per table staged
    rows plus rejected rows equal raw rows.
    """
    missing_id = F.col("facility_id").isNull()
    parts = []

    def add(table: str, df: DataFrame, reason: Column, provider: Column | None, release: str):
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                reason.alias("reason"),
                (provider if provider is not None else F.lit(None).cast("string")).alias("raw_provider_id"),
                F.col(release).cast("string").alias("release"),
                F.col("loaded_at"),
            ).where(F.col("reason").isNotNull())
        )

    add("hospital_info", raw.hospital_info, _reason((missing_id, "missing_provider")), F.col("facility_id"), "vintage")
    for table in RAW_MEASURE_TABLES:
        add(
            table,
            raw.read(table),
            _reason((missing_id, "missing_provider"), (F.col("measure_id").isNull(), "missing_measure")),
            F.col("facility_id"),
            "vintage",
        )
    add(
        "hcahps",
        raw.hcahps,
        _reason((missing_id, "missing_provider"), (F.col("hcahps_measure_id").isNull(), "missing_measure")),
        F.col("facility_id"),
        "vintage",
    )
    add(
        "footnote_crosswalk",
        raw.footnote_crosswalk,
        _reason((F.col("footnote").isNull(), "missing_code")),
        None,
        "vintage",
    )
    charges = raw.inpatient_charges
    add(
        "inpatient_charges",
        charges,
        _reason(
            (F.col("rndrng_prvdr_ccn").isNull(), "missing_provider"),
            (~valid_discharges(charges), "bad_discharges"),
        ),
        F.col("rndrng_prvdr_ccn"),
        "release_year",
    )
    return reduce(DataFrame.unionByName, parts)


# Raw provider-id column of each raw table that carries one.
PROVIDER_ID_COLUMNS = {
    "hospital_info": "facility_id",
    "complications_deaths": "facility_id",
    "unplanned_visits": "facility_id",
    "infections": "facility_id",
    "spending_per_patient": "facility_id",
    "hcahps": "facility_id",
    "inpatient_charges": "rndrng_prvdr_ccn",
}


def ccn_normalization_conflicts(raw: RawTables) -> DataFrame:
    """Raw id spellings whose strict and lenient normal forms differ.

    Ids are counted per table first (partial aggregation), so the union that
    is shuffled holds one row per distinct spelling and table.
    """
    ids = reduce(
        DataFrame.unionByName,
        [
            raw.read(t).where(F.col(c).isNotNull()).groupBy(F.col(c).alias("raw_id")).agg(
                F.count(F.lit(1)).alias("n")
            )
            for t, c in PROVIDER_ID_COLUMNS.items()
        ],
    )
    counted = ids.groupBy("raw_id").agg(F.sum("n").alias("n_rows"))
    return counted.select(
        "raw_id",
        ccn("raw_id").alias("strict_ccn"),
        ccn_lenient("raw_id").alias("lenient_ccn"),
        "n_rows",
    ).where(F.col("strict_ccn") != F.col("lenient_ccn"))
