"""One nested record per hospital, for dashboards and lookups by provider id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.functions import round_half_away
from snapwise.operators.latest import latest_by_key
from snapwise.operators.lookup import versioned_lookup
from snapwise.plans.latest_measures import KEY, LATEST_COLUMNS, restatement_order

ROSTER_FIELDS = ["vintage", "provider_name", "state", "hospital_type", "hospital_ownership", "overall_star_rating"]


def _listed(rows: DataFrame, name: str, *fields: Column | str) -> DataFrame:
    """Per provider, its rows as one sorted array of structs."""
    return rows.groupBy("provider_ccn").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def hospital_profiles(
    roster: DataFrame, costs: DataFrame, measures: DataFrame, footnotes: DataFrame, hcahps: DataFrame
) -> DataFrame:
    """Roster, charges, current measure values and survey results of every provider ever listed.

    ``measures`` holds all staged rows with ``loaded_at``; the last value loaded
    counts. Repeated rows are merged before a provider's rows come together, so
    a record is as long as its distinct releases, years and measures.
    """
    listings = _listed(roster.select("provider_ccn", *ROSTER_FIELDS).distinct(), "roster", *ROSTER_FIELDS)
    amounts = [round_half_away(c, 2).alias(c) for c in ("weighted_avg_charge", "weighted_avg_medicare_payment")]
    charged = _listed(costs, "costs", "release_year", "total_discharges", *amounts)

    texts = footnotes.groupBy("footnote_code", "vintage").agg(F.min("footnote_text").alias("footnote_text"))
    current = latest_by_key(measures, KEY, restatement_order(), LATEST_COLUMNS)
    decoded = versioned_lookup(current, texts, ["footnote_code", "vintage"])
    measured = _listed(decoded, "measures", "measure_id", "vintage", "score", "footnote_code", "footnote_text")

    answers = hcahps.groupBy("provider_ccn", "measure_id", "vintage").agg(
        F.max("star_rating").alias("star_rating"), F.max("answer_percent").alias("answer_percent")
    )
    out = listings
    for part in (charged, measured, _listed(answers, "survey", "measure_id", "vintage", "star_rating", "answer_percent")):
        out = out.join(part, "provider_ccn", "left")
    filled = [F.coalesce(f.name, F.array().cast(f.dataType)).alias(f.name) for f in out.schema.fields[1:]]
    return out.select("provider_ccn", *filled)
