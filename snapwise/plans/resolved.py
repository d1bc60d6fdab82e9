"""The warehouse over one row per key: of repeated and restated rows, the last one loaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.operators.latest import latest_by_key
from snapwise.plans import intermediate, staging
from snapwise.plans.pipeline import Pipeline

LOADED = ("loaded_at",)


def last_loaded(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the last one loaded and, of several, the greatest
    compared column by column. ``loaded_at`` is dropped."""
    columns = [c for c in staged.columns if c != "loaded_at"]
    return latest_by_key(staged, keys, [F.col("loaded_at")], columns).select(*columns)


class ResolvedPipeline(Pipeline):
    """All plans of :class:`Pipeline` over resolved staging results."""

    # Here the quality measures come first, and the stages are read from them.
    UNITED = ()

    @cached_property
    def stg_provider(self) -> DataFrame:
        return last_loaded(staging.stg_provider(self.raw.hospital_info, LOADED), ["provider_ccn", "vintage"])

    @cached_property
    def resolved_measures(self) -> DataFrame:
        """The four measure sources together, as they share one key."""
        staged = [staging.stage_measures(self.raw.read(t), s, LOADED) for t, s in staging.MEASURE_SOURCES.items()]
        return last_loaded(intermediate.union_conformed(staged), ["provider_ccn", "measure_id", "vintage"])

    def _measures_from(self, table: str) -> DataFrame:
        return self.resolved_measures.where(F.col("measure_domain") == staging.MEASURE_SOURCES[table].domain)

    @cached_property
    def stg_complications_deaths(self) -> DataFrame:
        return self._measures_from("complications_deaths")

    @cached_property
    def stg_unplanned_visits(self) -> DataFrame:
        return self._measures_from("unplanned_visits")

    @cached_property
    def stg_infections(self) -> DataFrame:
        return self._measures_from("infections")

    @cached_property
    def stg_spending_per_patient(self) -> DataFrame:
        return self._measures_from("spending_per_patient")

    @cached_property
    def int_quality_measures(self) -> DataFrame:
        return intermediate.with_quality_key(self.resolved_measures)

    @cached_property
    def stg_hcahps(self) -> DataFrame:
        return last_loaded(staging.stg_hcahps(self.raw.hcahps, LOADED), ["provider_ccn", "measure_id", "vintage"])

    @cached_property
    def stg_footnotes(self) -> DataFrame:
        return last_loaded(staging.stg_footnotes(self.raw.footnote_crosswalk, LOADED), ["footnote_code", "vintage"])

    @cached_property
    def stg_inpatient_charges(self) -> DataFrame:
        """Charges without a billing group are one row only if equal throughout."""
        staged = staging.stg_inpatient_charges(self.raw.inpatient_charges, LOADED)
        whole = F.struct(*[c for c in staged.columns if c != "loaded_at"])
        staged = staged.withColumn("_whole", F.when(F.col("drg_code").isNull(), whole))
        return last_loaded(staged, ["provider_ccn", "drg_code", "release_year", "_whole"]).drop("_whole")
