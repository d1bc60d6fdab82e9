"""Keep the cost-quality mart current without reading its whole history.

What the mart needs of a release is stored as a summary: one row per provider
with costs, quality metrics or survey figures, and the staged roster. New rows
lead to new summaries of the releases they belong to, read from those releases
alone, and the mart is joined anew from the stored summaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.operators.snapshot import latest_snapshot
from snapwise.plans import marts
from snapwise.plans.pipeline import Pipeline
from snapwise.sources.raw import RAW_MEASURE_TABLES, RawTables, TablesAsOf, TablesOfReleases, release_label
from snapwise.sources.sinks import read_table, table_exists, write_table

# The raw tables behind each summary.
SOURCES = {
    "costs": ["inpatient_charges"],
    "roster": ["hospital_info"],
    "quality": [*RAW_MEASURE_TABLES, "footnote_crosswalk"],
    "survey": ["hcahps"],
}


def summaries(p: Pipeline) -> dict[str, DataFrame]:
    """The summaries of every release in ``p``'s raw tables, with their ``release``."""
    found = {
        "costs": p.int_provider_costs.withColumn("release", F.col("release_year").cast("string")),
        "roster": p.stg_provider.withColumn("release", F.col("vintage")),
        "quality": marts.release_quality(p.fct_quality).withColumn("release", F.col("vintage")),
        "survey": marts.release_survey(p.stg_hcahps).withColumn("release", F.col("vintage")),
    }
    return {name: df.where("release is not null") for name, df in found.items()}


def mart_of(spark: SparkSession, root: str) -> DataFrame:
    """The mart from the summaries stored under ``root``."""
    part = {name: read_table(spark, f"{root}/{name}").drop("release") for name in SOURCES}
    quality, survey = (latest_snapshot(part[name], "vintage").drop("vintage") for name in ("quality", "survey"))
    return marts.joined_mart(latest_snapshot(part["costs"], "release_year"), marts.dim_provider(part["roster"]), quality, survey)


def loaded_since(raw: RawTables, tables: list[str], since: int) -> list[str]:
    """Releases of which any of ``tables`` got rows at or after ``since``."""
    late = F.col("loaded_at") >= F.timestamp_micros(F.lit(since))
    labels = [raw.read(t).where(late).select(release_label(t).alias("release")) for t in tables]
    rows = reduce(DataFrame.unionByName, labels).where("release is not null").distinct().collect()
    return sorted(r["release"] for r in rows)


def refresh_mart(spark: SparkSession, folder: str, root: str, since: int) -> tuple[DataFrame, DataFrame]:
    """Apply the raw rows of ``folder`` loaded at or after ``since`` (microseconds since 1970 UTC).

    Returns the stored mart before and after. Summaries and marts lie under
    ``root``. The first run builds them from the rows loaded before ``since``;
    later ones read only releases with new rows. A rerun changes nothing and
    returns the same two marts.
    """
    raw, mart, before = RawTables(spark, folder), f"{root}/mart", f"{root}/before/{since}"
    if not table_exists(spark, before):
        if not table_exists(spark, mart):
            for name, summary in summaries(Pipeline(spark, folder, raw=TablesAsOf(spark, folder, since - 1))).items():
                # Written first without partitions, so that an empty summary keeps its columns.
                write_table(summary.limit(0).drop("release"), f"{root}/{name}/release=none")
                write_table(summary, f"{root}/{name}", ["release"], replace_partitions_only=True)
            write_table(mart_of(spark, root), mart)
        write_table(read_table(spark, mart), before)

    changed = {name: loaded_since(raw, tables, since) for name, tables in SOURCES.items()}
    touched = TablesOfReleases(spark, folder, {t: changed[name] for name, tables in SOURCES.items() for t in tables})
    for name, summary in summaries(Pipeline(spark, folder, raw=touched)).items():
        if changed[name]:
            write_table(summary, f"{root}/{name}", ["release"], replace_partitions_only=True)
    write_table(mart_of(spark, root), mart)
    return read_table(spark, before), read_table(spark, mart)


def _same_values(a: Column, b: Column, kind: str) -> Column:
    """Whether two sorted sets of one-field structs agree, numbers up to rounding."""
    if kind != "double":
        return a == b
    def near(x: Column, y: Column) -> Column:
        x, y = x["v"], y["v"]
        return x.eqNullSafe(y) | F.coalesce(F.abs(x - y) < 1e-9 * F.greatest(F.abs(x), F.abs(y)), F.lit(False))
    return (F.size(a) == F.size(b)) & F.forall(F.zip_with(a, b, near), lambda same: same)


def changed_providers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Providers whose rows differ between two marts: rows in each, and the columns that changed."""
    columns = [c for c in after.columns if c != "provider_ccn"]

    def grouped(mart: DataFrame, tag: str) -> DataFrame:
        sets = [F.array_sort(F.collect_set(F.struct(F.col(c).alias("v")))).alias(f"{tag}_{c}") for c in columns]
        return mart.groupBy("provider_ccn").agg(F.count(F.lit(1)).alias(f"n_rows_{tag}"), *sets)

    both = grouped(before, "before").join(grouped(after, "after"), "provider_ccn", "full")
    kinds = dict(after.dtypes)
    differs = [
        F.when(~_same_values(F.col(f"before_{c}"), F.col(f"after_{c}"), kinds[c]), F.lit(c)) for c in columns
    ]
    changed = F.array_sort(F.array_compact(F.array(*differs)))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows_before", "n_rows_after")]
    found = both.select("provider_ccn", *counts, changed.alias("changed_columns"))
    one_side = (F.col("n_rows_before") == 0) | (F.col("n_rows_after") == 0)
    found = found.withColumn("changed_columns", F.when(~one_side, F.col("changed_columns")))
    return found.where((F.col("n_rows_before") != F.col("n_rows_after")) | (F.size("changed_columns") > 0))
