"""Profiles of delivered files, stored so that each file is profiled once.

The store holds one row per file: its exact counts, and a sketch of its provider
ids. Distinct ids of any set of files come from merging sketches, so a new
delivery is summed up with earlier ones without reading those again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.plans.ingest import profile_with_sketches
from snapwise.sources.sinks import materialize, read_table, table_exists, write_table

STORED = (
    "path string, file_name string, n_rows long, n_cols long, key_column string, n_keys long, worst_null_pct double, "
    "key_sketch binary, modification_time timestamp, vintage string"
)


def refresh_profiles(spark: SparkSession, source_files: DataFrame, path: str) -> DataFrame:
    """Profile the snapshot files that the store at ``path`` lacks; return all stored profiles.

    A file delivered again with another modification time replaces its earlier
    profile. Only releases with such files are rewritten, so a repeated or
    interrupted run ends with the same rows.
    """
    version = ["path", "modification_time"]
    fresh = source_files
    stored = read_table(spark, path, STORED) if table_exists(spark, path) else None
    if stored is not None:
        fresh = source_files.join(stored.select(*version), version, "left_anti")
    found = materialize(profile_with_sketches(fresh).join(fresh.select(*version), "path"), "file-profiles")
    if stored is None:
        write_table(found, path, ["vintage"])
    else:
        kept = stored.join(found.select("vintage").distinct(), "vintage", "left_semi").join(found.select("path"), "path", "left_anti")
        changed = materialize(kept.select(*found.columns).unionByName(found), "changed-profiles")
        write_table(changed, path, ["vintage"], replace_partitions_only=True)
    return read_table(spark, path, STORED)


def summarize_profiles(profiles: DataFrame) -> DataFrame:
    """Per kind of file: files, rows, about how many providers they cover, and the worst missing share in any."""
    providers = F.hll_sketch_estimate(F.hll_union_agg("key_sketch"))
    return profiles.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(providers, F.lit(0)).cast("long").alias("approx_providers"),
        F.max("worst_null_pct").alias("worst_null_pct"),
    )
