"""Keyed merge into a partitioned Parquet table, by change files.

The table keeps, per key, the row with the greatest ordering tuple over all rows
ever merged. Rows are partitioned by a column that is part of the key (the
release) and by a hash bucket of the key. A merge reads only the buckets that its
updates fall into and adds a file with the rows that are new or sort later; all
other files stay as they are. Readers take the latest row of each key. A release
with many change files is rewritten as one. Replaying the same input finds
nothing to change and writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.operators.latest import latest_by_key
from snapwise.sources.sinks import materialize, read_table, table_exists, write_table

BUCKETS = 8
# Change files of a release that readers merge before it is rewritten.
MAX_CHANGES = 16


def merged_rows(
    spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]
) -> DataFrame | None:
    """The latest row of each key in the table at ``path``, or None when nothing has been written yet."""
    if not table_exists(spark, path):
        return None
    return latest_by_key(read_table(spark, path), keys, order, columns).select(*columns)


def merge_latest(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_by: str,
) -> DataFrame:
    """Merge ``updates`` into the table at ``path``; return the table.

    New keys are inserted; an existing key's row is replaced only by a row
    that sorts later on ``order`` (for example a later load time).
    ``partition_by`` must be determined by the key and never be NULL.
    """
    columns = updates.columns
    parts = [partition_by, "_bucket", "_change"]
    new = latest_by_key(updates, keys, order, columns).select(*columns)
    new = materialize(new.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("string")), "updates")
    if not table_exists(spark, path):
        # An empty file keeps the columns of a table without rows.
        write_table(new.limit(0).drop(partition_by, "_bucket"), f"{path}/{partition_by}=none/_bucket=0/_change=0")
        write_table(new.withColumn("_change", F.lit(0)), path, parts, replace_partitions_only=True)
        return merged_rows(spark, path, keys, order, columns)

    stored = read_table(spark, path)
    touched = new.groupBy(partition_by).agg(F.collect_set("_bucket").alias("buckets")).collect()
    touches = F.lit(False)
    for row in touched:
        touches = touches | ((F.col(partition_by) == row[partition_by]) & F.col("_bucket").isin(row["buckets"]))
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *columns)
    old = stored.where(touches).groupBy(*keys).agg(F.max(rank).alias("_old"))
    later = new.withColumn("_new", rank).join(old, list(keys), "left").where(F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
    later = materialize(later.select(*columns, "_bucket"), "changes")
    if not later.isEmpty():
        change = 1 + (stored.agg(F.max(F.col("_change").cast("int"))).first()[0] or 0)
        write_table(later.withColumn("_change", F.lit(change)), path, parts, replace_partitions_only=True)
        compact(spark, path, keys, order, partition_by, columns)
    return merged_rows(spark, path, keys, order, columns)


def compact(
    spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column], partition_by: str, columns: Sequence[str]
) -> None:
    """Rewrite each release that has more than ``MAX_CHANGES`` change files, with one row per key."""
    stored = read_table(spark, path)
    changes = stored.groupBy(partition_by).agg(F.count_distinct("_change").alias("n")).where(F.col("n") > MAX_CHANGES)
    for row in changes.collect():
        release = stored.where(F.col(partition_by) == row[partition_by])
        rows = materialize(latest_by_key(release, keys, order, [*columns, "_bucket"]), "compacted")
        rows = rows.select(*columns, "_bucket", F.lit(0).alias("_change")).drop(partition_by)
        write_table(rows, f"{path}/{partition_by}={row[partition_by]}", ["_bucket", "_change"])
