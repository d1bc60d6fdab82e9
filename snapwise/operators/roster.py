"""Key rosters across ordered releases: churn, stability, coverage, runs.

A roster is a distinct ``(release, key)`` table. Releases are numbered in
text order from their collected labels (see :mod:`snapwise.operators.releases`),
and every per-key computation is a window or aggregate over one key's rows,
which are at most one per release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwise.operators.releases import position_of, release_labels, with_position


def snapshot_churn(roster: DataFrame, release: str, key: str) -> DataFrame:
    """Per release: roster size, keys new since the previous release, keys dropped.

    A key is new at release i when it is absent at i - 1, and dropped at i
    when it was present at i - 1 but is absent at i. The earliest release has
    NULL new and dropped counts.
    """
    numbered, _ = with_position(roster, release)
    w = Window.partitionBy(key).orderBy("_idx")
    marked = numbered.select(
        key,
        release,
        "_idx",
        (F.coalesce(F.lag("_idx").over(w), F.lit(-2)) != F.col("_idx") - 1).alias("_new"),
        (F.coalesce(F.lead("_idx").over(w), F.lit(-2)) != F.col("_idx") + 1).alias("_gone_next"),
    )
    present = marked.groupBy("_idx", release).agg(
        F.count(F.lit(1)).alias("n_providers"), F.count_if("_new").alias("_n_new")
    )
    # A key present at i with no row at i + 1 is dropped at release i + 1.
    gone = marked.where("_gone_next").groupBy((F.col("_idx") + 1).alias("_idx")).agg(
        F.count(F.lit(1)).alias("_n_dropped")
    )
    out = present.join(gone, "_idx", "left")
    first = F.col("_idx") == 0
    return out.select(
        F.col(release),
        F.coalesce("n_providers", F.lit(0)).cast("long").alias("n_providers"),
        F.when(~first, F.coalesce("_n_new", F.lit(0))).cast("long").alias("n_new"),
        F.when(~first, F.coalesce("_n_dropped", F.lit(0))).cast("long").alias("n_dropped"),
    ).orderBy(release)


def roster_stability(roster: DataFrame, release: str, key: str) -> DataFrame:
    """Keys present in every release, in any release, and in only some."""
    n_releases = roster.select(F.count_distinct(release).alias("n")).scalar()
    per_key = roster.groupBy(key).agg(F.count_distinct(release).alias("_seen"))
    return per_key.agg(
        F.count_if(F.col("_seen") == n_releases).alias("in_every"),
        F.count(F.lit(1)).alias("in_any"),
    ).select(
        n_releases.cast("long").alias("n_vintages"),
        F.col("in_every").cast("long").alias("in_every"),
        F.col("in_any").cast("long").alias("in_any"),
        (F.col("in_any") - F.col("in_every")).cast("long").alias("in_some"),
    )


def presence_spells(roster: DataFrame, release: str, key: str) -> DataFrame:
    """Maximal runs of consecutive releases in which each key is present.

    With a bounded number of releases, a run's ends are the lowest and
    highest release positions (a hash aggregate) mapped back to their labels;
    beyond the bound the labels travel with the positions in a struct.
    """
    labels = release_labels(roster, release)
    if labels is not None:
        numbered, last = roster.withColumn("_idx", position_of(release, labels)), len(labels) - 1
    else:
        numbered, last = with_position(roster, release)
    w = Window.partitionBy(key).orderBy("_idx")
    islands = numbered.withColumn("_island", F.col("_idx") - F.row_number().over(w))
    if labels is not None:
        label_at = F.array(*[F.lit(v) for v in labels])
        runs = islands.groupBy(key, "_island").agg(
            F.min("_idx").alias("_from"), F.max("_idx").alias("_to"), F.count(F.lit(1)).alias("n_vintages")
        )
        first, last_label = F.get(label_at, F.col("_from")), F.get(label_at, F.col("_to"))
        first_idx, last_idx = F.col("_from"), F.col("_to")
    else:
        runs = islands.groupBy(key, "_island").agg(
            F.min(F.struct("_idx", release)).alias("_first"),
            F.max(F.struct("_idx", release)).alias("_last"),
            F.count(F.lit(1)).alias("n_vintages"),
        )
        first, last_label = F.col(f"_first.{release}"), F.col(f"_last.{release}")
        first_idx, last_idx = F.col("_first._idx"), F.col("_last._idx")
    return runs.select(
        key,
        first.alias("first_vintage"),
        last_label.alias("last_vintage"),
        F.col("n_vintages").cast("long").alias("n_vintages"),
        (first_idx != 0).alias("entered"),
        (last_idx != last).alias("exited"),
    )


def join_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Sizes and overlap of two distinct key sets, from one full outer join."""
    l = left.select(key).distinct().withColumn("_l", F.lit(True))
    r = right.select(key).distinct().withColumn("_r", F.lit(True))
    both = l.join(r, key, "full_outer")
    counts = both.agg(
        F.count_if(F.col("_l").isNotNull()).alias("n_left"),
        F.count_if(F.col("_r").isNotNull()).alias("n_right"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("n_matched"),
    )
    return counts.select(
        "n_left",
        "n_right",
        "n_matched",
        (F.col("n_left") - F.col("n_matched")).alias("n_left_only"),
        (F.col("n_right") - F.col("n_matched")).alias("n_right_only"),
    )
