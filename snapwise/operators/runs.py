"""Runs of consecutive releases (gaps and islands) and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwise.operators.releases import MAX_RELEASES, literal_map, position_of


def release_table(df: DataFrame, release: str, date: str | None = None) -> DataFrame:
    """Distinct releases numbered 0.. in text order (a handful of rows)."""
    cols = [release] + ([date] if date else [])
    w = Window.orderBy(release)
    return df.select(*cols).dropDuplicates([release]).select(
        *cols, (F.row_number().over(w) - 1).alias("_idx")
    )


def validity_intervals(
    df: DataFrame, key: Sequence[str], release: str, date: str
) -> DataFrame:
    """Versions of ``key`` (which includes the tracked attributes) over releases.

    One row per ``key`` and maximal run of consecutive releases in which it
    occurs: ``valid_from`` is the first release's date, ``valid_to`` the date
    of the release after the run (NULL when the run reaches the newest
    release) and ``is_current`` whether it does. Identical rows add nothing.
    Release labels and dates are collected as metadata (bounded) and used as
    literal maps.
    """
    key = list(key)
    rows = df.where(F.col(release).isNotNull()).select(release, date).dropDuplicates([release])
    pairs = rows.limit(MAX_RELEASES + 1).collect()
    if len(pairs) > MAX_RELEASES:
        return _validity_intervals_joined(df, key, release, date)
    labels = sorted(r[0] for r in pairs)
    dates = {r[0]: r[1] for r in pairs}
    last = len(labels) - 1
    present = df.select(*key, release).distinct().withColumn("_idx", position_of(release, labels))
    runs = _runs(present, key)
    date_at = literal_map([(i, dates[v]) for i, v in enumerate(labels)])
    return runs.select(
        *key,
        F.try_element_at(date_at, F.col("_from")).alias("valid_from"),
        F.when(F.col("_to") != last, F.try_element_at(date_at, F.col("_to") + 1)).alias("valid_to"),
        (F.col("_to") == last).alias("is_current"),
    )


def _runs(present: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy("_idx")
    islands = present.withColumn("_island", F.col("_idx") - F.row_number().over(w))
    return islands.groupBy(*key, "_island").agg(F.min("_idx").alias("_from"), F.max("_idx").alias("_to"))


def _validity_intervals_joined(
    df: DataFrame, key: Sequence[str], release: str, date: str
) -> DataFrame:
    """Join-based variant of :func:`validity_intervals` for very many releases."""
    key = list(key)
    releases = release_table(df, release, date)
    last = releases.agg(F.max("_idx")).scalar()
    present = df.select(*key, release).distinct().join(releases.select(release, "_idx"), release)
    runs = _runs(present, key)
    starts = releases.select(F.col("_idx").alias("_from"), F.col(date).alias("valid_from"))
    ends = releases.select((F.col("_idx") - 1).alias("_to"), F.col(date).alias("valid_to"))
    out = runs.join(starts, "_from").join(ends, "_to", "left")
    return out.select(
        *key,
        "valid_from",
        F.when(F.col("_to") != last, F.col("valid_to")).alias("valid_to"),
        (F.col("_to") == last).alias("is_current"),
    )
