"""Snapshot selection and first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, label: str, newest=None) -> DataFrame:
    """Rows whose ``label`` equals the table-wide maximum of ``label``.

    This is "the newest release of the whole table", not newest per key: a
    key missing from the newest release drops out. When the caller already
    knows the maximum (``newest``) it is used as a literal, which Spark pushes
    into the scan and uses for partition pruning; otherwise the maximum is a
    scalar subquery evaluated at run time.
    """
    if newest is not None:
        return df.where(F.col(label) == F.lit(newest))
    return df.where(F.col(label) == df.select(F.max(label)).scalar())


def first_seen(df: DataFrame, key: str, date: str, name: str = "first_seen_date") -> DataFrame:
    """Earliest ``date`` per ``key`` over all rows (partially aggregated)."""
    return df.groupBy(key).agg(F.min(date).alias(name))
