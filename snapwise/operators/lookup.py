"""Versioned code lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 200_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows; reads no more than rows + 1."""
    return df.limit(rows + 1).count() <= rows


def bounded_broadcast(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``rows`` rows."""
    return F.broadcast(df) if has_at_most(df, rows) else df


def versioned_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows: int = BROADCAST_ROW_LIMIT,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Decode ``fact`` with the lookup row of the same code *and* version.

    An exact left equi-join: unmatched fact rows keep NULL lookup columns, and
    a code with two definitions in one version yields two rows. The lookup
    is broadcast when its size check passes (``lookup_rows``, when the caller
    has counted it already), so the fact side never shuffles.
    """
    if lookup_rows is None:
        small = bounded_broadcast(lookup, rows)
    else:
        small = F.broadcast(lookup) if lookup_rows <= rows else lookup
    return fact.join(small, list(keys), "left")
