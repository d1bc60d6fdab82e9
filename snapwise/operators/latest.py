"""Latest row per key, chosen by an ordering, without sorting whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    The choice is a ``max`` over a struct ``(order..., columns...)``, an
    ordinary aggregate with map-side partial aggregation, so a key that holds
    a third of all rows is reduced inside each task before the shuffle.
    NULL sorts lowest inside the struct. Remaining ties are broken by the
    other columns, which makes the result deterministic.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in columns])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns if c not in keys])
    )
