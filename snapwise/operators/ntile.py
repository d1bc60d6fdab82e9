"""Exact equal-count buckets (SQL ``NTILE``) computed without one global task.

``ntile(k) over (order by x)`` puts every row in a single task. Over a whole table
only the first row of each bucket is looked for, on the sort columns alone
(:mod:`snapwise.operators.selection`); each row is then compared with those few.

Places within groups (:func:`numbered`) need a sort. Its rows
are range-partitioned on the full sort key (value, then the tie-breaking
columns, so ties and NULLs are split like any other key), sorted inside each
range, and numbered locally with ``monotonically_increasing_id`` (partition
number in the upper bits, position within the partition in the lower 33
bits). A table with one row per range turns local positions into global
ones. The result equals ``F.ntile``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwise.operators.lookup import bounded_broadcast
from snapwise.operators.selection import literal_key, rows_at, sort_key
from snapwise.session import checkpoint_root
from snapwise.sources.sinks import materialize

# Target number of rows ranked by one task.
ROWS_PER_RANGE = 2_000_000
_LOW_BITS = 33


def bucket_of(position: Column, total: Column, k: int) -> Column:
    """NTILE bucket (1-based) of 0-based ``position`` among ``total`` rows.

    With ``q = total div k`` and ``r = total mod k`` the first ``r`` buckets
    hold ``q + 1`` rows and the rest hold ``q``.
    """
    q = F.floor(total / k)
    r = total - q * k
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / q) + 1)
        .cast("long")
    )


def ntile_buckets(
    df: DataFrame,
    k: int,
    value: str,
    tiebreak: Sequence[str],
    out: str,
    partition_by: Sequence[str] = (),
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add column ``out`` = NTILE(``k``) over ``partition_by`` ordered by
    ``value`` ascending with NULLs last, then ``tiebreak`` ascending.
    """
    if not partition_by:
        return _ntile_of_table(df, k, [value, *tiebreak], out, rows_per_range)
    placed = numbered(df, [value, *tiebreak], partition_by, rows_per_range)
    return placed.withColumn(out, bucket_of(F.col("_position"), F.col("_total"), k)).drop("_position", "_total")


def _ntile_of_table(df: DataFrame, k: int, order_by: list[str], out: str, at_once: int) -> DataFrame:
    """The rows are stored once; ``_row`` tells apart those equal in all of ``order_by``."""
    stored = materialize(df.withColumn("_row", F.monotonically_increasing_id()), "ntile-rows")
    order = [*order_by, "_row"]
    size, larger = divmod(stored.count(), k)
    starts = sorted({i * size + min(i, larger) for i in range(1, k)} - {0, k * size + larger})
    first = [literal_key(stored, order, row) for row in rows_at(stored, order, starts, at_once)] if starts else []
    key = sort_key(order)
    bucket = sum((F.when(key >= row, 1).otherwise(0) for row in first), F.lit(1))
    return stored.withColumn(out, bucket.cast("long")).drop("_row")


def numbered(
    df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``_position``, each row's place from 0 within ``partition_by`` in
    ascending order (NULLs last), and ``_total``, the rows there.

    The input is checkpointed once (to the session's checkpoint folder) so
    the row count, the range sampling and the ranking read it instead of
    recomputing its lineage.
    """
    parts = list(partition_by)
    checkpoint_root(df.sparkSession)
    base = df.checkpoint(eager=True)
    ranges = max(1, math.ceil(base.count() / rows_per_range))
    order = [F.col(c).asc_nulls_last() for c in (*parts, *order_by)]
    local = (
        base.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_id", _LOW_BITS))
        .withColumn("_local", F.col("_id").bitwiseAND((1 << _LOW_BITS) - 1))
        .drop("_id")
        .checkpoint(eager=True)
    )
    # One row per (partition, range): at most `ranges` rows per partition key.
    # Rows of one partition key are contiguous inside a sorted range, so a
    # row's position within its (key, range) is its local id minus the first.
    sizes = local.groupBy(*parts, "_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    sizes = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).withColumn("_total", F.sum("_n").over(Window.partitionBy(*parts)))
    small = F.broadcast(sizes.drop("_n")) if not parts else bounded_broadcast(sizes.drop("_n"))
    joined = local.join(small, parts + ["_range"])
    position = F.col("_offset") + F.col("_local") - F.col("_first")
    return joined.withColumn("_position", position).drop("_range", "_local", "_first", "_offset")
