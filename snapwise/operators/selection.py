"""Find rows by their place in a total order, without sorting the table.

A sample of the sort keys gives a lower and an upper guess for the wanted place;
one count over the keys tells which side of each guess it lies on. This is
repeated on the rows between the guesses until few are left to sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

SAMPLE = 4000


def sort_key(order_by: Sequence[str], values: dict[str, Column] | None = None) -> Column:
    """The sort columns as one value that compares like them: ascending, NULLs last."""
    parts = []
    for i, name in enumerate(order_by):
        part = F.col(name) if values is None else values[name]
        parts += [part.isNull().alias(f"n{i}"), part.alias(f"v{i}")]
    return F.struct(*parts)


def literal_key(df: DataFrame, order_by: Sequence[str], row: Row) -> Column:
    """The :func:`sort_key` of ``row``, as a constant."""
    return sort_key(order_by, {c: F.lit(row[c]).cast(df.schema[c].dataType) for c in order_by})


def rows_at(df: DataFrame, order_by: Sequence[str], places: Sequence[int], at_once: int) -> list[Row]:
    """The ``order_by`` values of the rows at ``places`` (from 0) in ascending order, NULLs last.

    No two rows may agree in all of ``order_by``. At most ``at_once`` rows are
    sorted in one task. ``df`` is read several times, so it should be stored.
    """
    keys = df.select(*order_by)

    def sorted_rows(band: DataFrame, wanted: Sequence[int]) -> list[Row]:
        place = F.row_number().over(Window.orderBy(sort_key(order_by)))
        return band.withColumn("_place", place).where(F.col("_place").isin([p + 1 for p in wanted])).orderBy("_place").collect()

    total = keys.count()
    if total <= at_once:
        return sorted_rows(keys, places)
    return [row for place in places for row in sorted_rows(*_narrowed(keys, order_by, place, total, at_once))]


def _narrowed(keys: DataFrame, order_by: Sequence[str], place: int, rows: int, at_once: int) -> tuple[DataFrame, list[int]]:
    """At most ``at_once`` consecutive rows around ``place``, and its place among them."""
    key, band, turn = sort_key(order_by), keys, 0
    while rows > at_once:
        step, turn = max(1, rows // SAMPLE), turn + 1
        sample = band.where(F.pmod(F.xxhash64(*order_by, F.lit(turn)), F.lit(step)) == 0)
        sample = sample.orderBy(key).collect()
        near = place * len(sample) // rows
        margin = 1 if step == 1 else 2 * math.isqrt(len(sample)) + 1
        bounds = [literal_key(keys, order_by, sample[i]) for i in (near - margin, near + margin) if 0 <= i < len(sample)]
        if not bounds:
            continue
        below = band.agg(*[F.count_if(key < bound) for bound in bounds]).first()
        edges = [(0, None), *zip(below, bounds), (rows, None)]
        for (start, low), (stop, high) in zip(edges, edges[1:]):
            if start <= place < stop:
                band = band if low is None else band.where(key >= low)
                band = band if high is None else band.where(key < high)
                place, rows = place - start, stop - start
                break
    return band, [place]
