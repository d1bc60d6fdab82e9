"""Ordered release labels as metadata.

Releases (snapshot dates, years) are few. Their distinct labels are
collected once, with a hard bound on how many may reach the driver, and
turned into literal maps (label -> position, label -> next label), so
numbering rows by release needs no join and no broadcast. Beyond the bound
the callers fall back to a window over the distinct labels and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most distinct release labels turned into literal maps.
MAX_RELEASES = 10_000


def release_labels(df: DataFrame, release: str, limit: int = MAX_RELEASES) -> list | None:
    """Sorted distinct non-NULL labels, or None when there are more than ``limit``."""
    rows = df.where(F.col(release).isNotNull()).select(release).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows)


def literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv]) if pairs else F.create_map()


def position_of(release: str, labels: list) -> Column:
    """0-based position of the row's label among ``labels`` (NULL if absent)."""
    return F.try_element_at(literal_map([(v, i) for i, v in enumerate(labels)]), F.col(release))


def next_label_of(release: str, labels: list) -> Column:
    """The next greater label after the row's label (NULL for the last)."""
    return F.try_element_at(literal_map(list(zip(labels[:-1], labels[1:]))), F.col(release))


def numbered_by_join(df: DataFrame, release: str) -> DataFrame:
    """Fallback numbering for very many labels: window over distinct labels, then join."""
    labels = df.where(F.col(release).isNotNull()).select(release).distinct()
    idx = labels.select(release, (F.row_number().over(Window.orderBy(release)) - 1).alias("_idx"))
    return df.join(idx, release)


def with_position(df: DataFrame, release: str) -> tuple[DataFrame, int]:
    """``df`` with ``_idx`` = position of its release, and the last position."""
    labels = release_labels(df, release)
    if labels is not None:
        return df.withColumn("_idx", position_of(release, labels)), len(labels) - 1
    out = numbered_by_join(df, release)
    return out, out.agg(F.max("_idx")).first()[0]
