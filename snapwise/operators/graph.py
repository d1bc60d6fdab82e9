"""Connected components by contraction with pointer jumping.

Every node points at its smallest neighbour (or itself), pointers are followed
to their roots by repeated doubling, and the graph is contracted onto the
roots. A chain of a thousand links needs about ten doublings, not a thousand
passes. Hubs are safe: minima are partially aggregated before the shuffle, and
the joins read stored tables, so adaptive execution can split a skewed side.
No pairs of entities are ever produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.sources.sinks import materialize


def edge_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``.

    ``component`` is the smallest node id reachable. Self-links and repeated
    links are allowed; rows with a NULL end are ignored.
    """
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    edges = materialize(edges.distinct(), "edges")
    labels = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct().select(
        "node", F.col("node").alias("component")
    )
    edges = edges.where(F.col("src") != F.col("dst"))
    while not edges.isEmpty():
        roots = _roots(edges)
        labels = materialize(
            labels.join(roots.select(F.col("node").alias("component"), "parent"), "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            ),
            "components",
        )
        for end in ("src", "dst"):
            edges = edges.join(roots.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_root")), end)
        edges = materialize(
            edges.where(F.col("src_root") != F.col("dst_root"))
            .select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst"))
            .distinct(),
            "edges",
        )
    return labels


def _roots(edges: DataFrame) -> DataFrame:
    """``(node, parent)`` with each node's pointers followed to the root."""
    both = edges.union(edges.select("dst", "src"))
    parents = materialize(
        both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("parent")), "parents"
    )
    while True:
        twice = _follow(parents, parents)
        # A node whose second and fourth ancestors agree has reached its root.
        jumped = materialize(_follow(twice, twice, keep=True), "parents")
        parents = jumped.select("node", "parent")
        if jumped.where(F.col("parent") != F.col("_before")).isEmpty():
            return parents


def _follow(pointers: DataFrame, onward: DataFrame, keep: bool = False) -> DataFrame:
    """Replace each pointer by the pointer of the node it names."""
    onward = onward.select(F.col("node").alias("_before"), F.col("parent").alias("_next"))
    moved = pointers.withColumnRenamed("parent", "_before").join(onward, "_before")
    return moved.select("node", F.col("_next").alias("parent"), *(["_before"] if keep else []))


def connected_components(edges: DataFrame, entity: str, value: str, nodes: DataFrame | None = None) -> DataFrame:
    """``(entity, component)`` where ``component`` is the smallest entity id
    reachable through shared ``value``s. ``nodes`` adds unlinked entities."""
    links = materialize(edges.select(entity, value).where(F.col(value).isNotNull()).distinct(), "links")
    first = materialize(links.groupBy(value).agg(F.min(entity).alias("src")), "first-entities")
    found = edge_components(links.join(first, value).select("src", F.col(entity).alias("dst")))
    found = found.withColumnRenamed("node", entity)
    if nodes is None:
        return found
    return (
        nodes.select(entity).distinct().join(found, entity, "full")
        .select(entity, F.coalesce("component", entity).alias("component"))
    )
