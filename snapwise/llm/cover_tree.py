"""All pairs of embeddings within a cosine threshold, by dual tree traversal.

On unit vectors a cosine threshold is a distance. Vectors are dealt to the
nearest of a few pivots, the top level of the tree, and each cell is cut into
blocks that hold a cover tree: nested levels of centres whose radii halve, each
centre knowing how far its farthest descendant lies. Two trees are descended
together; a pair of nodes is dropped as soon as the distance of their centres
exceeds both covering radii plus the threshold. What remains is compared by
short vectors whose products are never below the cosines, and then exactly, so
no pair is lost. A pair of blocks returns link counts and a spanning forest,
never pairs.

Where vectors lie evenly in many dimensions no ball can be ruled out, and the
work grows with the square of the table. Its disk does not: blocks meet in
rounds, each of which ships a few copies of the table.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.llm.groups import sorted_groups
from snapwise.llm.ngram_join import smallest_reachable
from snapwise.llm.vectors import as_matrix
from snapwise.operators.graph import edge_components
from snapwise.sources.sinks import materialize, materialize_parts

BLOCK = 8_192
MAX_PIVOTS = 256
ROWS = 128
RADII = (1.0, 0.5, 0.25)
SHORT = 24  # length of short vectors
ROUNDING = 1e-5  # more than single precision can take from a product of short unit vectors
COPIES = 2  # of every tree that a round ships on average,
SHIPPED = 256  # unless these are fewer trees than this


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, from their inner products."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def build_tree(points: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Levels from one root down to the points themselves.

    Each level has ``centre`` (row of ``points``), ``parent`` (node of the level
    above) and ``reach`` (distance of the farthest descendant). A level whose
    nodes would hold fewer than four points on average repeats the one above, as
    do finer ones: comparing centres would cost about as much as comparing points.
    """
    chosen = np.zeros(1, np.int32)
    levels = [{"centre": chosen, "parent": np.zeros(1, np.int32)}]
    home = np.zeros(len(points), np.int32)  # node of the last level that each point descends from
    found = chosen, home
    for radius in RADII:
        found = found and _cover(points, chosen, radius)
        if not found:
            levels.append({"centre": chosen, "parent": np.arange(len(chosen), dtype=np.int32)})
            continue
        # A node hangs under its own centre's node; bounds are measured over the true descendants.
        parent = home[found[0]]
        chosen, home = found
        levels.append({"centre": chosen, "parent": parent})
    levels.append({"centre": np.arange(len(points), dtype=np.int32), "parent": home})
    _measure(points, levels)
    return levels


def _cover(points: np.ndarray, chosen: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Centres, ``chosen`` first, within ``radius`` of all points, and each point's centre; None if they are too many."""
    inside = np.full(len(points), -1, np.int32)
    centres: list[int] = list(chosen)  # nested: a centre stays one further down
    for start in range(0, len(points), ROWS):
        rows = np.arange(start, min(start + ROWS, len(points)))
        far = distances(points[rows], points[centres])
        best, near = far.argmin(axis=1), far.min(axis=1)
        for i in np.flatnonzero(near > radius):
            if near[i] > radius:  # no centre added meanwhile covers it
                centres.append(int(rows[i]))
                if len(centres) > len(points) / 4:
                    return None
                new = distances(points[rows], points[rows[i] : rows[i] + 1])[:, 0]
                closer = new < near
                best[closer], near[closer] = len(centres) - 1, new[closer]
        inside[rows] = best
    inside[centres] = np.arange(len(centres))
    return np.array(centres, np.int32), inside


def _measure(points: np.ndarray, levels: list[dict[str, np.ndarray]]) -> None:
    """Set ``reach`` to the exact distance of each node's farthest descendant."""
    node = np.arange(len(points))
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        apart = np.linalg.norm(points - points[level["centre"][node]], axis=1)
        level["reach"] = np.zeros(len(level["centre"]))
        np.maximum.at(level["reach"], node, apart)
        node = level["parent"][node]


def shortened(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Short vectors for two sets of unit vectors; their products are at least the cosines, but for ``ROUNDING``.

    They hold the parts along the directions in which the vectors vary most,
    and the length of the rest: the product of two rests is at most that of
    their lengths. The directions are fitted on up to 512 vectors; any would do.
    """
    some = np.concatenate([x[:: -(-len(x) // 256)] for x in (a, b)])
    along = np.linalg.svd(some, full_matrices=False)[2][: SHORT - 1].T
    parts = [x @ along for x in (a, b)]
    rests = [np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0)) for x in parts]
    return tuple(np.column_stack([x, rest]).astype(np.float32) for x, rest in zip(parts, rests))


def close_pairs(a: np.ndarray, tree_a: list, b: np.ndarray, tree_b: list, threshold: float) -> np.ndarray:
    """Matrix of which points of two trees have a cosine of ``threshold`` or more."""
    limit = np.sqrt(2 - 2 * threshold) + 1e-7
    open_pairs = np.ones((1, 1), bool)
    for level_a, level_b in zip(tree_a[:-1], tree_b[:-1]):
        bound = level_a["reach"][:, None] + level_b["reach"] + limit
        near = distances(a[level_a["centre"]], b[level_b["centre"]]) <= bound
        open_pairs = near & open_pairs[np.ix_(level_a["parent"], level_b["parent"])]
    linked = np.zeros((len(a), len(b)), bool)
    if not open_pairs.any():
        return linked
    short_a, short_b = shortened(a, b)
    home_a, home_b = tree_a[-1]["parent"], tree_b[-1]["parent"]
    order = np.argsort(home_a, kind="stable")  # points of a node share what is left to compare
    space = np.empty(ROWS * len(b), np.float32)
    for start in range(0, len(a), ROWS):
        rows = order[start : start + ROWS]
        columns = np.flatnonzero(open_pairs[np.unique(home_a[rows])].any(axis=0)[home_b])
        if not len(columns):
            continue
        product = space[: len(rows) * len(columns)].reshape(len(rows), -1)
        np.matmul(short_a[rows], (short_b if len(columns) == len(b) else short_b[columns]).T, out=product)
        hit = product.max(axis=1) >= threshold - ROUNDING
        if hit.any():
            rows, columns = rows[hit], columns[(product[hit] >= threshold - ROUNDING).any(axis=0)]
            linked[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= threshold
    return linked


def smallest_across(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column, the smallest row reachable by links between rows and columns.

    Every row and column has a link.
    """
    n = len(linked)
    label = np.arange(n)
    while True:
        column = np.full(linked.shape[1], n)
        for start in range(0, n, ROWS):
            rows = slice(start, start + ROWS)
            np.minimum(column, np.where(linked[rows], label[rows, None], n).min(axis=0), out=column)
        new = np.concatenate([np.where(linked[i : i + ROWS], column, n).min(axis=1) for i in range(0, n, ROWS)])
        new = new[new]
        if (new == label).all():
            return label, column
        label = new


def unpacked(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray, list]:
    """Ids, unit vectors and tree of a stored block."""
    ids, rows, tree = pickle.loads(packed.as_buffer())
    rows = rows.astype(np.float64)
    return ids, rows / np.linalg.norm(rows, axis=1, keepdims=True), tree


def linked_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all ``vectors(vec_id, vector)`` with a cosine of ``threshold`` or more.

    Returns ``vec_id, n_links, component_id`` for vectors with links. The input
    comes from :func:`usable_vectors`: one row per id, all of one length. Equal
    vectors link; an empty table gives no rows.
    """
    total = vectors.count()
    pivot_rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_PIVOTS, -(-total // BLOCK) or 1)).collect()
    if not pivot_rows:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    pivots = np.array([r["vector"] for r in pivot_rows])
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = as_matrix(batch.column("vector"))
                far = distances(points / np.linalg.norm(points, axis=1, keepdims=True), pivots)
                yield batch.append_column("cell", pa.array(far.argmin(axis=1))).append_column("apart", pa.array(far.min(axis=1)))

    dealt = materialize(vectors.mapInArrow(deal, "vec_id long, vector array<double>, cell long, apart double"), "cells")
    cells = {r["cell"]: r for r in dealt.groupBy("cell").agg(F.max("apart").alias("reach"), F.count(F.lit(1)).alias("n")).collect()}
    limit = np.sqrt(2 - 2 * threshold) + 1e-7
    between = distances(pivots, pivots)
    blocks = {c: -(-r["n"] // BLOCK) for c, r in cells.items()}
    near = {c: [o for o in cells if between[c, o] <= cells[c]["reach"] + cells[o]["reach"] + limit] for c in cells}
    facts = [(c, blocks[c], [(o, blocks[o]) for o in near[c]]) for c in cells]
    facts = vectors.sparkSession.createDataFrame(facts, "cell long, blocks int, partners array<struct<cell:long,blocks:int>>")

    # One row per tree, then one per tree and partner: at most MAX_PIVOTS rows of facts are broadcast.
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("long")
    placed = dealt.join(F.broadcast(facts.drop("partners")), "cell").withColumn("tree", F.col("cell") * (1 << 32) + own)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "tree"):
            rows = as_matrix(group.column("vector"))
            single = rows.astype(np.float32)
            tree = build_tree(rows / np.linalg.norm(rows, axis=1, keepdims=True))
            # Half the size where single precision holds the same values.
            packed = pickle.dumps((group.column("vec_id").to_numpy(), single if (single == rows).all() else rows, tree))
            yield pa.RecordBatch.from_arrays(
                [group.column("cell")[:1].combine_chunks(), group.column("tree")[:1].combine_chunks(), pa.array([packed], pa.binary())],
                ["cell", "tree", "packed"],
            )

    placed = placed.select("cell", "tree", "vec_id", "vector").repartition("tree").sortWithinPartitions("tree")
    trees = materialize(placed.mapInArrow(grow, "cell long, tree long, packed binary"), "trees")
    partners = trees.join(F.broadcast(facts.select("cell", F.explode("partners").alias("p"))), "cell")
    partners = partners.select("tree", "packed", F.col("p.cell").alias("_cell"), F.explode(F.sequence(F.lit(0), F.col("p.blocks") - 1)).alias("_block"))
    other = F.col("_cell") * (1 << 32) + F.col("_block")
    pairs = partners.select(F.xxhash64(F.least("tree", other), F.greatest("tree", other)).alias("unit"), "tree", "packed")

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "unit"):
            sides = [unpacked(p) for p in group.column("packed")]
            (ids_a, a, tree_a), (ids_b, b, tree_b) = sides[0], sides[-1]
            linked = close_pairs(a, tree_a, b, tree_b, threshold)
            if len(sides) == 1:
                np.fill_diagonal(linked, False)
            left, right = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(left):
                continue
            linked, ids_a, ids_b = linked[np.ix_(left, right)], ids_a[left], ids_b[right]
            if len(sides) == 1:
                ids, links, label = ids_a, linked.sum(axis=1), smallest_reachable(linked)
            else:
                ids, links = np.concatenate([ids_a, ids_b]), np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
                label = np.concatenate(smallest_across(linked))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, ids_a[label], links)], ["vec_id", "linked", "links"])

    # Each round takes a share of the pairs, and its shuffle files are freed before the next.
    shipped = sum(blocks[c] * blocks[o] for c in cells for o in near[c])
    rounds = -(-shipped // max(COPIES * sum(blocks.values()), SHIPPED))
    shares = (pairs.where(F.pmod("unit", F.lit(rounds)) == i) for i in range(rounds))
    found = materialize_parts(
        (s.repartition("unit").sortWithinPartitions("unit").mapInArrow(traverse, "vec_id long, linked long, links long") for s in shares),
        "vector-links",
    )
    groups = edge_components(found.select(F.col("vec_id").alias("src"), F.col("linked").alias("dst")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return counts.join(groups.withColumnRenamed("node", "vec_id"), "vec_id").select("vec_id", "n_links", F.col("component").alias("component_id"))
