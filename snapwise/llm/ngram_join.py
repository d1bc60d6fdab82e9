"""Find near-duplicate documents: MinHash banding, then exact n-gram Jaccard.

1. Each text becomes a set of hashed word n-grams and a MinHash signature, cut
   into bands. Rows with the same n-grams form one class and are compared once.
2. A shuffle on band hashes brings classes together that may be similar. They
   are linked to the smallest class of their bucket, never pair by pair, and the
   linked classes form candidate groups.
3. All classes of a candidate group are compared on their full n-gram sets. A
   large group is cut into blocks, and every pair of blocks is one bounded unit
   of work that returns link counts and a spanning forest, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.llm.columns import unclashing
from snapwise.llm.groups import sorted_groups
from snapwise.llm.words import bounded, coded_words, segment_sums
from snapwise.operators.graph import edge_components
from snapwise.operators.key_filter import with_possible_match
from snapwise.sources.sinks import materialize

# Classes in a block; a unit of work compares two blocks at most.
BLOCK = 512
COLUMNS = 4096


def choose_bands(threshold: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` hashes so that a pair at ``threshold`` shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))


def choose_rows(threshold: float, recall: float, hashes: int = 150) -> int:
    """The most hashes to a band, so the fewest false candidates, that reach ``recall`` with at most ``hashes`` in all."""
    fitting = (r for r in range(1, hashes + 1) if r * choose_bands(threshold, recall, r) <= hashes)
    return max(fitting, default=1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalising multiply-and-shift hash)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hashed_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and bounds between texts.

    Words are compared in lower case. A text of fewer than ``n`` words has one
    n-gram, all its words; a text without words has none.
    """
    words, codes, bounds = coded_words(texts)
    value = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)
    value = mixed(value.astype(np.uint64))[codes]
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    gram = np.zeros(len(value), np.uint64)
    for j in range(n):
        gram[: len(value) - j] = gram[: len(value) - j] * multiplier + value[j:]
    count = np.diff(bounds)
    keep = np.ones(len(value), bool)
    for i in np.flatnonzero((count > 0) & (count < n)):
        whole = np.uint64(count[i])
        for v in value[bounds[i] : bounds[i + 1]]:
            whole = (whole * multiplier + v) & np.uint64(0xFFFFFFFFFFFFFFFF)
        gram[bounds[i]] = whole
        keep[bounds[i] + 1 : bounds[i + 1]] = False
    for j in range(1, n):
        ends = bounds[1:][count >= n] - j
        keep[ends] = False
    return mixed(gram[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]


def signatures(docs: DataFrame, n: int, bands: int, rows: int, seed: int = 7) -> DataFrame:
    """``(row_key, doc_id, node, buckets)``: ``node`` names the class of texts
    with the same n-grams, NULL without words; ``buckets`` are band hashes."""
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in bounded(batches):
                grams, bounds = hashed_ngrams(batch.column("text"), n)
                has = np.flatnonzero(np.diff(bounds))
                starts = bounds[:-1][has]
                node = segment_sums(mixed(grams), bounds).view(np.int64)
                found = np.zeros((len(has), bands), np.uint64)
                for k, factor in enumerate(factors if len(has) else ()):
                    least = np.minimum.reduceat(grams * factor, starts)
                    found[:, k // rows] = mixed(found[:, k // rows] + least + np.uint64(k))
                sizes = np.zeros(batch.num_rows, np.int32)
                sizes[has] = bands
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                buckets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key"), batch.column("doc_id"), pa.array(node, mask=sizes == 0), buckets],
                    ["row_key", "doc_id", "node", "buckets"],
                )

    return docs.mapInArrow(task, "row_key long, doc_id long, node long, buckets array<long>")


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which sets of sorted distinct hashes have Jaccard similarity of ``threshold`` or more.

    N-grams held by the same sets are counted together, so near copies need few columns.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(m), sizes.astype(np.int64))
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    held = np.diff(np.append(starts, len(grams)))
    names = mixed(np.arange(1, m + 1, dtype=np.uint64))
    pattern = np.add.reduceat(names[owner], starts)
    shared = np.flatnonzero(held > 1)
    _, first, weight = np.unique(pattern[shared], return_index=True, return_counts=True)
    first = shared[first]
    common = np.zeros((m, m))
    for at in range(0, len(first), COLUMNS):
        some = first[at : at + COLUMNS]
        holds = np.zeros((m, len(some)), np.float32)
        for column, (start, size) in enumerate(zip(starts[some], held[some])):
            holds[owner[start : start + size], column] = 1
        common += (holds * weight[at : at + COLUMNS].astype(np.float32)) @ holds.T
    return common / (sizes[:, None] + sizes - common) >= threshold


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the smallest row reachable by links."""
    label = np.arange(len(linked))
    while True:
        new = label.copy()
        for start in range(0, len(label), BLOCK):
            rows = slice(start, start + BLOCK)
            near = np.where(linked[rows], label, len(label)).min(axis=1)
            new[rows] = np.minimum(label[rows], near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], F.coalesce(docs["text"].cast("string"), F.lit("")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9999, rows: int | None = None) -> DataFrame:
    """Link documents of ``docs(doc_id, text)`` whose word n-grams have Jaccard
    similarity of ``threshold`` or more.

    Returns one row per document: ``row_key, doc_id, class_id`` (smallest id
    reachable by links) and ``n_links`` (other rows linked directly, copies
    included). A text without words links with nothing. Repeated rows link with
    each other. Documents without an id take part, but name no class unless
    all of it lacks one. Other columns are ignored; an empty table gives no rows.
    """
    rows = rows or choose_rows(threshold, recall)
    source = docs.select(row_key(docs).alias("row_key"), F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    signed = materialize(signatures(source, n, choose_bands(threshold, recall, rows), rows), "signatures")
    members = signed.where("node is not null").select("node", F.explode("buckets").alias("bucket"))
    full = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    full = materialize(full.where("first != last").select("bucket", "first"), "buckets")
    groups = edge_components(members.join(full, "bucket").select(F.col("first").alias("src"), F.col("node").alias("dst")))

    classes = signed.where("node is not null").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies")
    )
    classes = materialize(classes.join(groups, "node", "left"), "text-classes")
    verified = _verify(source, classes.where("component is not null"), threshold, n)
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    joined = edge_components(verified.select(F.col("node").alias("src"), F.col("linked").alias("dst")))
    classes = classes.drop("component").join(joined, "node", "left").join(links, "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    least = classes.groupBy("component").agg(F.min("least_id").alias("class_id"))
    known = materialize(
        classes.join(least, "component").select(
            "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        ),
        "near-duplicates",
    )
    return signed.join(known, "node", "left").select(
        "row_key", "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def _verify(source: DataFrame, classes: DataFrame, threshold: float, n: int) -> DataFrame:
    """``(node, linked, links)``: per class and unit of work, rows linked to it
    and the smallest class reachable there."""
    sizes = classes.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    wanted = materialize(classes.join(sizes, "component").select("row_key", "node", "component", "copies", "blocks"), "candidates")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in bounded(batches):
                grams, bounds = hashed_ngrams(batch.column("text"), n)
                held = [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                at = batch.schema.get_field_index("text")
                yield batch.set_column(at, "grams", pa.array(held, pa.binary()))

    # Only texts of candidates are shuffled, and few others.
    texts = with_possible_match(source.select("row_key", "text"), F.col("row_key"), wanted.select("row_key"), "_wanted")
    rows = wanted.join(texts.where("_wanted"), "row_key").select("node", "component", "copies", "blocks", "text")
    rows = rows.mapInArrow(sets, "node long, component long, copies long, blocks int, grams binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("block", own).withColumn("_other", other)
    unit = F.xxhash64("component", F.least("block", "_other"), F.greatest("block", "_other"))
    rows = rows.select(unit.alias("unit"), "node", "copies", "block", (F.col("block") != F.col("_other")).alias("across"), "grams")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "unit"):
            node, at = np.unique(group.column("node").to_numpy(), return_index=True)
            group = group.take(at)
            held = [np.frombuffer(g, np.uint64) for g in group.column("grams").to_pylist()]
            with np.errstate(over="ignore"):
                linked = similar_pairs(held, threshold)
            np.fill_diagonal(linked, False)
            if group.column("across")[0].as_py():
                block = group.column("block").to_numpy()
                linked &= block[:, None] != block
            hit = linked.any(axis=1)
            links = linked @ group.column("copies").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[hit]) for c in (node, node[smallest_reachable(linked)], links)], ["node", "linked", "links"]
            )

    return materialize(
        rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "node long, linked long, links long"), "links"
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    All columns are kept; rows without an id or words stay, but of rows
    repeated with the same id and text one stays.
    """
    found = near_duplicates(docs, **settings)
    stays = F.col("doc_id").isNull() | (F.col("doc_id") == F.col("class_id"))
    touched = found.groupBy("row_key").agg(F.min(stays).alias("_stays"), F.count(F.lit(1)).alias("_rows"))
    touched = materialize(touched.where("not _stays or _rows > 1").select(F.col("row_key").alias("_key"), "_stays"), "touched")
    # Rows that neither go nor repeat are passed on where they are.
    rows = unclashing(docs, "doc_id", "text")
    names = rows.columns
    rows = with_possible_match(rows.withColumn("_key", row_key(rows)), F.col("_key"), touched.select("_key"), "_touched")
    rest = rows.where("_touched").join(touched, "_key", "left").where("coalesce(_stays, true)").dropDuplicates(["_key"])
    return rows.where("not _touched").select(*names).unionByName(rest.select(*names)).toDF(*docs.columns)
