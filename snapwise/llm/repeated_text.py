"""Remove long byte strings that an earlier document already holds.

Finding repeats takes the suffix order of all texts, built blockwise so that no
task needs more than one bucket of it:

1. Every 50-byte window is assigned to the 24-byte string in it with the
   smallest hash, its anchor. Equal windows have equal anchors, so anchors deal
   windows into buckets that can be sorted apart. Text around an anchor that a
   smaller document of the same batch repeats is settled on the spot, so a
   passage in very many documents reaches its bucket about once a batch.
   Anchors that occur in one row only are dropped.
2. The text around the remaining anchors is shipped to its bucket and its
   suffixes are sorted with a difference cover. Equal neighbours of 50 bytes or
   more are one repeated string; its smallest document keeps it.
3. The others get the spans to remove, which are cut from their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.llm.groups import sorted_groups
from snapwise.llm.ngram_join import mixed, row_key
from snapwise.llm.suffix_order import sorted_suffixes
from snapwise.llm.words import bounded
from snapwise.sources.sinks import materialize

ANCHOR = 24  # shorter ones recur by chance in most texts
CHUNK = 1 << 20
BUCKET_BYTES = 4 << 20
BLOCK = 4  # buckets' worth of text whose rows get their anchors back together
ANCHORS = np.dtype([("hash", "<u4"), ("start", "<u4"), ("more", "u1")])  # windows start .. start + more


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as UTF-8, and the bounds between them."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = texts.offset
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[first : first + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, bounds


def find_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, first and last start."""
    ends = bounds[1:] - length  # last window of each text
    usable = np.zeros(len(data) + 1, np.int32)
    fits = ends >= bounds[:-1]
    np.add.at(usable, bounds[:-1][fits], 1)
    np.add.at(usable, ends[fits] + 1, -1)
    usable = np.cumsum(usable[:-1]) > 0
    width = length - ANCHOR + 1
    found = []
    for at in range(0, len(data) - length + 1, CHUNK):
        part = data[at : at + CHUNK + length - 1]
        word = part.astype(np.uint64)
        for step in (1, 2, 4):
            word = word[:-step] | (word[step:] << np.uint64(8 * step))
        hashed = np.zeros(len(part) - ANCHOR + 1, np.uint64)
        for step in range(0, ANCHOR, 8):
            hashed = mixed(hashed * np.uint64(0x9E3779B97F4A7C15) + word[step : step + len(hashed)])
        place = np.uint64((1 << 24) - 1)
        least = (hashed & ~place) | np.arange(len(hashed), dtype=np.uint64)
        step = 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < width:
            least = np.minimum(least[: step - width], least[width - step :])
        starts = np.flatnonzero(usable[at : at + len(least)])
        if not len(starts):
            continue
        anchor = (least[starts] & place).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
        last = np.append(new[1:], len(starts)) - 1
        found.append((hashed[anchor[new]], starts[new] + at, starts[last] + at))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _split(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of equal values."""
    edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)] if len(values) else []
    return zip(edges, edges[1:])


def held_before(ids: np.ndarray, hashed: np.ndarray, begin: np.ndarray, end: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Whether a snippet ``data[begin:end]`` also stands in one of a smaller document."""
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.full(len(data) + 1, base)
    powers[0] = 1
    powers = np.cumprod(powers)
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:-1])])
    # Brought to one power of the base, equal strings have equal sums wherever they stand.
    content = (total[end] - total[begin]) * powers[len(data) - begin] + hashed + (end - begin).astype(np.uint64)
    _, kind = np.unique(content, return_inverse=True)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, ids)
    return least[kind] < ids


def _repeated_anchors(source: DataFrame, length: int, buckets: int) -> DataFrame:
    """``(row_key, buckets, counts, anchors)``: anchors of each row that other rows hold too.

    ``anchors`` are ordered by bucket, with ``counts`` of them in each of ``buckets``.
    Negative buckets hold settled ones: all their windows are repeats.
    """

    blocks = buckets // BLOCK + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in bounded(batches):
                data, bounds = text_bytes(batch.column("text"))
                keys = batch.column("row_key").to_numpy()
                hashed, first, last = find_anchors(data, bounds, length)
                row = np.searchsorted(bounds, first, side="right") - 1
                bucket = ((hashed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                settled = held_before(batch.column("doc_id").to_numpy()[row], hashed, first, last + length, data)
                bucket = np.where(settled, -1 - keys[row] % buckets, bucket)
                order = np.lexsort((row, bucket))
                packed = np.empty(len(order), ANCHORS)
                packed["hash"], packed["start"], packed["more"] = hashed[order], (first - bounds[row])[order], (last - first)[order]
                rows = []
                for a, b in _split(bucket[order]):
                    own, counts = np.unique(row[order[a:b]], return_counts=True)
                    rows.append((bucket[order[a]], keys[own].tobytes(), counts.astype("<i4").tobytes(), packed[a:b].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "keys", "counts", "anchors"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "bucket"):
            join = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
            packed, row = join("anchors", ANCHORS), np.repeat(join("keys", "<i8"), join("counts", "<i4"))
            order = np.argsort(packed["hash"], kind="stable")
            hashed, own = packed["hash"][order], row[order]
            starts = np.flatnonzero(np.concatenate([[True], hashed[1:] != hashed[:-1]]))
            several = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
            bucket = group.column("bucket")[0].as_py()
            kept = order[np.repeat(several | (bucket < 0), np.diff(np.append(starts, len(own))))]
            kept = kept[np.lexsort((packed["start"][kept], row[kept], row[kept] % blocks))]
            if len(kept):  # a repeated row has the same anchors again
                own, start = row[kept], packed["start"][kept]
                kept = kept[np.concatenate([[True], (own[1:] != own[:-1]) | (start[1:] != start[:-1])])]
            rows = []
            for a, b in _split(row[kept] % blocks):
                own, counts = np.unique(row[kept[a:b]], return_counts=True)
                rows.append((own[0] % blocks, bucket, own.tobytes(), counts.astype("<i4").tobytes(), packed[kept[a:b]].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "bucket", "keys", "counts", "anchors"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "block"):
            join = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
            packed, counts = join("anchors", ANCHORS), join("counts", "<i4")
            row = np.repeat(join("keys", "<i8"), counts)
            cells = pc.binary_length(group.column("counts")).to_numpy() // 4
            bucket = np.repeat(np.repeat(group.column("bucket").to_numpy(), cells), counts)
            order = np.lexsort((bucket, row))
            row, bucket, packed = row[order], bucket[order], packed[order]
            rows = []
            for a, b in _split(row):
                own, counts = np.unique(bucket[a:b], return_counts=True)
                rows.append((row[a], own.tobytes(), counts.astype("<i4").tobytes(), packed[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["row_key", "buckets", "counts", "anchors"])

    dealt = source.select("row_key", "doc_id", "text").mapInArrow(deal, "bucket long, keys binary, counts binary, anchors binary")
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket")
    # Anchors go back to their rows in blocks of rows, not one by one.
    picked = dealt.mapInArrow(pick, "block long, bucket long, keys binary, counts binary, anchors binary")
    picked = picked.repartition("block").sortWithinPartitions("block")
    return picked.mapInArrow(gather, "row_key long, buckets binary, counts binary, anchors binary")


def _spans(affected: DataFrame, length: int) -> DataFrame:
    """``(row_key, start, end)``: byte spans that a smaller document holds too."""

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            data, bounds = text_bytes(batch.column("text"))
            join = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)
            packed, bucket = join("anchors", ANCHORS), np.repeat(join("buckets", "<i8"), join("counts", "<i4"))
            row = np.repeat(np.arange(len(batch)), pc.binary_length(batch.column("anchors")).to_numpy() // ANCHORS.itemsize)
            order = np.argsort(bucket, kind="stable")
            row, packed, bucket = row[order], packed[order], bucket[order]
            keys, ids = batch.column("row_key").to_numpy()[row], batch.column("doc_id").to_numpy()[row]
            begin, size = bounds[row] + packed["start"], np.where(bucket < 0, 0, packed["more"].astype(np.int64) + length)
            rows = [
                (bucket[a], keys[a:b].tobytes(), ids[a:b].tobytes(), packed[a:b].tobytes(), data[_ranges(begin[a:b], size[a:b])].tobytes())
                for a, b in _split(bucket)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "keys", "ids", "anchors", "text"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for group in sorted_groups(batches, "bucket"):
                join = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
                keys, ids, packed, text = join("keys", "<i8"), join("ids", "<i8"), join("anchors", ANCHORS), join("text", np.uint8)
                more = packed["more"].astype(np.int64)
                if group.column("bucket")[0].as_py() < 0:
                    at, start, end = np.arange(len(ids)), np.zeros(len(ids), np.int64), more + length
                else:
                    at, start, end = repeated_windows(ids, packed["hash"], more, text, length)
                begin = packed["start"][at].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array(begin + start), pa.array(begin + end)], ["row_key", "start", "end"])

    shipped = affected.mapInArrow(ship, "bucket long, keys binary, ids binary, anchors binary, text binary")
    shipped = shipped.repartition("bucket").sortWithinPartitions("bucket")
    return shipped.mapInArrow(find, "row_key long, start long, end long")


def repeated_windows(ids: np.ndarray, hashed: np.ndarray, more: np.ndarray, text: np.ndarray, length: int):
    """Windows that a smaller document holds, as ``(snippet, start, end)`` spans.

    Snippet ``i`` belongs to document ``ids[i]`` and holds ``more[i] + 1``
    windows; ``text`` has all snippets end to end.
    """
    size = more + length
    begin = np.cumsum(size) - size
    # Equal snippets are sorted once, for the smallest document that holds them.
    weight = mixed(np.arange(1, length + 256, dtype=np.uint64))[_ranges(np.zeros(len(size), np.int64), size)]
    content = np.add.reduceat(mixed(text.astype(np.uint64) + np.uint64(1)) * weight, begin) + hashed.astype(np.uint64) * np.uint64(size.max() + 1)
    _, one, kind = np.unique(content, return_index=True, return_inverse=True)
    least = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, ids)
    windows = more[one] + 1
    offset = np.cumsum(windows) - windows
    holder = np.repeat(least, windows)
    # Windows are equal only under equal anchors: a bucket with one snippet is in order already.
    _, anchor, shared = np.unique(hashed[one], return_inverse=True, return_counts=True)
    some = np.flatnonzero(shared[anchor] > 1)
    if len(some):
        joined = text[_ranges(begin[one[some]], size[one[some]])]
        where = np.cumsum(size[one[some]]) - size[one[some]]
        starts = _ranges(where, windows[some])
        window_of = np.zeros(len(joined), np.int64)
        window_of[starts] = _ranges(offset[some], windows[some])
        ordered, same = sorted_suffixes(joined, starts, length)
        window = window_of[ordered]
        runs = np.flatnonzero(~same)
        smallest = np.minimum.reduceat(holder[window], runs)
        holder[window] = np.repeat(smallest, np.diff(np.append(runs, len(window))))
    at = np.repeat(np.arange(len(ids)), more + 1)
    inner = _ranges(np.zeros(len(ids), np.int64), more + 1)
    hit = holder[offset[kind[at]] + inner] < ids[at]
    at, inner = at[hit], inner[hit]
    if not len(at):
        return at, inner, inner
    new = np.concatenate([[True], (np.diff(at) != 0) | (np.diff(inner) != 1)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return at[first], inner[first], inner[last] + length


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = False) -> DataFrame:
    """Remove each byte of ``docs(doc_id, text)`` covered by a string of ``length``
    bytes that also starts in a document with a smaller id.

    Returns one row per row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal
    removed runs), ``kept_sha256`` and, with ``with_text``, the remaining
    ``kept_bytes``. Repeats are judged on the input texts and never cross
    documents. NULL texts count as empty; rows without an id are returned whole
    and remove nothing; rows that share an id do not remove from each other;
    other columns are ignored.
    """
    source = docs.select(
        row_key(docs).alias("row_key"), F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    usable = source.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    held = materialize(_repeated_anchors(usable, length, total // BUCKET_BYTES + 1), "repeated-anchors")
    affected = materialize(usable.dropDuplicates(["row_key"]).join(held, "row_key"), "affected")
    spans = materialize(_spans(affected, length), "repeated-spans")
    spans = spans.groupBy("row_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = []
            for text, starts, ends in zip(*(batch.column(c) for c in ("text", "starts", "ends"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, starts.values.to_numpy(), 1)
                np.add.at(depth, ends.values.to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                kept = data[~gone].tobytes()
                runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            removed, runs, digest, kept = zip(*rows)
            columns = [batch.column("row_key"), pa.array(removed), pa.array(runs), pa.array(digest), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "removed", "runs", "digest", "kept"])

    changed = affected.select("row_key", "text").join(spans, "row_key")
    changed = materialize(changed.mapInArrow(cut, "row_key long, removed long, runs long, digest string, kept binary"), "cut-texts")
    whole = source.select(
        "row_key", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"),
        *([F.col("text").cast("binary").alias("bytes")] if with_text else []),
    )
    return whole.join(changed, "row_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"), F.coalesce("runs", F.lit(0)).alias("n_spans"),
        F.coalesce("digest", "whole").alias("kept_sha256"), *([F.coalesce("kept", "bytes").alias("kept_bytes")] if with_text else []),
    )
