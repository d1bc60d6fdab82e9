"""Word splitting over Arrow batches, shared by the text operators.

A word is a longest run of characters other than space, tab and line breaks
(code points 9 to 13 and 32). Texts are taken whole; batches are cut between
texts so that memory is bounded by the longest text, not by the row count.
Arrow keeps freed memory for later use; it is given back after the last batch,
as Python workers outlive their tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def bounded(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about 8 MB of text (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def coded_words(texts: pa.Array, lower: bool = True, pattern: str | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the code of every word in reading order, and bounds.

    The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``. NULL texts
    have none. With ``pattern`` texts are cut at exactly that string instead,
    and empty pieces are kept.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    pieces = pc.split_pattern(texts, pattern) if pattern else pc.ascii_split_whitespace(texts)
    bounds = pieces.offsets.to_numpy().astype(np.int64)
    flat = pieces.flatten()
    bounds = bounds - bounds[0]
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    words = coded.dictionary
    if not pattern:
        empty = pc.index(words, "").as_py()
        if empty >= 0:
            real = codes != empty
            bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
            codes = codes[real]
    return words, codes, bounds


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; 0 for empty segments."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
