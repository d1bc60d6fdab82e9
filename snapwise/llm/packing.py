"""Pack tokenised documents into fixed-length training sequences.

Each input partition is packed on its own in one pass: documents are tokenised,
cut if longer than a sequence, and placed by bounded-space best fit. A fixed
number of sequences stays open; an integer used as a bitset marks which amounts
of free space are on offer, so the tightest fit is one bit operation. When too
many are open, the fullest closes first. Nothing is shuffled, and a lost task
only repeats its own partition.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.llm.words import bounded, coded_words

# Pieces wait for placement until they hold this many tokens, so that longer ones go first.
WINDOW_TOKENS = 1 << 24
MAX_CACHED_WORDS = 1_000_000


class OpenSequences:
    """Best fit over at most ``limit`` open sequences of ``length`` tokens."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.open: list[list[int]] = [[] for _ in range(length + 1)]  # sequence numbers by free space
        self.offered, self.n_open, self.started = 0, 0, 0

    def place(self, size: int) -> tuple[int, int]:
        """``(sequence, offset)`` for a piece of ``size`` tokens."""
        fitting = self.offered >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open == self.limit:
                self._take((self.offered & -self.offered).bit_length() - 1)
            free, sequence = self.length, self.started
            self.started += 1
        if free > size:
            self.open[free - size].append(sequence)
            self.offered |= 1 << (free - size)
            self.n_open += 1
        return sequence, self.length - free

    def _take(self, free: int) -> int:
        self.n_open -= 1
        sequence = self.open[free].pop()
        if not self.open[free]:
            self.offered ^= 1 << free
        return sequence


class WordTokenizer:
    """Token ids of texts under a byte-level BPE file, cached by word.

    A text can be cut before every space and tokenised word by word unless it
    holds a token of the vocabulary that runs across such a cut, as some runs of
    spaces and no-break spaces do. Texts with one are tokenised whole.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        across = {token.decode(errors="ignore") for token in ranks if b" " in token[1:]}
        self.across = [t for t in across if not any(other != t and other in t for other in across)]
        self.special = list(special)
        self.cache: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; NULL counts as empty."""
        words, codes, bounds = coded_words(texts, lower=False, pattern=" ")
        if len(self.cache) > MAX_CACHED_WORDS:
            self.cache.clear()
        known, listed = [], words.to_pylist()
        for word in listed:
            ids = self.cache.get(word)
            if ids is None:
                ids = self.cache[word] = self.encode(" " + word).tobytes()
            known.append(ids)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        pool = np.frombuffer(b"".join(known), np.uint32)
        # What such a token holds between two spaces is a word of its text.
        held = set(listed)
        across = [t for t in self.across if held.issuperset(t.split(" ")[1:-1])]
        for i, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            own = codes[start:stop]
            text = texts[i].as_py() or ""
            if not text:
                yield np.zeros(0, np.uint32)
            elif any(t in text for t in across):
                yield self.encode(text)
            else:
                first = self.encode(text.split(" ", 1)[0])  # no space stands before it
                n = sizes[own[1:]]
                end = np.cumsum(n)
                at = np.arange(end[-1] if len(end) else 0) + np.repeat(starts[own[1:]] - end + n, n)
                yield np.concatenate([first, pool[at]])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    open_sequences: int = 4096,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Place every document of ``docs(doc_id, text)`` in sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, with ``with_ids``, the token ids themselves.
    Every document ends in ``end_id``; one longer than a sequence is cut, its
    first piece taking the remainder. NULL and empty texts are one end token;
    repeated rows are packed once each; other columns are ignored; an empty
    table gives no rows.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    names = [part.split()[0] for part in schema.split(", ")]
    if with_ids:
        schema += ", ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        bins = OpenSequences(length, open_sequences)
        first = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        held = 0

        def placed() -> pa.RecordBatch:
            waiting.sort(key=lambda p: -p[3])
            rows = [(*p[:5], first + s, at) for p in waiting for s, at in [bins.place(p[3])]]
            columns = [pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*rows))]
            if with_ids:
                columns.append(pa.array([p[5] for p in waiting], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, [*names, *(["ids"] if with_ids else [])])

        for batch in bounded(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode_all(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    raw = ids[start:stop].tobytes()
                    waiting.append((doc_id, piece, start, stop - start, zlib.crc32(raw), raw if with_ids else None))
                held += len(ids)
            if held >= WINDOW_TOKENS:
                yield placed()
                waiting.clear()
                held = 0
        if waiting:
            yield placed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)
