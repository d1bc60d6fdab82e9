"""Store tokenised documents as packed 64-bit words, and read them back.

A table of token ids is a Parquet folder of pages. A page holds whole documents
in ascending order of their ids: where each ends, and the token ids packed by
Simple-8b. Every word has a 4-bit selector and as many ids of equal width as fit
in the other 60 bits. Ids are packed in blocks of 256 that start on a word of
their own; the first word of each block is listed, so that all blocks of a page
are decoded at once, or one without the others.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwise.llm.words import bounded, coded_words
from snapwise.sources.sinks import read_table, write_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BLOCK = 256
# Bits of an id under selectors 2 to 15. Two words of selector 0 hold the lower
# and upper half of an id that needs more than 60 bits; selector 1 is not used.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
COUNTS = (60 // WIDTHS).astype(np.int64)
PAGE = "part int, page int, start long, n_ids long, doc_ids array<long>, ends array<long>, blocks binary, words binary"
MAX_CACHED_WORDS = 1_000_000
JOINED_WORDS = 200
# What CLIP's vocabulary tokenises apart: some word endings, runs of letters, digits, and runs of anything else.
CLIP_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
# Letters but those that are tokenised as a letter and an accent, such as İ: accents join the marks behind them.
LETTER = r"[^\P{L}İ\x{958}-\x{95F}\x{9DC}-\x{9DF}\x{A33}-\x{A36}\x{A59}-\x{A5E}\x{B5C}\x{B5D}\x{F43}-\x{F69}\x{FB1D}-\x{FB4E}]"
LATIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def packed(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, blocks)``: the ids as 64-bit words, and the first word of each block."""
    ids = ids.astype(np.uint64)
    n_blocks = -(-len(ids) // BLOCK)
    # Narrowest selector for each id, in one row per block. Zeros behind a row end never narrow a choice.
    need = np.zeros((n_blocks, BLOCK + int(COUNTS[0])), np.uint8)
    flat = np.zeros(n_blocks * BLOCK, np.uint8)
    flat[: len(ids)] = np.searchsorted(np.uint64(1) << WIDTHS, ids, side="right")
    need[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)
    # How many ids a word that starts at each id can take: the most whose widest fits.
    take, widest, size = np.zeros((n_blocks, BLOCK), np.uint8), need, 1
    for k in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[k])
        while size < count:
            step = min(size, count - size)
            widest = np.maximum(widest[:, : widest.shape[1] - step], widest[:, step:])
            size += step
        np.maximum(take, (widest[:, :BLOCK] <= k) * np.uint8(count), out=take)
    # Walk all blocks side by side, one word at a time.
    starts = np.zeros((n_blocks, BLOCK), bool)
    row, at = np.arange(n_blocks), np.zeros(n_blocks, np.int64)
    while len(row):
        starts[row, at] = True
        at = at + np.maximum(take[row, at], 1)
        more = at < BLOCK
        row, at = row[more], at[more]
    begin = np.flatnonzero(starts.ravel()[: len(ids)])
    count = take.ravel()[begin].astype(np.int64)
    escaped = count == 0
    kind = np.where(escaped, 0, len(COUNTS) - 1 - np.searchsorted(COUNTS[::-1], count))
    held = np.diff(np.append(begin, len(ids)))
    slot = np.arange(len(ids)) - np.repeat(begin, held)
    shifted = ids << (slot.astype(np.uint64) * np.repeat(WIDTHS[kind], held))
    body = np.bitwise_or.reduceat(shifted, begin) if len(begin) else shifted
    place = np.cumsum(1 + escaped) - 1 - escaped
    words = np.zeros(len(begin) + int(escaped.sum()), np.uint64)
    words[place] = np.where(escaped, body & np.uint64(0xFFFFFFFF), body | ((kind + 2).astype(np.uint64) << np.uint64(60)))
    words[place[escaped] + 1] = body[escaped] >> np.uint64(32)
    return words, place[np.searchsorted(begin, np.arange(n_blocks) * BLOCK)]


def unpacked(words: np.ndarray, blocks: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that :func:`packed` turned into ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    escaped = selector == 0
    second = escaped & (np.cumsum(escaped) % 2 == 0)
    kind = np.maximum(selector - 2, 0)
    count = np.where(escaped, ~second, COUNTS[kind]).astype(np.int64)
    # The last word of a block may have room for more ids than the block has.
    block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    before = np.cumsum(count) - count
    before -= before[blocks][block]
    count = np.minimum(count, np.minimum(BLOCK, n_ids - block * BLOCK) - before)
    slot = np.arange(n_ids) - np.repeat(np.cumsum(count) - count, count)
    width = np.repeat(WIDTHS[kind], count)
    ids = (np.repeat(words, count) >> (slot.astype(np.uint64) * width)) & ((np.uint64(1) << width) - np.uint64(1))
    wide = np.flatnonzero(escaped & ~second)
    ids[(np.cumsum(count) - count)[wide]] = words[wide] | (words[wide + 1] << np.uint64(32))
    return ids


def cuts_at_letters(settings: dict) -> bool:
    """Whether a vocabulary prepares texts as CLIP's does, by the settings in its file.

    Such texts are in lower case, and runs of letters and of marks are tokenised apart.
    """
    steps = [*(settings["normalizer"] or {}).get("normalizers", []), *(settings["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if [s.get("pattern", {}).get("Regex", s["type"]) for s in steps] != ["NFC", r"\s+", "Lowercase", CLIP_PIECES, "ByteLevel"]:
        return False
    # Tokens such as <|endoftext|> are found before texts are cut; none may end where a piece can.
    lasts = [token["content"][-1:] for token in settings["added_tokens"]]
    return not any(last in MARKS or last.isalpha() for last in lasts)


class WordIds:
    """Token ids of texts under a vocabulary that drops white space.

    No token of such a vocabulary runs from one word into the next, so each
    distinct word is tokenised once and looked up afterwards. Where letters and
    marks are tokenised apart, so are words and the marks behind them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that end a word
        self.closes[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        self.for_letters = None
        with open(path, encoding="utf-8") as file:
            if self.closes.any() and cuts_at_letters(json.load(file)):
                # The same model without the steps that leave lower-case Latin letters as they are.
                self.for_letters = Tokenizer(self.tokenizer.model)
                steps = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
                self.for_letters.pre_tokenizer = pre_tokenizers.Sequence(steps)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pieces(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Parts of words that are tokenised on their own, in a row, and the first part of each word."""
        words, first = words.cast(pa.large_string()), np.arange(len(words))
        if not self.for_letters:
            return words, first
        bare = pc.ascii_rtrim(words, MARKS)
        n_marks = pc.subtract(pc.binary_length(words), pc.binary_length(bare)).to_numpy()
        behind_letter = pc.match_substring_regex(bare, f"{LETTER}$").to_numpy(zero_copy_only=False)
        marked = (n_marks > 0) & behind_letter
        _, offsets, text = words.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
        cuts = (offsets[1:] - n_marks)[marked]
        offsets = np.insert(offsets, np.flatnonzero(marked) + 1, cuts)
        parts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), text)
        parts = pc.if_else(pc.match_substring_regex(parts, LATIN), pc.utf8_lower(parts), parts)
        return parts, first + np.cumsum(marked) - marked

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word in the pool; new words are added to it."""
        if len(self.known) > MAX_CACHED_WORDS:
            self.forget()
        listed = words.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.known.get, listed, repeat(-1)), np.int64, len(listed))
        unknown = np.flatnonzero(places < 0)
        new = listed[unknown]
        if self.for_letters:
            latin = pc.match_substring_regex(words.take(pa.array(unknown)), LATIN).to_numpy(zero_copy_only=False)
            self._add_joined(new[latin].tolist(), self.for_letters)
        if self.closes.any():
            self._add_joined([w for w in new if w not in self.known and w.isalpha()], self.tokenizer)
        self._add_singly([w for w in new if w not in self.known])
        places[unknown] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        return places

    def _add_joined(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Tokenise words of letters many at a time, leaving out parts where one has several closing tokens."""
        for at in range(0, len(words), JOINED_WORDS * 50):
            part = words[at : at + JOINED_WORDS * 50]
            lines = [" ".join(part[i : i + JOINED_WORDS]) for i in range(0, len(part), JOINED_WORDS)]
            found = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
            last = np.flatnonzero(self.closes[ids])
            # Every word has a closing token; one with several makes the count differ.
            if len(last) == len(part):
                self._store(part, ids, np.diff(last, prepend=-1))

    def _add_singly(self, words: list[str]) -> None:
        found: list[list[int]] = []
        for at in range(0, len(words), 10_000):  # what the library returns is far larger than the ids
            found += [e.ids for e in self.tokenizer.encode_batch_fast(words[at : at + 10_000], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._store(words, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes)

    def _store(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words))))
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.pool = np.append(self.pool, ids)

    def encode_all(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``end_id``, and where each ends."""
        words, codes, bounds = coded_words(texts, lower=False)
        parts, first = self.pieces(words)
        parts = parts.dictionary_encode()
        own = self.numbers(parts.dictionary)[parts.indices.to_numpy()]
        sizes = np.diff(np.append(0, np.cumsum(self.sizes[own]))[np.append(first, len(own))])
        # The end id is one more word, which follows the last of each text.
        codes = np.insert(codes, bounds[1:], len(words))
        offsets = np.concatenate([[0], np.cumsum(np.append(sizes, 1))]) * 4
        pool = np.append(self._ids(own), np.uint32(end_id))
        listed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words) + 1, [None, pa.py_buffer(offsets), pa.py_buffer(pool)])
        _, offsets, ids = listed.take(pa.array(codes)).buffers()
        ends = np.frombuffer(offsets, np.int64, len(codes) + 1)[bounds[1:] + np.arange(1, len(bounds))] // 4
        return np.frombuffer(ids, np.uint32, ends[-1] if len(ends) else 0), ends

    def _ids(self, own: np.ndarray) -> np.ndarray:
        """The ids of words, given by their places in the pool, in a row."""
        sizes = self.sizes[own]
        return self.pool[np.arange(sizes.sum()) + np.repeat(self.starts[own] - np.cumsum(sizes) + sizes, sizes)]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One tokenizer for all tasks of a Python worker; a word's ids never change."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
    return WordIds(path)


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Tokenise ``docs(doc_id, text)`` into a table of token ids at ``path``, replacing it.

    Documents are stored in ascending order of ``doc_id``, missing ids first and
    repeated ones by a hash of their text. NULL and empty texts are one end id.
    The vocabulary must drop white space. Other columns are ignored; an empty
    table gives one without pages.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = word_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        for page, batch in enumerate(bounded(batches)):
            ids, ends = tokenizer.encode_all(batch.column("text"), end_id)
            words, blocks = packed(ids)
            row = {
                "part": part, "page": page, "start": start, "n_ids": len(ids), "doc_ids": batch.column("doc_id").to_pylist(),
                "ends": ends, "blocks": blocks.astype("<i8").tobytes(), "words": words.astype("<u8").tobytes(),
            }
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))
            start += len(ids)

    # The last two keys only spread repeated ids over several tasks.
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.withColumn("_text", F.xxhash64("text")).withColumn("_row", F.monotonically_increasing_id())
    order = ["doc_id", "_text", "_row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    write_table(rows.mapInArrow(task, PAGE), path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a table of token ids: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned 32-bit
    numbers, lowest byte first.
    """
    pages = read_table(spark, path, PAGE)
    parts = pages.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per task that wrote the table.
    parts = F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("_before")))
    pages = pages.join(parts, "part").withColumn("start", F.col("start") + F.col("_before"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                ids = unpacked(np.frombuffer(page["words"], "<u8"), np.frombuffer(page["blocks"], "<i8"), page["n_ids"])
                ends = np.array(page["ends"], np.int64)
                sizes = np.diff(ends, prepend=0)
                offsets = pa.array(np.append(0, ends) * 4, pa.int64())
                held = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4").tobytes())]
                )
                columns = [pa.array(page["doc_ids"], pa.int64()), pa.array(page["start"] + ends - sizes), pa.array(sizes), held.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return pages.select("start", "n_ids", "doc_ids", "ends", "blocks", "words").mapInArrow(
        task, "doc_id long, start long, n_tokens long, ids binary"
    )
