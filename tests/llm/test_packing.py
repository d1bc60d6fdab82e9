import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapwise.llm.packing import OpenSequences, WordTokenizer, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a", "two  spaces", " lead and trail ", "line\n\n break \n x", "\t", "don't é ñ 123,4", "x<|endoftext|>y z",
         "word " * 5000, "the same", "the same", "  nbsp  wide", "tail\n",
         " \u00a0 \u00a0 ", "a \u00a0 \u00a0 b", "à \u00a0 b\u00a0 \u00a0  \u00a0 \u00a0 \u00a0 \u00a0c"]


@given(st.lists(st.integers(1, 50), max_size=80), st.integers(1, 5))
def test_places_do_not_overlap_and_open_sequences_are_bounded(sizes, limit):
    bins = OpenSequences(50, limit)
    used = {}
    for size in sizes:
        sequence, offset = bins.place(size)
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + size
        assert used[sequence] <= 50
        assert bins.n_open == sum(map(len, bins.open)) <= limit


def test_closes_the_fullest_first():
    bins = OpenSequences(10, 2)
    assert [bins.place(n)[0] for n in (6, 8, 9, 4, 1)] == [0, 1, 2, 0, 2]


def test_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = pack_documents(docs, PATH, with_ids=True).collect()
    spans = {}
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == 2048 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(r.ids)
            spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in spans.values():
        end = 0
        for offset, size in sorted(placed):
            assert offset == end
            end += size
        assert end <= 2048


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


@pytest.mark.parametrize("text", ["a b  c", "  ", "a ", " a", "a \u00a0 \u00a0 b"])
def test_word_cache_equals_whole_text(text):
    import pyarrow as pa

    tokenizer = WordTokenizer(PATH)
    assert next(tokenizer.encode_all(pa.array([text]))).tolist() == tokenizer.encode(text).tolist()
