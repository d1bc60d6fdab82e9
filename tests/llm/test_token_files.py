import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from snapwise.llm.token_files import BLOCK, WordIds, packed, read_token_ids, unpacked, word_ids, write_token_ids

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [None, "", " \t\n", "Plain words, it's 12.5!", "ÉCOLE ΣΑΣ é  no-break wide", "a<|endoftext|>b", "<|ENDOFTEXT|>",
         "end. end, end.. It's. é! 5. x'. word word. ., .", "don't́ ́x", "同じ 文 😀😀", "x" * 100_000, "many words " * 20_000, "same", "same"]


@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=3 * BLOCK))
def test_words_hold_any_ids(ids):
    ids = np.array(ids, np.uint64)
    words, blocks = packed(ids)
    assert unpacked(words, blocks, len(ids)).tolist() == ids.tolist()
    for k, first in enumerate(blocks):  # each block is readable without the others
        own = ids[k * BLOCK : (k + 1) * BLOCK]
        last = blocks[k + 1] if k + 1 < len(blocks) else len(words)
        assert unpacked(words[first:last], np.zeros(1, np.int64), len(own)).tolist() == own.tolist()


def test_small_ids_share_words():
    assert len(packed(np.ones(BLOCK, np.uint32))[0]) == 5  # 60 to a word
    assert len(packed(np.full(BLOCK, 2**60, np.uint64))[0]) == 2 * BLOCK


def whole(text: str | None) -> list[int]:
    return [*word_ids(PATH).tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_word_by_word_equals_whole_texts():
    ids, ends = word_ids(PATH).encode_all(pa.array(TEXTS), 1)
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [whole(t) for t in TEXTS]


@settings(deadline=None)  # the first example loads the vocabulary
@given(st.lists(st.one_of(st.text("aZéÉİक़ßſµªsStTreΣσѢ字ǅ½1٣'.,=_)<|>\u0301\u0338\u00a0 \n"), st.sampled_from(["<|endoftext|>", "It'S", "'re.'"]))))
def test_any_mix_of_letters_and_marks_equals_whole_texts(parts):
    ids, ends = word_ids(PATH).encode_all(pa.array(["".join(parts), " ".join(parts)]), 1)
    assert ids.tolist() == whole("".join(parts)) + whole(" ".join(parts))


def test_case_and_closing_marks_share_a_word():
    tokenizer, text = WordIds(PATH), "apple Apple, APPLE... apple?) été! ÉTÉ; \tapple's."
    assert tokenizer.encode_all(pa.array([text]), 1)[0].tolist() == whole(text)
    assert set(tokenizer.known) == {"apple", "été", "apple's", ",", "...", "?)", "!", ";", "."}


def test_marks_behind_every_letter():
    texts = [f"{chr(i)}." for i in range(0x110000) if chr(i).isalpha()]
    expected = word_ids(PATH).tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids, ends = WordIds(PATH).encode_all(pa.array(texts), 1)
    assert ids.tolist() == [i for e in expected for i in [*e.ids, 1]]


def test_other_vocabularies_keep_case_and_marks(tmp_path):
    own = Tokenizer(models.WordLevel({"?": 0, "apple": 1, "Apple": 2, "apple,": 3, ",": 4}, unk_token="?"))
    own.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    own.save(str(tmp_path / "own.json"))
    ids, _ = WordIds(str(tmp_path / "own.json")).encode_all(pa.array(["apple, Apple apple", "APPLE ,"]), 9)
    assert ids.tolist() == [3, 2, 1, 9, 0, 4, 9]


def test_new_words_are_tokenised_many_at_a_time(monkeypatch):
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("x", "ß", "ση")] + ["İstanbul", "it's", "v2", "ﬁne"]
    tokenizer, lines = WordIds(PATH), []

    class Counted:
        def encode_batch_fast(self, texts, **settings):
            lines.extend(texts)
            return tokenizer_itself.encode_batch_fast(texts, **settings)

    tokenizer_itself = tokenizer.tokenizer
    monkeypatch.setattr(tokenizer, "tokenizer", Counted())
    for part in (words[:-4], words):  # the last ones include words of letters with several closing tokens
        ids, ends = tokenizer.encode_all(pa.array([" ".join(part), None, *part]), 1)
        assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [whole(t) for t in [" ".join(part), None, *part]]
        assert len(lines) < 12


def test_files_give_back_every_document_in_order(spark, tmp_path):
    rows = [(1000 - i if i % 7 else None, TEXTS[i % len(TEXTS)], 5) for i in range(60)] + [(3, "same", 5)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    for _ in range(2):  # a second run replaces the first
        write_token_ids(docs, str(tmp_path / "ids"), PATH)
    found = read_token_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(got, key=str) == sorted(((i, whole(t)) for i, t, _ in rows), key=str)
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)


def test_empty_table(spark, tmp_path):
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), PATH)
    assert read_token_ids(spark, str(tmp_path / "ids")).count() == 0


if not os.path.exists(PATH):
    pytestmark = pytest.mark.skip(reason="TOKENIZER_DIR has no word_bpe_49k.json")
