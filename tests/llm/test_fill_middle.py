import hashlib
import re

import pytest
import regex
from pyspark.sql import functions as F

from snapwise.llm.fill_middle import LINE, checked, fill_in_middle, restored, unit_ends

TEXTS = [None, "", "\n", "one line", "one\n", "a\nb\nc", "\n\n\nx\n", "é\r\n😀 two\n\tthree", "has <S> in it\nb\n", "<", "<P", "S>\n<\n<S", "line\n" * 50_000, "a\nb\nc"]


def cut(doc_id: int, text: str) -> tuple:
    """The expected row, from lines found one by one."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    first, last = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:first]), "".join(lines[first:last]), "".join(lines[last:])
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(lines), form, len(p), len(m), output


def test_cuts_equal_line_by_line_search_and_restore_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("back", restored("output", "form")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = rows[r.doc_id][1] or ""
        assert tuple(r)[1:6] == cut(r.doc_id, text)
        assert r.back == text


def test_shares_and_missing_ids(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb").alias("text"))
    count = dict(fill_in_middle(docs, percent=50, suffix_first_percent=0).groupBy("form").count().collect())
    assert set(count) == {"plain", "psm"} and 900 < count["psm"] < 1100
    twice = spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n")], "doc_id long, text string")
    assert len(set(fill_in_middle(twice).collect())) == 1
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_other_units(spark):
    assert unit_ends(regex.compile(r"(\S++\s*+)*+"), "two words ") == [0, 4, 10]
    assert unit_ends(regex.compile(f"({LINE})*+"), "") == [0]
    with pytest.raises(ValueError):
        unit_ends(regex.compile("(a)*+"), "ab")


@pytest.mark.parametrize("markers", [("<P>", "<P>", "<M>"), ("aba", "S", "M"), ("<P>", "x<P>y", "M"), ("ab", "bc", "M"), ("", "S", "M")])
def test_ambiguous_markers_are_refused(markers):
    with pytest.raises(ValueError):
        checked(markers)
