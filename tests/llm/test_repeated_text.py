import random

import numpy as np
import pytest

from snapwise.llm import repeated_text
from snapwise.llm.repeated_text import remove_repeats
from snapwise.llm.suffix_order import sorted_suffixes


def expected(rows, length=50):
    """Remember the smallest document of every window, then mark the others."""
    least = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for s in range(len(b) - length + 1 if i is not None else 0):
            least[b[s : s + length]] = min(i, least.get(b[s : s + length], i))
    result = []
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - length + 1 if i is not None else 0):
            if least[b[s : s + length]] < i:
                gone[s : s + length] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        result.append((i, len(b), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), kept))
    return sorted(map(str, result))


def made_up_rows(seed):
    draw = random.Random(seed)
    letter = lambda n: "".join(draw.choices("ab é\n", k=n))
    shared = [letter(n) for n in (48, 49, 50, 51, 120, 700)]
    rows = []
    for i in range(80):
        text = "".join(draw.choice([letter(draw.randint(0, 90)), draw.choice(shared)]) for _ in range(draw.randint(0, 6)))
        rows.append((draw.randint(0, 200), text))
    whole = rows[3][1]
    rows += [(300 + i, whole) for i in range(5)] + [(None, shared[5]), (1, None), (2, ""), (301, whole), (900, "ab" * 400), (901, "ab" * 90)]
    return rows


@pytest.mark.parametrize("seed, bucket", [(1, 16 << 20), (2, 500)])
def test_removal_equals_brute_force(spark, monkeypatch, seed, bucket):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", bucket)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_bytes int").repartition(3)
    found = remove_repeats(docs, with_text=True).collect()
    assert sorted(str((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes))) for r in found) == expected(rows)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_suffixes_are_in_order():
    draw = np.random.default_rng(1)
    text = draw.integers(97, 99, 3000).astype(np.uint8)
    text[1000:1400] = text[200:600]
    raw = text.tobytes()
    starts, same = sorted_suffixes(text, np.arange(len(text) - 50), 50)
    windows = [raw[s : s + 50] for s in starts]
    assert windows == sorted(windows)
    assert same.tolist() == [False] + [a == b for a, b in zip(windows, windows[1:])]


def test_chunks_do_not_change_anchors(monkeypatch):
    data = np.random.default_rng(2).integers(97, 100, 5000).astype(np.uint8)
    bounds = np.array([0, 10, 2000, 2049, 2099, 5000])
    covered = lambda: {(h, w) for h, a, b in zip(*repeated_text.find_anchors(data, bounds, 50)) for w in range(a, b + 1)}
    whole = covered()
    assert len(whole) == sum(max(0, n - 49) for n in np.diff(bounds))
    monkeypatch.setattr(repeated_text, "CHUNK", 64)
    assert covered() == whole
