import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from snapwise.llm import lattice
from snapwise.llm.importance import resample
from snapwise.llm.lattice import PieceLattice, score_texts
from snapwise.llm.toxicity import best_threshold, fit, score_toxicity, train

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_lattice_sums_all_segmentations():
    counts = {"▁": 4, "▁a": 3, "a": 5, "b": 2, "ab": 6, "▁ab": 1}
    model = PieceLattice(counts, 9)
    total = sum(counts.values()) + 9
    word = "▁abab"
    ways = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        pieces = [word[a:b] for a, b in zip(edges, edges[1:])]
        ways += math.prod(counts.get(p, 0) * (1 - lattice.UNKNOWN_SHARE) / total for p in pieces)
    assert model.log_probability("abab") == pytest.approx(math.log(ways * 9 / total))
    spelt = sum(math.exp(model.log_probability("".join(w))) for n in range(9) for w in itertools.product("ab", repeat=n))
    assert spelt < 1  # a proper distribution: no more than 1 over any set of words
    assert math.isfinite(model.log_probability("é" * 5000))


@pytest.mark.parametrize("frequent", [100_000, 5])
def test_base_scores_equal_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(lattice, "FREQUENT_WORDS", frequent)
    draw = random.Random(1)
    words = ["The", "the", "cat", "sat", "É", "é", "mat.", " x", "zebra"] + [f"w{i}" for i in range(30)]
    rows = [(i, draw.choice([" ", "\n", "\t "]).join(draw.choices(words, k=draw.randint(0, 12))), i % 3 > 0) for i in range(60)]
    rows += [(60, None, True), (61, "unseen words", False), (61, "unseen words", False)]
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda t: [w for w in (t or "").translate(fold).replace("\n", " ").replace("\t", " ").split(" ") if w] + [""]
    counts = {}
    for _, text, training in rows:
        for token in split(text) if training else []:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    base = lambda t: sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in split(t))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, training boolean, score int")
    got = sorted(score_texts(docs, PIECES).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    for (doc_id, text, _), r in zip(rows, got):
        assert (r.doc_id, r.n_tokens, r.train_tokens) == (doc_id, len(split(text)), total)
        assert r.n_known == sum(w in counts for w in split(text))
        assert r.base_score == pytest.approx(base(text)) and r.score < 0
    assert score_texts(docs.limit(0), PIECES).count() == 0


def test_scores_mix_frequency_and_all_segmentations(spark):
    import sentencepiece

    texts = ["the cat sat on the mat"] * 4 + ["a cat", "unheard words", ""]
    docs = spark.createDataFrame([(i, t, i < 5) for i, t in enumerate(texts)], "doc_id long, text string, training boolean")
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    seen = [w for t in texts[:5] for w in t.split()]
    counts = {}
    for word in seen:
        for piece in pieces.encode(word, out_type=str):
            counts[piece] = counts.get(piece, 0) + 1
    model, total = PieceLattice(counts, len(seen)), len(seen) + 5
    spelt = {w: math.exp(model.log_probability(w)) for t in texts for w in t.split()}

    def likelihood(share):  # of every training token, from all the others
        tokens = seen + [""] * 5
        return sum(math.log(share * (tokens.count(w) - 1) / (total - 1) + (1 - share) * spelt.get(w, 0)) for w in tokens)

    share = max(lattice.WORD_SHARES, key=likelihood)
    for r in score_texts(docs, PIECES).collect():
        parts = [share * seen.count(w) / total + (1 - share) * spelt[w] for w in texts[r.doc_id].split()] + [share * 5 / total]
        assert r.score == pytest.approx(sum(map(math.log10, parts)))


def test_resampling_prefers_the_target(spark):
    draw = random.Random(4)
    good, bad = [f"g{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    rows = [(i, " ".join(draw.choices(good if i % 2 else bad, k=30)), "x") for i in range(400)] + [(None, None, "x"), (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = resample(docs, docs.where("doc_id % 8 = 1"), 0.5).collect()
    kept = [r.doc_id for r in found if r.kept]
    assert len(found) == 402 and len(kept) == 201
    assert sum(i is not None and i % 2 == 1 for i in kept) >= 199
    assert resample(docs.limit(0), docs, 0.5).count() == 0


def made_up_comments(n, seed):
    """Invented words; two made-up stems stand for insults."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeiounrst", k=6)) for _ in range(300)]
    rows = []
    for i in range(n):
        text = draw.choices(words, k=40)
        if toxic := int(i % 5 == 0):
            text[draw.randrange(40)] = draw.choice(["zogglum", "krindel"]) + draw.choice(["", "en", "a", "."])
        rows.append((i, " ".join(text), draw.choice(["en", "de", None]), toxic))
    return rows


def test_classifier_finds_held_out_insults(spark):
    rows = made_up_comments(1000, 1)
    docs = spark.createDataFrame([r[:3] + (1,) for r in rows] + [(5000, None, "en", 1), (5001, "", None, 1)], "doc_id long, text string, lang string, score int")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 4] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, train(docs, labels)).collect()}
    held = [(found[r[0]].score >= 0.5, r[3] == 1) for r in rows if r[0] % 4 == 0]
    assert np.mean([a == b for a, b in held]) > 0.97
    assert found[5000].score < 0.5 and found[5001].score == found[5000].score
    assert score_toxicity(docs.limit(0), train(docs, labels.limit(0))).count() == 0


@pytest.mark.parametrize("max_rows", [10_000, 300])
def test_thresholds_count_all_labelled_documents(spark, max_rows):
    rows = [(i, text, "es" if i % 60 == 0 or i % 7 == 1 else "en", toxic) for i, text, _, toxic in made_up_comments(900, 2)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    assert 10 <= sum(r[3] for r in rows if r[2] == "es") < 50
    network, limits = train(docs, labels, max_rows)
    assert set(limits) == {"", "en", "es"}
    found = score_toxicity(docs, (network, limits)).collect()
    assert np.mean([(r.score >= r.threshold) == (row[3] == 1) for r, row in zip(found, rows)]) > 0.95


def test_counted_scores_give_the_same_threshold():
    draw = np.random.default_rng(3)
    scores, toxic = draw.random(500).round(1), draw.integers(0, 2, 500)
    kinds, times = np.unique(np.stack([scores, toxic]), axis=1, return_counts=True)
    assert best_threshold(*kinds, times) == best_threshold(scores, toxic)


def test_without_both_labels_scores_are_the_prior():
    network = fit(pa.array(["a b", None]), np.array([0, 0]))
    assert (network.scores(pa.array(["a", "", None])) < 0.01).all()
    assert best_threshold(np.array([0.1, 0.9]), np.array([0, 1])) == pytest.approx(0.5)
