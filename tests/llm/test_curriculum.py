import random

import pytest
from pyspark.sql import functions as F

from snapwise.llm.curriculum import mix_sources, plan_mix, reading_grade, source_targets, training_position, word_count


def settled(sizes, weights, most):
    """Share by weight; cap, and share the excess again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = [s for s in names if s not in capped]
        target = {s: most * sizes[s] for s in capped} | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = {s: draw.choice([0, 3, 50, 1000, 9000]) for s in ["a", "b", "Z", "é", "c", None]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, (5, 2, 1), 3).collect()}
    assert got == pytest.approx(settled(sizes, (5, 2, 1), 3))


def docs_of(spark, n=600):
    draw = random.Random(5)
    rows = [(i, draw.choice(["big"] * 5 + ["mid", "wee", None]), "w " * draw.randint(0, 30), 1, "x") for i in range(n)]
    rows += [(None, "mid", None, 1, "x"), (7, "wee", "a\tb\nc\x0bd e", 1, "x"), (7, "wee", "a\tb\nc\x0bd e", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int, positions string")


def test_mix_meets_targets_and_repeats(spark):
    docs = docs_of(spark)
    plan = plan_mix(docs).drop("text").collect()
    assert len(plan) == docs.count()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 15
    assert all(0 <= r.copies <= 3 and len(r.positions) == r.copies for r in plan)
    assert all(0 < p < 1 for r in plan for p in r.positions)
    again = plan_mix(docs.repartition(7)).drop("text").collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))


def test_every_pass_runs_from_easy_to_hard(spark):
    draw = random.Random(3)
    kinds = ["go on. " * 6, "some plain words here. " * 3, "considerable organisational responsibilities " * 4]
    rows = [(i, source, draw.choice(kinds)) for i, source in enumerate(["a"] * 40 + ["b"] * 300)]
    plan = plan_mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.copies for r in plan if r.source == "a"} == {3}
    for source in "ab":
        own = [r for r in plan if r.source == source]
        passes = [sorted((r.positions[k], kinds.index(r.text)) for r in own if r.copies > k) for k in range(3)]
        for read in passes:
            assert [kind for _, kind in read] == sorted(kind for _, kind in read)
        assert all(a[-1] < b[0] for a, b in zip(passes, passes[1:]) if b)


def test_whole_source_keeps_to_its_schedule(spark):
    docs = docs_of(spark).where("source = 'big' and doc_id is not null")
    plan = sorted((r.positions[0], r.size) for r in plan_mix(docs).collect() if r.copies)
    total, before = sum(size for _, size in plan), 0
    for t, size in plan:  # the only source: weight 1.5 at first, 0.5 at last
        assert 1.5 * t - 0.5 * t * t == pytest.approx((before + size / 2) / total)
        before += size


def test_reading_grade(spark):
    texts = ["", None, " ", "go on. go on.", "considerable organisational responsibilities"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").orderBy("i")
    grades = [r[0] for r in rows.select(reading_grade(F.col("text"), word_count(F.col("text")))).collect()]
    assert grades[:3] == [0, 0, 0] and grades[3] < 0 < grades[4]


def test_mix_keeps_columns_and_copies(spark):
    docs = docs_of(spark)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan_mix(docs).agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0)).count() == 0


def test_position_inverts_demand(spark):
    for slope in (-0.5, 0.0, 0.5, 1.0):
        for t in (0.1, 0.5, 0.9):
            part = (1 - slope) * t + slope * t * t
            assert spark.range(1).select(training_position(F.lit(part), F.lit(slope))).first()[0] == pytest.approx(t)


def test_words(spark):
    row = spark.range(1).select(word_count(F.lit(" a\tb\nc\x0bd e ")), word_count(F.lit("")), word_count(F.lit(None)))
    assert tuple(row.first()) == (4, 0, 0)


def test_own_helper_names_as_columns(spark):
    names = ["rank", "_key", "_slot", "_order", "_within", "_base"]
    docs = spark.createDataFrame([(i, "a", "one two", *range(6)) for i in range(4)], ["doc_id", "source", "text", *names])
    for found in (plan_mix(docs), mix_sources(docs)):
        assert found.columns[: len(docs.columns)] == docs.columns
        assert {tuple(r) for r in found.select(*names).collect()} == {tuple(range(6))}
