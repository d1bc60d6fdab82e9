import numpy as np
import pytest

from snapwise.llm import cover_tree, jobs, rotated_codes
from snapwise.llm.cover_tree import build_tree, close_pairs, linked_vectors
from snapwise.llm.rotated_codes import code_vectors, nearest
from snapwise.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, cell int"


def made_up_vectors(n=300, d=24, seed=2):
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(n, d))
    for i in range(0, n, 3):  # near copies at several distances
        rows[i] = rows[i // 9] * draw.uniform(0.5, 3) + draw.normal(size=d) * draw.choice([0, 0.1, 0.3, 0.35])
    return rows.astype(np.float32)


def odd_rows():
    return [(None, [1.0] * 24), (901, None), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24),
            (905, [float("inf")] * 24), (906, [1.0]), (907, [])]


@pytest.fixture(scope="module")
def vectors(spark):
    made = [(i, v.tolist()) for i, v in enumerate(made_up_vectors())]
    table = spark.createDataFrame([(*r, 1) for r in made + made[:5] + odd_rows()], SCHEMA)
    return usable_vectors(table)[24], 24


def cosine_matrix():
    rows = made_up_vectors().astype(np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows @ rows.T


def test_odd_vectors_take_no_part(spark, vectors):
    assert sorted(r.vec_id for r in vectors[0].collect()) == list(range(300))
    assert usable_vectors(spark.createDataFrame([], SCHEMA)) == {}
    none = vectors[0].limit(0)
    assert linked_vectors(none).count() == 0 and nearest(code_vectors(none, 24), none, 24).count() == 0


def test_every_length_is_searched_and_linked(spark, tmp_path):
    rows = [(50, [1.0, 2.0, 3.0]), (1, [2.0, 4.0, 6.0]), (100, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 1.0]), (4, [5.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    links = {r.vec_id: (r.n_links, r.component_id) for r in jobs.link_vectors(spark, str(tmp_path)).collect()}
    assert links == {50: (1, 1), 1: (1, 1), 100: (1, 2), 2: (1, 2), 3: (0, 3), 4: (0, 4)}
    near = [tuple(r)[:3] for r in jobs.search_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect()]
    assert near == [(50, 1, 1), (100, 1, 2), (100, 2, 3)]


@pytest.mark.parametrize("block", [4096, 40])
def test_links_equal_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    linked = cosine_matrix() >= 0.95
    np.fill_diagonal(linked, False)
    label = cover_tree.smallest_reachable(linked)
    expected = {i: (int(linked[i].sum()), int(label[i])) for i in range(300) if linked[i].any()}
    assert {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(vectors[0]).collect()} == expected


def test_tree_prunes_without_loss():
    points = made_up_vectors().astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = build_tree(points)
    assert (close_pairs(points, tree, points, tree, 0.9) == (points @ points.T >= 0.9)).all()
    for above, below in zip(tree, tree[1:]):
        assert set(above["centre"]) <= set(below["centre"])


def test_blocks_meet_in_rounds_that_ship_few_copies(vectors, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 20)
    monkeypatch.setattr(cover_tree, "SHIPPED", 1)
    rounds = []

    def counted(parts, purpose):
        parts = list(parts)
        rounds.append(len(parts))
        return store(parts, purpose)

    store = cover_tree.materialize_parts
    monkeypatch.setattr(cover_tree, "materialize_parts", counted)
    linked = cosine_matrix() >= 0.95
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r.n_links for r in linked_vectors(vectors[0]).collect()}
    assert found == {i: int(n) for i, n in enumerate(linked.sum(axis=1)) if n}
    # At least 15 blocks of 20 vectors, each of which meets all: 15 copies of the table, 2 a round.
    assert rounds[0] >= 7


def test_levels_that_group_nothing_are_not_compared():
    even = np.random.default_rng(5).normal(size=(1_000, 64))
    even /= np.linalg.norm(even, axis=1, keepdims=True)
    assert [len(level["centre"]) for level in build_tree(even)] == [1, 1, 1, 1, 1_000]
    near = even[:10].repeat(100, axis=0) + 0.001 * even
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    assert [len(level["centre"]) for level in build_tree(near)] == [1, 10, 10, 10, 1_000]


@pytest.mark.parametrize("d", [3, 24, 200])
def test_short_vectors_never_hide_a_link(d):
    a, b = np.random.default_rng(d).normal(size=(2, 400, d)) * np.linspace(0.1, 2, d)
    b[:200] = a[:200] + 0.2 * b[:200]
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    short_a, short_b = cover_tree.shortened(a, b)
    assert short_a.shape[1] <= cover_tree.SHORT
    assert (short_a @ short_b.T >= a @ b.T - cover_tree.ROUNDING).all()


def test_smallest_row_across_a_matrix():
    linked = np.zeros((5, 5), bool)
    for row, column in [(4, 0), (4, 1), (2, 1), (2, 2), (0, 2), (1, 3), (3, 4)]:
        linked[row, column] = True
    rows, columns = cover_tree.smallest_across(linked)
    assert rows.tolist() == [0, 1, 0, 3, 0] and columns.tolist() == [0, 0, 0, 1, 3]


@pytest.mark.parametrize("block", [16_384, 50])
def test_neighbours_against_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(rotated_codes, "VECTOR_BLOCK", block)
    monkeypatch.setattr(rotated_codes, "QUERY_BLOCK", 7)
    table, d = vectors
    rows = nearest(code_vectors(table, d), table.where("vec_id % 10 = 0"), d).collect()
    sims = cosine_matrix()
    np.fill_diagonal(sims, -2)
    found = 0
    for query in range(0, 300, 10):
        own = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == pytest.approx([sims[query, r.vec_id] for r in own])
        found += len({r.vec_id for r in own} & set(np.argsort(-sims[query])[:5].tolist()))
    assert found >= 0.95 * 150
