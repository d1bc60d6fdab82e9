import random

import pytest

from snapwise.llm import ngram_join
from snapwise.llm.ngram_join import choose_bands, choose_rows, drop_near_duplicates, near_duplicates


def grams(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows):
    sets = [grams(t) for _, t in rows]
    links = [[bool(a) and bool(b) and i != j and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    result = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            k = todo.pop()
            new = {j for j in range(len(rows)) if links[k][j]} - seen
            seen |= new
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        result.append((rows[i][0], min(ids) if ids and (sets[i] or rows[i][0] is not None) else None, sum(links[i])))
    return sorted(map(str, result))


def made_up_rows():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(100 + i, " ".join(draw.choices(words, k=draw.choice([1, 3, 5, 6, 40, 90])))) for i in range(40)]
    for i, text in list(rows[:25]):
        for c in range(draw.randint(0, 3)):
            edited = text.split()
            for _ in range(draw.randint(0, 3)):
                edited[draw.randrange(len(edited))] = draw.choice(words)
            rows.append((1000 * (c + 1) + i, " ".join(edited).upper()))
    return rows + [(1, None), (2, ""), (3, " \n"), (None, rows[0][1]), (5, rows[5][1]), (5, rows[5][1])]


@pytest.mark.parametrize("block", [512, 3])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = near_duplicates(docs).collect()
    assert sorted(str((r.doc_id, r.class_id, r.n_links)) for r in got) == expected(rows)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(*r, 1) for r in made_up_rows()], "doc_id long, text string, row_key int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    left = [(r.doc_id, r.text) for r in kept.collect()]
    assert all(r.n_links == 0 for r in near_duplicates(kept).collect() if r.doc_id is not None and r.class_id != r.doc_id)
    assert {1, 2, 3} <= {i for i, _ in left} and len([i for i, _ in left if i == 5]) == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_bands_meet_the_recall():
    bands = choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**5) ** bands >= 0.9999 > 1 - (1 - 0.8**5) ** (bands - 1)
    assert choose_rows(0.8, 0.9999) == 5 and choose_rows(0.5, 0.9999) < 5


def test_own_helper_names_as_columns(spark):
    rows = [(1, "one text of more than five words", 1, "x"), (2, "One text of more than five words", 2, None), (3, "another", 3, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key int, _touched string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == [rows[0], rows[2]]
