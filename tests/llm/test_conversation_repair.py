"""All conversations here are made up for the test."""

import hashlib
import heapq
import random

import pytest

from snapwise.llm import conversation_repair as cr


def sound(roles: str) -> bool:
    rest = roles.removeprefix("s")
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def searched(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest repair by trying edits in order of cost and audit."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and sound(roles):
            return cost, audit
        for r in "ua":
            if len(roles) < len(turns) + 3:
                heapq.heappush(queue, (cost + 5, audit + "I", at, roles + r))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if fault not in "bd":
                extra = 5 * (fault == "t")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role))
                for r in "ua":
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, roles + r))


def test_cells_equal_a_search_through_all_edits():
    draw = random.Random(3)
    for _ in range(120):
        turns = [(draw.choice("suuaax"), draw.choice("---tbd")) for _ in range(draw.randrange(6))]
        assert cr.cheapest(cr.joined(cr.turn(*t) for t in turns)) == searched(turns), turns


def test_any_split_gives_the_same_cell():
    draw = random.Random(4)
    cells = [cr.turn(draw.choice("suax"), draw.choice("-tbd")) for _ in range(40)]
    whole = cr.joined(cells)
    for k in (1, 7, 20, 39):
        assert cr.join(cr.joined(cells[:k]), cr.joined(cells[k:])) == whole


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),  # sound
    (2, None, "user", "First?"), (2, 4, "assistant", "cut off"), (2, 5, "assistant", "Whole. \n"), (2, 5, "assistant", "Whole. \n"),
    (3, 1, None, "No role."), (3, 2, "user", None), (3, 3, "user", " \t"),
    (4, 7, "assistant", "Alone."),
    (None, 1, "user", "No id?"), (None, 2, "assistant", "None."),
]


def run(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    return cr.repair_conversations(table)


def test_reports_and_repaired_turns(spark):
    reports, repaired = run(spark, ROWS)
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 0, 1, 1, 2, 4, "KDKD"),
        3: (0, 2, 0, 0, 2, 6, "DDD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    left = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert left[2] == [("user", "First?"), ("assistant", "Whole. \n")] and 3 not in left and 4 not in left
    digests = dict(cr.text_digests(repaired).collect())
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello!").hexdigest()


@pytest.mark.parametrize("bits", [1, 3])
def test_long_conversations_are_cut_into_blocks(spark, monkeypatch, bits):
    draw = random.Random(bits)
    rows = [(1, i, draw.choice(["system", "user", "assistant", "tool"]), f"{i % 23}{draw.choice(['.', ''])}") for i in range(90)]
    reports, repaired = run(spark, rows)
    whole, turns = reports.collect(), repaired.orderBy("position").collect()
    monkeypatch.setattr(cr, "BLOCK_BITS", bits)
    reports, repaired = run(spark, rows)
    assert reports.collect() == whole
    assert repaired.orderBy("position").collect() == turns
    assert sound("".join(r.role[0] for r in turns))


def test_empty_table(spark):
    reports, repaired = run(spark, [])
    assert reports.count() == repaired.count() == cr.text_digests(repaired).count() == 0
