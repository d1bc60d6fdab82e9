"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. The language is a regular one, so a span of turns is described by
the states before and after it: its cell holds, for each such pair, the cheapest
edits as ``(cost, audit)``. In Chomsky normal form every rule joins two
neighbouring spans over the state between them. Since all splits of a span give
the same cell, spans are doubled in length from single turns up, one join each.

Rows are sorted once over the cluster. Blocks of at most 4096 turns are parsed in
parallel, also those of one long conversation, whose cells are then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwise.sources.sinks import materialize

# Edits, as letters of an audit: Delete, Insert, Keep, Rerole.
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
# State after each role: 0 nothing yet, 1 system, 2 user, 3 assistant. A conversation may end in 0 or 3.
STEPS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
STATES, ENDS = range(4), (0, 3)
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
BLOCK_BITS = 12

Cell = tuple[tuple[tuple[int, str] | None, ...], ...]


@lru_cache(maxsize=1 << 16)
def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Equal costs fall to the audit least in ASCII."""
    rows = []
    for before in left:
        row = []
        for after in STATES:
            ways = [
                (a[0] + b[0], a[1] + b[1]) for a, b in zip(before, [r[after] for r in right]) if a is not None and b is not None
            ]
            row.append(min(ways, default=None))
        rows.append(tuple(row))
    return tuple(rows)


def insertions() -> Cell:
    """The cell of no turns at all: the cheapest empty turns that lead from state to state."""
    cell = [[(0, "") if p == q else None for q in STATES] for p in STATES]
    for _ in STATES:
        for p in STATES:
            for q in STATES:
                for role, after in STEPS[q].items():
                    if cell[p][q] is not None and role != "s":
                        way = (cell[p][q][0] + INSERT_COST, cell[p][q][1] + "I")
                        cell[p][after] = min(way, cell[p][after] or way)
    return tuple(map(tuple, cell))


CLOSURE = insertions()


@lru_cache(maxsize=None)
def turn(role: str, fault: str) -> Cell:
    """The cell of one turn, with insertions on both sides."""
    cell: list[list] = [[None] * len(STATES) for _ in STATES]
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for p in STATES:
        ways = [(p, (DELETE_COST, "D"))]
        if fault not in (BLANK, DUPLICATE):
            ways += [(q, (extra, "K")) for r, q in STEPS[p].items() if r == role]
            ways += [(q, (extra + REROLE_COST, "R")) for r, q in STEPS[p].items() if r != "s"]
        for q, way in ways:
            cell[p][q] = min(way, cell[p][q] or way)
    return join(join(CLOSURE, tuple(map(tuple, cell))), CLOSURE)


def joined(cells: Iterable[Cell]) -> Cell:
    """The cell of consecutive spans, combined bottom-up by length."""
    cells = list(cells)
    while len(cells) > 1:
        pairs = [join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0] if cells else CLOSURE


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that turn the span into a sound conversation."""
    return min(cell[0][q] for q in ENDS if cell[0][q] is not None)


def edited_roles(audit: str, roles: str) -> str:
    """The role after each edit of ``audit``; ``-`` where a turn is deleted."""
    state, out, at = 0, [], 0
    for edit in audit:
        if edit == "D":
            out.append("-")
        else:
            role = roles[at] if edit == "K" else next(r for r in STEPS[state] if r != "s")
            state = STEPS[state][role]
            out.append(role)
        at += edit != "I"
    return "".join(out)


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Stored turns with ``_at``, their place over all conversations, role initial and fault of the text."""
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    rows = rows.select(
        "*",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("_role"),
        fault.alias("_fault"),
        F.substring("text", 1, 200).alias("_head"),  # short enough for the sample that sets the ranges
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("_same"),
        F.monotonically_increasing_id().alias("_row"),  # spreads repeated rows over several tasks
    )
    order = ["conv_id", "turn", "role", "_head", "_same", "_row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(rows.drop("_row", "_head").withColumn("_at", F.monotonically_increasing_id()), "turns")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(reports, repaired)`` for the conversations of ``turns(conv_id, turn, role, text)``.

    The turns of a conversation stand in order of ``turn``, missing numbers
    first, equal ones by role and text. Every turn counts for its first fault: blank;
    duplicate, if the same role and text came before; truncated, if it ends
    without ``.``, ``!`` or ``?``. NULL texts are blank and NULL roles illegal.
    Blank and duplicate turns are deleted; all else is edited at the least cost.

    ``reports`` has a row per conversation: ``conv_id, gaps`` (turn numbers
    skipped), ``blank, duplicate, truncated, illegal`` (neighbours whose roles may
    not follow each other), ``cost, audit``. ``repaired`` has the turns left, in
    order of ``position``: ``conv_id, position, edit, role, text``. Rows without a
    ``conv_id`` form one conversation. Other columns are ignored; an empty table
    gives two empty ones.
    """
    rows = sorted_turns(turns)
    first = rows.groupBy("conv_id", "_same").agg(F.min("_at").alias("_at")).select("_at", F.lit(True).alias("_first"))
    repeated = F.col("_first").isNull() & (F.col("_fault") != BLANK)
    marked = rows.select("conv_id", "_at", "_role", "_fault").join(first, "_at", "left")
    marked = marked.withColumn("_fault", F.when(repeated, DUPLICATE).otherwise(F.col("_fault")))
    # Places are consecutive within a task's share of a conversation, so blocks cut
    # at multiples of 4096 follow each other, whatever the length of the conversation.
    blocks = marked.groupBy("conv_id", F.shiftright("_at", BLOCK_BITS).alias("_block")).agg(
        F.min("_at").alias("first"), F.array_sort(F.collect_list(F.struct("_at", "_role", "_fault"))).alias("_turns")
    )
    blocks = blocks.select(
        "conv_id", "first", *[F.array_join(F.transform("_turns", lambda t: t[f"_{c}"]), "").alias(f"{c}s") for c in ("role", "fault")]
    )
    parsed = blocks.mapInArrow(_parse_blocks, "conv_id long, first long, roles string, faults string, costs array<long>, audits array<string>")
    edits = materialize(parsed.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(_choose_edits, EDITS), "edits")

    numbered = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long")).groupBy("conv_id")
    gaps = numbered.agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")).select(F.col("conv_id").alias("_id"), "gaps")
    reports = edits.where("audit is not null").join(gaps, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    reports = reports.select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *COUNTS, "audit")

    left = edits.select("conv_id", F.inline("edits")).where("edit != 'D'").join(rows.select("_at", F.col("role").alias("_own"), "text"), "_at", "left")
    role = F.when(F.col("edit") == "K", F.col("_own")).when(F.col("role") == "u", "user").otherwise("assistant")
    return reports, left.select("conv_id", "position", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
EDITS = (
    "conv_id long, edits array<struct<position: long, _at: long, edit: string, role: string>>, "
    + ", ".join(f"{c} long" for c in COUNTS) + ", audit string"
)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the cell of each block, row by row, as costs (NULL: no way) and audits."""
    for batch in batches:
        cells = [
            [way or (None, None) for row in joined(map(turn, roles, faults)) for way in row]
            for roles, faults in zip(batch.column("roles").to_pylist(), batch.column("faults").to_pylist())
        ]
        for k, (name, kind) in enumerate((("costs", pa.int64()), ("audits", pa.string()))):
            batch = batch.append_column(name, pa.array([[way[k] for way in cell] for cell in cells], pa.list_(kind)))
        yield batch


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block; the first block of a conversation carries its report."""
    edit = pa.struct([("position", pa.int64()), ("_at", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("edits", pa.list_(edit)), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])
    waiting: list[dict] = []
    for conv_id, group in groupby(_rows(batches), lambda row: row["conv_id"]):
        blocks = list(group)
        roles, faults = ("".join(b[c] for b in blocks) for c in ("roles", "faults"))
        ways = [[None if c is None else (c, a) for c, a in zip(b["costs"], b["audits"])] for b in blocks]
        cost, audit = cheapest(joined(tuple(tuple(w[i : i + len(STATES)]) for i in range(0, len(w), len(STATES))) for w in ways))
        legal = sum(pair in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        counts = [*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), len(roles) - 1 - legal, cost]
        report = dict(zip(COUNTS, counts)) | {"audit": audit}
        done = enumerate(zip(audit, edited_roles(audit, roles)))
        for k, block in enumerate(blocks):
            edits, at, end = [], block["first"], block["first"] + len(block["roles"])
            while at < end or k == len(blocks) - 1:
                position, (letter, role) = next(done, (None, (None, None)))
                if letter is None:
                    break
                edits.append({"position": position, "_at": None if letter == "I" else at, "edit": letter, "role": role})
                at += letter != "I"
            waiting.append({"conv_id": conv_id, "edits": edits} | (report if k == 0 else {}))
        if len(waiting) >= 1000:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema)


def text_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines, read one after the other."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(_rows(batches), lambda row: row["conv_id"]):
            digest = hashlib.sha256()
            for k, row in enumerate(group):
                digest.update(f"{chr(10) if k else ''}{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "sha256": [digest.hexdigest()]})

    rows = repaired.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.mapInArrow(task, "conv_id long, sha256 string")
