"""Rearrange texts so that a model learns to fill in their middle.

One match of ``(unit)*`` over a whole text keeps every repetition of its group.
Their end offsets give the number of units and both cuts at once, however long
the text is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.llm.words import bounded

LINE = r"[^\n]*+\n|[^\n]++"
# What precedes the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def unit_ends(pattern: regex.Pattern, text: str) -> list[int]:
    """0 and the end offset of every unit, where ``pattern`` is ``(unit)*``."""
    found = pattern.fullmatch(text)
    if found is None:
        raise ValueError(f"the units do not cover a text: {text[:80]!r}")
    return [0, *found.ends(1)]


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four repeatable 32-bit numbers for a document; a missing id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12)]


def checked(markers: Sequence[str]) -> tuple[str, str, str]:
    """The markers, if a rearranged text can be cut at them in one way only."""
    prefix, suffix, middle = markers
    for i, one in enumerate(markers):
        for j, other in enumerate(markers):
            overlap = any(one.endswith(other[:k]) for k in range(1, len(other)))
            if not one or overlap or (i != j and other in one):
                raise ValueError(f"markers must neither overlap nor hold each other: {markers}")
    return prefix, suffix, middle


def fill_in_middle(
    docs: DataFrame,
    unit: str = LINE,
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """Cut every text of ``docs(doc_id, text)`` into prefix, middle and suffix at unit bounds.

    Returns ``doc_id, n`` (units), ``form, prefix_chars, middle_chars, output``.
    Form ``psm`` puts the middle behind prefix and suffix; ``spm``, chosen for
    ``suffix_first_percent`` of the texts, starts with the suffix. Form ``plain``
    leaves the text as it is: those outside ``percent``, empty and NULL texts (0
    units), and texts that hold a marker. Cuts depend on ``doc_id`` and ``seed``
    alone, so reruns and repeated rows agree. ``unit`` is a pattern of the regex
    library without groups and must cover any text. Other columns are ignored;
    an empty table gives no rows.
    """
    before_prefix, before_suffix, before_middle = checked(markers)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(f"({unit})*+")
        for batch in bounded(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                ends = unit_ends(pattern, text)
                n = len(ends) - 1
                one, other, chosen, order = draws(doc_id, seed)
                if not text or chosen % 100 >= percent or any(m in text for m in markers):
                    rows.append((doc_id, n, "plain", None, None, text))
                    continue
                first, last = sorted((ends[one % (n + 1)], ends[other % (n + 1)]))
                prefix, middle, suffix = text[:first], text[first:last], text[last:]
                if order % 100 < suffix_first_percent:
                    form, output = "spm", before_suffix + suffix + before_prefix + prefix + before_middle + middle
                else:
                    form, output = "psm", before_prefix + prefix + before_suffix + suffix + before_middle + middle
                rows.append((doc_id, n, form, first, last - first, output))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, SCHEMA)


def restored(output: Column | str, form: Column | str, markers: Sequence[str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` rearranged into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in checked(markers)), -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    )
