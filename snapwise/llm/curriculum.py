"""Mix sources to target weights along a curriculum that changes over training.

Every source has a weight schedule over training time 0 to 1. Its integral is
the source's demand in words; a source in short supply repeats, up to a stated
number of times, and what it cannot deliver is shared among the others. A
pseudo-random order decides which documents a source gives. They lie end to end
from easy to hard reading, once for each pass over the source. The demand curve
is inverted at each document's place to give its training position, and a range
sort by position writes the mix in the order it is trained on.

All work is DataFrame expressions. A source is cut into slots by hash, so its
running totals need no task that holds a whole source: slots are summed first,
and only the sums are accumulated per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapwise.llm.columns import unclashing
from snapwise.sources.sinks import materialize

# Rows of a slot, on average: each is one window partition.
SLOT_ROWS = 4_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space, tab and line breaks."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def reading_grade(text: Column, words: Column) -> Column:
    """School grade that a text of so many words asks of its reader: the automated
    readability index, from the lengths of words and sentences. 0 without words."""
    letters = F.length(text.cast("string")) - words + 1
    sentences = F.greatest(F.regexp_count(text.cast("string"), F.lit("[.!?]+")), F.lit(1))
    grade = 4.71 * F.try_divide(letters, words) + 0.5 * words / sentences - 21.43
    return F.coalesce(F.round(grade), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``rank`` and ``target``.

    Sources ranked by code point, NULL last, weigh ``weights`` in turn. Targets
    share all words by weight; none exceeds ``max_repeats`` times its source,
    and the excess is shared again until none is above. The share per weight at
    which that settles is found in one ordered pass: with sources sorted by the
    share at which they are capped, the capped ones come first.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int"))
    )
    limit = max_repeats * F.col("source_size")
    by_cap = Window.orderBy(limit / F.col("weight"), "rank")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    share = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    # The first source that its share does not cap has the true level; later rows count it as capped and come out lower.
    level = F.max(F.when(share * F.col("weight") <= limit, share)).over(Window.partitionBy())
    return ranked.withColumn("share", share).select(
        *sizes.columns, "rank", F.least(limit, level * F.col("weight")).cast("double").alias("target")
    )


def training_position(part: Column, slope: Column) -> Column:
    """When a source whose weight runs from ``1 - slope`` to ``1 + slope`` has
    delivered ``part`` of its demand: the inverse of (1 - slope) t + slope t^2."""
    start = 1 - slope
    return 2 * part / (start + F.sqrt(start * start + 4 * slope * part))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    slopes: Sequence[float] = (-0.5, 0.0, 0.5),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``positions``, the training time of every copy. A source's weight runs
    linearly from ``1 - slope`` to ``1 + slope`` times its mean. A document is
    taken whole each time its middle lies within the target, so a source ends
    within half a document of it. Every pass over a source runs from low to high
    :func:`reading_grade`; a last, partial pass takes an even sample of the source
    and is spread over the same order. NULL texts have size 0 and are never taken;
    repeated rows count each; a NULL source is a source; column names of
    ``docs`` that clash with the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies", "positions")
    given = docs.drop(*added)
    docs = unclashing(given, "doc_id", "source", "text")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")))
    # A key that is never NULL, so that the window and the join share one shuffle.
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    words = word_count(F.col("text"))
    rows = docs.withColumns({"size": words, "_grade": reading_grade(F.col("text"), words), "_order": order, "_key": key})
    sizes = materialize(
        rows.groupBy("_key", "source", "_grade", F.shiftright("_order", 48).alias("_fine")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")
        ),
        "mix-sizes",
    )
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    bits = min(16, max(1, (total // SLOT_ROWS).bit_length()))
    per_source = sizes.groupBy("_key", "source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(per_source, weights, max_repeats)
    # Words of the source that come before a slot, and before a grade's part of a slot when read by grade.
    earlier = Window.partitionBy("_key").orderBy("_slot").rangeBetween(Window.unboundedPreceding, -1)
    easier = Window.partitionBy("_key").orderBy("_grade", "_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        sizes.groupBy("_key", F.shiftright("_fine", 16 - bits).alias("_slot"), "_grade")
        .agg(F.sum("words").alias("words"))
        .withColumn("_base", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .withColumn("_easier", F.coalesce(F.sum("words").over(easier), F.lit(0)))
        .groupBy("_key", "_slot", "_base")
        .agg(F.map_from_entries(F.collect_list(F.struct("_grade", "_easier"))).alias("_easier"))
        .join(targets.drop("source"), "_key")
    )
    slots = materialize(slots.select("_key", "_slot", "_base", "_easier", "source_size", "rank", "target"), "mix-slots")
    within = Window.partitionBy("_key", "_slot").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy("_key", "_slot", "_grade").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("_slot", F.shiftright("_order", 64 - bits))
        .withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("_alike", F.coalesce(F.sum("size").over(alike), F.lit(0)))
        .join(slots, ["_key", "_slot"])
    )
    middle = F.col("_base") + F.col("_within") + F.col("size") / 2
    copies = F.ceil(F.try_divide(F.col("target") - middle, F.col("source_size")))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.greatest(copies, F.lit(0)))
    slope = F.element_at(F.array(*[F.lit(float(s)) for s in slopes]), (F.col("rank") % len(slopes) + 1).cast("int"))
    placed = placed.withColumn("copies", copies.cast("int"))
    passes = F.try_divide(F.col("target"), F.col("source_size"))
    read = F.try_divide(F.col("_easier")[F.col("_grade")] + F.col("_alike") + F.col("size") / 2, F.col("source_size"))
    when = F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1),
        lambda done: training_position(F.try_divide(done + read * F.least(passes - done, F.lit(1.0)), passes), slope),
    )
    nothing = F.array().cast("array<double>")
    placed = placed.withColumn("positions", F.when(F.col("copies") > 0, when).otherwise(nothing))
    return placed.select(*docs.columns, *added).toDF(*given.columns, *added)


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed training set: the columns of ``docs``, one row per copy taken,
    range-sorted by training position. Settings are those of :func:`plan_mix`."""
    whole = docs.select("doc_id", "source", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))
    rows = plan_mix(whole, **settings).select("text", "_row", F.explode("positions").alias("_position"))
    rows = rows.select(*["text" if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns], "_position")
    return rows.repartitionByRange("_position", "doc_id").sortWithinPartitions("_position", "doc_id").select(*docs.columns)
