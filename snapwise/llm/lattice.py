"""Score texts by the probability of all their subword segmentations.

A word's probability is the sum over every way to spell it with the pieces of an
existing subword vocabulary, found by a forward recursion in log space. Piece
weights come from how often the vocabulary's own segmentation uses each piece in
the training texts. Whole words seen in training are mixed in, since spelling
alone underrates frequent ones; their share is the one that best predicts each
training word from all the others.

Each distinct word is scored once. The most frequent words, a fixed number, are
sent to all tasks; the others are joined by word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.llm.ngram_join import row_key
from snapwise.llm.words import bounded, coded_words, segment_sums
from snapwise.sources.sinks import materialize

FREQUENT_WORDS = 100_000
# Shares of whole words to choose from; the rest goes to the lattice.
WORD_SHARES = [k / 20 for k in range(1, 20)]
# Probability kept for characters that the vocabulary lacks, spread over their bytes.
UNKNOWN_SHARE = 1e-4
END = ""  # the token after the last word of a text


class PieceLattice:
    """Marginal probability of words under a unigram model of pieces."""

    def __init__(self, counts: dict[str, int], words: int):
        total = sum(counts.values()) + words
        self.stop = math.log(max(words, 1) / max(total, 1))
        self.weight = {p: math.log((1 - UNKNOWN_SHARE) * n / total) for p, n in counts.items() if n}
        self.longest = max(map(len, self.weight), default=1)

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations."""
        text = "▁" + word
        weight, reached = self.weight, [0.0]
        for end in range(1, len(text) + 1):
            ways = [
                reached[start] + weight[piece]
                for start in range(max(0, end - self.longest), end)
                if (piece := text[start:end]) in weight
            ]
            if text[end - 1] not in weight:
                ways.append(reached[end - 1] + math.log(UNKNOWN_SHARE) - len(text[end - 1].encode()) * math.log(256))
            most = max(ways)
            reached.append(most + math.log(sum(math.exp(w - most) for w in ways)) if len(ways) > 1 else most)
        return reached[-1] + self.stop


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` for ``docs(text, training)``: every word of any text, with
    its count in training texts; the end of a text is the word ``""``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words, codes, bounds = coded_words(batch.column("text"))
            training = batch.column("training").to_numpy(zero_copy_only=False)
            known = np.bincount(codes[np.repeat(training, np.diff(bounds))], minlength=len(words))
            real = np.bincount(codes, minlength=len(words)) > 0
            yield pa.RecordBatch.from_arrays([words.filter(pa.array(real)), pa.array(known[real])], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([int(training.sum())])], ["word", "n"])

    return docs.select("text", "training").mapInArrow(task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame, vocabulary: str) -> dict[str, int]:
    """How often each piece of the vocabulary file occurs in the counted words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        found: Counter[int] = Counter()
        for batch in batches:
            for ids, n in zip(pieces.encode(batch.column("word").to_pylist(), num_threads=1), batch.column("n").to_pylist()):
                for i in ids:
                    found[i] += n
        kept = {pieces.id_to_piece(i): n for i, n in found.items() if not (pieces.is_byte(i) or pieces.is_unknown(i))}
        yield pa.RecordBatch.from_pydict({"piece": list(kept), "n": list(kept.values())}, pa.schema([("piece", pa.string()), ("n", pa.int64())]))

    counted = words.where((F.col("n") > 0) & (F.col("word") != END)).mapInArrow(task, "piece string, n long")
    return {r["piece"]: r["n"] for r in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


def mixture(share: float, frequency: Column) -> Column:
    """Probability of a word from its frequency and from its spelling; the end of a text has none."""
    return share * frequency + (1 - share) * F.coalesce(F.exp("spelt"), F.lit(0.0))


def word_share(words: DataFrame, total: int) -> float:
    """The share under which the training words, each left out of its own count, are likeliest."""
    others = (F.col("n") - 1) / max(total - 1, 1)
    fits = words.where("n > 0").agg(*[F.sum(F.col("n") * F.log(mixture(s, others))) for s in WORD_SHARES]).first()
    return max(zip(fits, WORD_SHARES), key=lambda fit: -math.inf if fit[0] is None else fit[0])[1]


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Log10 probability of each text of ``docs(doc_id, text, training)``.

    Returns one row per row of ``docs``: ``doc_id, training, n_tokens, n_known,
    train_tokens, base_score`` (smoothed word frequencies alone) and ``score``.
    Words are compared with A to Z in lower case. NULL texts count as empty, an
    empty text is its end token; repeated rows are scored each; other columns
    are ignored. Without training texts only spelling by bytes is left.
    """
    source = docs.select(
        row_key(docs).alias("row_key"), F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce("training", F.lit(False)).alias("training"),
    )
    counted = materialize(count_words(source), "word-counts")
    sums = counted.agg(F.sum("n").alias("n"), F.sum((F.col("n") > 0).cast("long")).alias("v")).first()
    total, distinct = sums["n"] or 0, sums["v"] or 0
    ends = counted.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(piece_counts(counted, vocabulary))
    below = math.log10(total + 0.1 * (distinct + 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(shared.value, total - ends)
        for batch in batches:
            spelt = [lattice.log_probability(w) if w else None for w in batch.column("word").to_pylist()]
            yield batch.append_column("spelt", pa.array(spelt, pa.float64()))

    spelt = materialize(counted.mapInArrow(weigh, "word string, n long, spelt double"), "spelt-words")
    share = word_share(spelt, total)
    # An unseen word's spelling may be too improbable for a double, unlike its logarithm.
    unseen = (F.col("spelt") + math.log(1 - share)) / math.log(10)
    score = F.when(F.col("n") == 0, unseen).otherwise(F.log10(mixture(share, F.col("n") / max(total, 1))))
    weighed = spelt.select(
        "word", "n", (F.log10(F.col("n") + 0.1) - below).alias("base"), F.coalesce(score, F.lit(-below)).alias("score")
    )
    top = weighed.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(
        (top.column("word").to_pylist(), *(top.column(c).to_numpy() for c in ("n", "base", "score")))
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, n, base, score = frequent.value
        place = {w: i for i, w in enumerate(names)}
        known, base, score = (np.append(a, 0.0) for a in (n > 0, base, score))
        for batch in bounded(batches):
            words, codes, bounds = coded_words(batch.column("text"))
            at = np.array([place.get(w, -1) for w in words.to_pylist()], np.int64)
            at = at[codes] if len(at) else np.zeros(0, np.int64)
            rare = at < 0
            sizes = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(sizes), words.take(pa.array(codes[rare])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("row_key", "doc_id", "training")]
                + [pa.array(np.diff(bounds)), *(pa.array(segment_sums(a[at].astype(np.float64), bounds)) for a in (known, base, score)), others],
                ["row_key", "doc_id", "training", "n_words", "known", "base", "score", "others"],
            )

    schema = "row_key long, doc_id long, training boolean, n_words long, known double, base double, score double, others array<string>"
    partial = materialize(source.mapInArrow(add_up, schema), "text-scores")
    # Rows with one key hold one text: their rare words are looked up once.
    asked = partial.select("row_key", F.explode("others").alias("word"))
    rest = asked.join(weighed, "word").groupBy("row_key").agg(
        F.sum((F.col("n") > 0).cast("long")).alias("_known"), F.sum("base").alias("_base"), F.sum("score").alias("_score"), F.count(F.lit(1)).alias("_n")
    )
    rest = materialize(rest, "rare-words")
    end = weighed.where(F.col("word") == END).select("n", "base", "score").first() or {"n": 0, "base": 0.0, "score": 0.0}
    # Repeated rows share a key, so each takes its own part of the sum.
    part = F.size("others") / F.col("_n")

    def whole(own: str, other: str, last: float):
        return F.col(own) + F.coalesce(F.col(other) * part, F.lit(0.0)) + F.lit(last)

    return partial.join(rest, "row_key", "left").select(
        "doc_id", "training", (F.col("n_words") + 1).alias("n_tokens"),
        F.round(whole("known", "_known", float(end["n"] > 0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        whole("base", "_base", end["base"]).alias("base_score"), whole("score", "_score", end["score"]).alias("score"),
    )
