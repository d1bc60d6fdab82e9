"""Toxicity classifier: a small convolutional network over hashed words.

A word's vector is the sum of rows of one table, picked by hashing the word and
its first four, five and six letters, so that inflected forms share rows.
Filters of several widths slide over the whole text, max pooling keeps each
filter's strongest response, and a logistic layer turns these into a score.

The network is trained in numpy, in one task, on a bounded sample of labelled
documents. The first column of the table starts from how surely a hashed word
tells toxic from clean documents, which makes a few passes enough. Decision
thresholds are calibrated by language on all labelled documents, each scored by
a network that was not trained on it.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwise.llm.words import bounded, coded_words

BUCKETS = 1 << 18
WIDTHS = (1, 2, 3)
FILTERS = 4
DEPTH = 6
PREFIXES = (4, 5, 6)
PUNCTUATION = ".,;:!?\"'()[]{}<>|/\\*#$%&-_=+~`"
# All documents together count as this many toxic ones in the threshold of each language.
COMMON_TOXIC = 10
# Thresholds to choose from.
OPTIONS = np.linspace(0.05, 0.95, 19)
# Parts of the training sample; each is scored by a network trained on the others.
FOLDS = 5


def word_rows(words: pa.Array) -> np.ndarray:
    """Rows of the table for each distinct word: whole word and prefixes."""
    words = pc.utf8_trim(words, characters=PUNCTUATION)
    forms = [words, *(pc.utf8_slice_codeunits(words, 0, n) for n in PREFIXES)]
    hashed = [pd.util.hash_array(f.to_numpy(zero_copy_only=False), categorize=False) for f in forms]
    return np.stack([(h + np.uint64(i)) % np.uint64(BUCKETS) for i, h in enumerate(hashed)], axis=1).astype(np.int64)


class Network:
    """Parameters, and the forward and backward passes over batches of texts."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.table = draw.normal(0, 0.02, (BUCKETS, DEPTH)).astype(np.float32)
        self.filters = [draw.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[0, 0, :] += 0.5
        self.dense = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = np.float32(0)

    def parameters(self) -> dict[str, np.ndarray]:
        named = {f"width_{w}": f for w, f in zip(WIDTHS, self.filters)}
        return named | {"table": self.table, "dense": self.dense, "bias": np.array(self.bias)}

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, **{k: v.astype(np.float16) if k == "table" else v for k, v in self.parameters().items()})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, raw: bytes) -> Network:
        stored = np.load(io.BytesIO(raw))
        network = cls.__new__(cls)
        network.table = stored["table"].astype(np.float32)
        network.filters = [stored[f"width_{w}"] for w in WIDTHS]
        network.dense, network.bias = stored["dense"], np.float32(stored["bias"])
        return network

    def pooled(self, rows: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in every text, at least 0, and the
        word where it starts (-1 where no window responds)."""
        vectors = self.table[rows].sum(axis=1)
        n = len(bounds) - 1
        best = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
        where = np.full(best.shape, -1, np.int64)
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            sizes = np.diff(bounds) - width + 1
            has = np.flatnonzero(sizes > 0)
            if not len(has):
                continue
            by_word = [vectors @ filters[j] for j in range(width)]
            last = len(codes) - width + 1
            response = by_word[0][codes[:last]]
            for j in range(1, width):
                response += by_word[j][codes[j : last + j]]
            # Windows that would run into the next text do not count.
            inside = np.ones(last, bool)
            for j in range(1, width):
                cut = bounds[1:-1] - j
                inside[cut[(cut >= 0) & (cut < last)]] = False
            response[~inside] = -np.inf
            starts = bounds[:-1][has]
            top = np.maximum.reduceat(response, starts, axis=0)
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            best[has, own] = np.maximum(top, 0)
            if n <= 256:  # training batches need the places too
                for i, t in zip(has, top):
                    part = response[bounds[i] : bounds[i] + sizes[i]]
                    where[i, own] = np.where(t > 0, bounds[i] + part.argmax(axis=0), -1)
        return best, where

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, codes, bounds = coded_words(texts)
        if not len(words):
            return _sigmoid(np.full(len(texts), self.bias, np.float64))
        rows = word_rows(words)
        found = [self.pooled(rows, codes[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])[0] for i, j in _spans(bounds)]
        return _sigmoid(np.concatenate(found).astype(np.float64) @ self.dense + self.bias)


def _spans(bounds: np.ndarray, words: int = 500_000) -> list[tuple[int, int]]:
    """Runs of texts of about ``words`` words, to bound memory."""
    part = bounds[1:] // words
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    return list(zip(edges, edges[1:]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def surest_words(rows: np.ndarray, codes: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per table row, a lower bound (three standard errors) on the log odds that
    a document holding it is toxic; 0 where that isn't sure."""
    held = np.zeros((2, BUCKETS))
    for i, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        held[int(toxic[i]), np.unique(rows[np.unique(codes[start:stop])])] += 1
    clean, bad = held + 0.5
    odds = np.log(bad / clean * max((toxic == 0).sum(), 1) / max((toxic == 1).sum(), 1))
    return np.clip(odds - 3 * np.sqrt(1 / bad + 1 / clean), 0, 4)


def fit(texts: pa.Array, toxic: np.ndarray, passes: int = 4, rate: float = 0.05, seed: int = 0) -> Network:
    """Train on labelled texts by stochastic gradient steps (Adagrad)."""
    network = Network(seed)
    rate_toxic = np.clip(toxic.mean() if len(toxic) else 0, 1e-3, 1 - 1e-3)
    network.bias = np.float32(np.log(rate_toxic / (1 - rate_toxic)))
    words, codes, bounds = coded_words(texts)
    if not len(words) or len(set(toxic.tolist())) < 2:
        network.dense[:] = 0
        return network
    rows = word_rows(words)
    network.table[:, 0] = surest_words(rows, codes, bounds, toxic)
    draw = np.random.default_rng(seed)
    seen = {"dense": 1e-2, "bias": 1e-2} | {i: 1e-2 for i in range(len(WIDTHS))}
    for _ in range(passes):
        order = draw.permutation(len(toxic))
        for some in np.array_split(order, max(1, len(order) // 64)):
            own = np.concatenate([codes[bounds[i] : bounds[i + 1]] for i in some])
            ends = np.concatenate([[0], np.cumsum(bounds[some + 1] - bounds[some])])
            if not len(own):
                continue
            used, own = np.unique(own, return_inverse=True)
            best, where = network.pooled(rows[used], own, ends)
            error = (_sigmoid(best @ network.dense + network.bias) - toxic[some]) / len(some)
            steps = {"dense": best.T @ error, "bias": error.sum()}
            back = error[:, None] * network.dense * (where >= 0)
            moves = []
            for k, width in enumerate(WIDTHS):
                step = np.zeros_like(network.filters[k])
                for f in range(FILTERS):
                    column = k * FILTERS + f
                    hit = np.flatnonzero(where[:, column] >= 0)
                    for j in range(width):
                        at = rows[used[own[where[hit, column] + j]]]
                        weight = back[hit, column][:, None]
                        step[j, :, f] = (weight * network.table[at].sum(axis=1)).sum(axis=0)
                        moves.append((at, weight * network.filters[k][j, :, f]))
                steps[k] = step
            for name, step in steps.items():
                seen[name] = seen[name] + np.square(step)
                change = rate * step / np.sqrt(seen[name])
                if name == "dense":
                    network.dense = (network.dense - change).astype(np.float32)
                elif name == "bias":
                    network.bias = np.float32(network.bias - change)
                else:
                    network.filters[name] = (network.filters[name] - change).astype(np.float32)
            for at, move in moves:
                np.subtract.at(network.table, at.ravel(), np.repeat(rate * move, at.shape[1], axis=0).astype(np.float32))
    return network


def best_threshold(scores: np.ndarray, toxic: np.ndarray, times: np.ndarray | None = None) -> float:
    """The threshold with the best F1; of equal ones, the nearest to one half.

    With ``times``, each score counts for that many documents.
    """
    times = np.ones(len(scores), np.int64) if times is None else times
    hits = (scores[:, None] >= OPTIONS) * times[:, None]
    right = hits[toxic == 1].sum(axis=0)
    f1 = 2 * right / np.maximum(hits.sum(axis=0) + times[toxic == 1].sum(), 1)
    return float(min(zip(-f1, abs(OPTIONS - 0.5), OPTIONS))[2])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> tuple[bytes, dict[str, float]]:
    """Fit on at most ``max_rows`` labelled documents, picked by hash of the id,
    and choose thresholds on all labelled documents.

    Returns the stored network and thresholds by language; ``""`` holds the
    common one. Of several labels of one document the highest counts; NULL
    labels and ids are ignored. Without documents of both kinds every score is
    the share of toxic ones.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).cast("int").alias("_toxic"))
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    networks, last = _fit_folds(typed, known, max_rows)
    if not networks:
        return fit(pa.array([], pa.string()), np.zeros(0, np.int64)).to_bytes(), {"": 0.5}
    return networks[FOLDS], _thresholds(typed, known, networks, last)


def _fold_of(key: Column) -> Column:
    return F.pmod(key, F.lit(FOLDS)).cast("int")


def _fit_folds(docs: DataFrame, known: DataFrame, max_rows: int) -> tuple[dict[int, bytes], int]:
    """A network without each fold of the sample and, as number ``FOLDS``, one of
    all of it; and the last hash in the sample. Each is trained in its own task."""
    sample = known.withColumn("_key", F.xxhash64("doc_id")).orderBy("_key", "doc_id").limit(max_rows)
    uses = F.array_remove(F.sequence(F.lit(0), F.lit(FOLDS)), _fold_of(F.col("_key")))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("_network", F.explode(uses))

    def task(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        network = fit(table.column("text").combine_chunks(), table.column("_toxic").to_numpy().astype(np.int64))
        last = pc.max(table.column("_key")).as_py()
        pa.default_memory_pool().release_unused()
        return pa.table({"number": table.column("_network")[:1], "network": pa.array([network.to_bytes()], pa.binary()), "last": [last]})

    found = rows.groupBy("_network").applyInArrow(task, "number int, network binary, last long").collect()
    return {r["number"]: bytes(r["network"]) for r in found}, max((r["last"] for r in found), default=0)


def _thresholds(docs: DataFrame, known: DataFrame, networks: dict[int, bytes], last: int) -> dict[str, float]:
    """The best threshold overall (``""``) and of each language, from counts of
    toxic and clean documents between neighbouring options. The fewer toxic ones a
    language has, the more the others decide."""
    key = F.xxhash64("doc_id")
    number = F.when(key <= last, _fold_of(key)).otherwise(FOLDS)
    shared = docs.sparkSession.sparkContext.broadcast(networks)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = {number: Network.from_bytes(raw) for number, raw in shared.value.items()}
        for batch in bounded(batches):
            numbers = batch.column("_network").to_numpy()
            passed = np.zeros(len(numbers), np.int32)
            for n in np.unique(numbers):
                own = numbers == n
                # A fold that is the whole sample leaves no other network.
                scores = trained.get(n, trained[FOLDS]).scores(batch.column("text").filter(pa.array(own)))
                passed[own] = np.searchsorted(OPTIONS, scores, side="right")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(passed)], ["doc_id", "lang", "passed"])

    scored = docs.where("doc_id is not null").withColumn("_network", number).mapInArrow(task, "doc_id long, lang string, passed int")
    counted = scored.join(known, "doc_id").groupBy("lang", "passed", "_toxic").count().collect()
    lang = np.array([r["lang"] or "" for r in counted], object)
    scores = np.array([0, *OPTIONS])[[r["passed"] for r in counted]]
    toxic, times = (np.array([r[c] for r in counted], np.int64) for c in ("_toxic", "count"))
    if not toxic.any():
        return {"": 0.5}
    limits = {"": best_threshold(scores, toxic, times)}
    common = times * (COMMON_TOXIC / times[toxic == 1].sum())
    for name in sorted(set(lang) - {""}):
        limits[name] = best_threshold(scores, toxic, common + np.where(lang == name, times, 0))
    return limits


def score_toxicity(docs: DataFrame, model: tuple[bytes, dict[str, float]], score: str = "score", threshold: str = "threshold") -> DataFrame:
    """``docs`` with the toxicity score of each whole text and the threshold of
    its language; a document at or above it is toxic.

    Only the text enters the score; NULL counts as empty. All rows are kept. A
    column of ``docs`` already named ``score`` or ``threshold`` is replaced.
    """
    docs = docs.drop(score, threshold)
    network, limits = model
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = Network.from_bytes(shared.value)
        for batch in bounded(batches):
            yield batch.append_column(score, pa.array(trained.scores(batch.column("text"))))

    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])
    options = [F.when(F.col("lang") == name, limit) for name, limit in limits.items() if name]
    return docs.mapInArrow(task, schema).withColumn(threshold, F.coalesce(*options, F.lit(limits[""])))


def fold(doc_id: Column | str, parts: int) -> Column:
    """A stable share of the documents: CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts
