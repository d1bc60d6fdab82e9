"""Jobs that apply the training-data operators to whole stored tables.

Each takes the session and the folder holding ``documents.parquet``,
``embeddings.parquet`` and ``labels.parquet``, and returns one digest row per
document, piece or vector. The operators themselves return the real outputs.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.llm.cover_tree import linked_vectors
from snapwise.llm.curriculum import plan_mix
from snapwise.llm.fill_middle import fill_in_middle, restored
from snapwise.llm.importance import resample
from snapwise.llm.lattice import score_texts
from snapwise.llm.ngram_join import near_duplicates
from snapwise.llm.packing import pack_documents
from snapwise.llm.repeated_text import remove_repeats
from snapwise.llm.rotated_codes import code_vectors, nearest
from snapwise.llm.secret_scan import BASE_RULES, find_secrets
from snapwise.llm.token_files import read_token_ids, write_token_ids
from snapwise.llm.toxicity import fold, score_toxicity, train
from snapwise.llm.vectors import usable_vectors
from snapwise.session import warehouse_root
from snapwise.sources.sinks import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def select_like_quality(spark: SparkSession, folder: str, max_target: int = 20_000) -> DataFrame:
    """Keep the documents most like those labelled good, as large a share as the labels call good.

    The target model is fitted on at most ``max_target`` labelled documents.
    """
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where("doc_id is not null and quality is not null")
    share = labels.agg(F.avg((F.col("quality") > 0).cast("double"))).first()[0]
    good = labels.where("quality > 0").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target)
    return resample(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"), 1.0 if share is None else share)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 10) != 0).alias("training"))
    found = score_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), *found.columns[2:])


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every 50th vector, among those of its length."""
    found = [spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")]
    for length, vectors in usable_vectors(_table(spark, folder, "embeddings")).items():
        index = materialize(code_vectors(vectors, length), "vector-codes")
        found.append(nearest(index, vectors.where("vec_id % 50 = 0"), length))
    return reduce(DataFrame.unionByName, found)


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links, group and whether the vector is kept."""
    table = _table(spark, folder, "embeddings")
    linked = [linked_vectors(vectors) for vectors in usable_vectors(table).values()]
    linked = reduce(DataFrame.unionByName, linked, spark.createDataFrame([], "vec_id long, n_links long, component_id long"))
    found = table.select(F.col("vec_id").cast("long")).distinct().join(linked, "vec_id", "left")
    group = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"),
        F.col("vec_id").eqNullSafe(group).alias("kept"),
    )


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: group, links and whether the document is kept."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "n_links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that earlier ones hold."""
    return remove_repeats(_table(spark, folder, "documents"))


def classify_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = score_toxicity(docs.select("doc_id", "text", "lang"), train(docs, labels.where(fold("doc_id", 5) != 0)))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold", (F.col("score") >= F.col("threshold")).alias("rejected"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they stand."""
    found = find_secrets(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when."""
    plan = plan_mix(_table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "positions")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to ``token_ids``, and list what was stored."""
    path = f"{warehouse_root(spark, folder)}/token_ids"
    write_token_ids(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def cut_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut for fill-in-the-middle training, with a hash of the text rebuilt from it."""
    found = fill_in_middle(_table(spark, folder, "documents"))
    hashes = {"output_sha256": F.col("output"), "restored_sha256": restored("output", "form")}
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *[F.sha2(text, 256).alias(name) for name, text in hashes.items()]
    )
