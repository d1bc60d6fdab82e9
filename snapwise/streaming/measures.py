"""Streaming jobs over the raw measure tables and all raw tables' loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.operators.merge import merge_latest, merged_rows
from snapwise.plans.latest_measures import LATEST_COLUMNS, KEY, restatement_order, staged_with_load_time
from snapwise.plans.rejections import PROVIDER_ID_COLUMNS
from snapwise.sources.raw import RAW_ALL_TABLES, RAW_MEASURE_TABLES
from snapwise.streaming.io import batch_sink, current_rows, run_to_completion, table_stream


def stream_latest_measure_values(
    spark: SparkSession, paths: dict[str, str], target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Keep the current row per quality measure key as raw rows stream in.

    The per-key state is a streaming ``max`` over (load time, score,
    footnote, row), held in the checkpointed state store; each micro-batch
    emits only the keys it changed and merges them into the keyed table at
    ``target`` (as change files; a replayed batch
    changes nothing). Nothing is dropped for lateness: a row loaded after the
    next release still updates its key.
    """
    frames = {t: table_stream(spark, paths[t], max_files) for t in RAW_MEASURE_TABLES}
    staged = staged_with_load_time(frames).select(*LATEST_COLUMNS)
    order = [c.alias(f"_o{i}") for i, c in enumerate(restatement_order())]
    latest = staged.groupBy(*KEY).agg(
        F.max(F.struct(*order, *[F.col(c) for c in LATEST_COLUMNS])).alias("_latest")
    ).select(*[F.col(f"_latest.{c}").alias(c) for c in LATEST_COLUMNS])
    def apply(batch: DataFrame, _: int) -> None:
        merge_latest(spark, batch, target, KEY, restatement_order(), "vintage")

    run_to_completion(latest.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    rows = merged_rows(spark, target, KEY, restatement_order(), LATEST_COLUMNS)
    return rows if rows is not None else spark.createDataFrame([], staged.schema)


def stream_suppression_counts(
    spark: SparkSession, paths: dict[str, str], target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Running row and suppression counts per release and domain."""
    frames = {t: table_stream(spark, paths[t], max_files) for t in RAW_MEASURE_TABLES}
    staged = staged_with_load_time(frames)
    counts = staged.groupBy("vintage", "measure_domain").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_suppressed").alias("n_suppressed")
    )
    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(batch_sink(target)), checkpoint)
    cols = ["vintage", "measure_domain", "n_rows", "n_suppressed"]
    rows = current_rows(spark, target, ["vintage", "measure_domain"], cols)
    return rows if rows is not None else spark.createDataFrame([], "vintage string, measure_domain string, n_rows long, n_suppressed long")


def stream_daily_load_volume(
    spark: SparkSession, paths: dict[str, str], target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Rows and distinct provider ids loaded per raw table and UTC day.

    The stream keeps one counter per (table, day, provider id), so the
    exact distinct count is a plain count at read time and a late row
    simply increments its own day. No watermark: every row counts.
    """
    parts = []
    for table in RAW_ALL_TABLES:
        id_col = PROVIDER_ID_COLUMNS.get(table)
        stream = table_stream(spark, paths[table], max_files)
        parts.append(
            stream.select(
                F.lit(table).alias("table_name"),
                "loaded_at",
                (F.col(id_col) if id_col else F.lit(None).cast("string")).alias("provider_id"),
            )
        )
    loads = reduce(DataFrame.unionByName, parts)
    per_id = loads.groupBy("table_name", F.window("loaded_at", "1 day").alias("w"), "provider_id").agg(
        F.count(F.lit(1)).alias("n")
    ).select("table_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "provider_id", "n")
    run_to_completion(per_id.writeStream.outputMode("update").foreachBatch(batch_sink(target)), checkpoint)
    cols = ["table_name", "window_start", "window_end", "provider_id", "n"]
    rows = current_rows(spark, target, ["table_name", "window_start", "provider_id"], cols)
    if rows is None:
        return spark.createDataFrame(
            [], "table_name string, window_start timestamp, window_end timestamp, n_rows long, n_providers long"
        )
    return rows.groupBy("table_name", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.sum("n").cast("long").alias("n_rows"),
        F.count("provider_id").cast("long").alias("n_providers"),
    )
