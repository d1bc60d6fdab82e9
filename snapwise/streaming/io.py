"""Stream sources over Parquet tables and an exactly-once batch sink.

The sink writes each micro-batch under ``batch_id=<n>`` with overwrite, so a
batch replayed after a restart replaces its own output instead of adding to
it. Readers take, per key, the row of the newest batch (merge on read).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapwise.operators.latest import latest_by_key
from snapwise.sources.sinks import read_table


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (file or folder).

    The file stream source lists what a glob matches, which lets one Parquet
    file, as well as a folder of files, be read as a stream.
    """
    path = path.rstrip("/")
    head, _, last = path.rpartition("/")
    return f"{head}/{last[:-1]}[{last[-1]}]"


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path``; its schema is read once up front."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(exact_glob(path))


def batch_sink(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_batches(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return read_table(spark, target)
    except AnalysisException:
        return None


def current_rows(
    spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame | None:
    """Per key, the row of the newest batch (or the greatest ``order``)."""
    batches = read_batches(spark, target)
    if batches is None:
        return None
    batches = batches.withColumn("batch_id", F.col("batch_id").cast("long"))
    order = list(order) if order is not None else [F.col("batch_id")]
    return latest_by_key(batches, keys, order, list(columns)).select(*columns)
