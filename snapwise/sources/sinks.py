"""Table writers.

Tables are Parquet folders replaced as a whole (``mode('overwrite')``) or per
partition (dynamic partition overwrite), so a rerun after a failure rebuilds
the same contents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from snapwise.session import scratch_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace_partitions_only: bool = False,
) -> None:
    """Write ``df`` to ``path``, replacing the table or only its partitions.

    With ``replace_partitions_only`` only the partitions present in ``df``
    are replaced and every other partition stays untouched.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None, merge_schema: bool = False) -> DataFrame:
    """Read a table written by :func:`write_table`.

    Partition values are kept as text (no type inference), so a release label
    such as ``2024-01-31`` stays a string.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    prev = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = reader.parquet(path)
        # Resolve the file listing now, while inference is off.
        df.schema
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prev)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table written by :func:`write_table` lies at ``path``.

    Only a missing path counts as absent; any other failure is raised. A table
    without rows may have no file to read columns from, so none is asked for them.
    """
    try:
        spark.read.schema("path string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def materialize(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once into a fresh Parquet table in the shared scratch folder.

    Cuts the lineage like a checkpoint and survives lost executors; unlike a
    checkpoint it is columnar, so readers load only the columns they use. The
    shuffle files behind it are freed once it is written, so a job of several
    steps needs the disk of its largest step, not of all.
    """
    return materialize_parts([df], purpose, partition_by)


def materialize_parts(parts: Iterable[DataFrame], purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`materialize`, for the union of one or more tables of one schema.

    They are computed one after the other, so the job needs the disk of one.
    """
    parts = iter(parts)
    df = next(parts)
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        for part in chain([df], parts):
            part.write.mode("append").partitionBy(*partition_by).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
