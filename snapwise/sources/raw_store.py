"""Raw tables written from delivered files, each with a list of the files in it.

Rows lie under ``<root>/<TABLE>``, partitioned by release and by the load that
wrote them. ``<root>/files/<TABLE>`` holds one row per delivered file: its
release, columns and number of rows. Readers take the columns from there, so no
data file is opened to find a schema, and a table whose files hold only headers
reads as an empty table with those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.sources.sinks import read_table, table_exists, write_table

# Partition column for the load that wrote a row. No delivered column can have this name.
LOAD = "_load"
WHOLE = "whole"


def _files_schema(tag: str) -> str:
    return f"path string, columns array<string>, n_rows long, {tag} string, {LOAD} string"


def stored_files(spark: SparkSession, root: str, table: str, tag: str) -> DataFrame | None:
    """One row per delivered file of ``table``, or None where it was never loaded."""
    path = f"{root}/files/{table}"
    return read_table(spark, path, _files_schema(tag)) if table_exists(spark, path) else None


def column_names(files: DataFrame) -> list[str]:
    """Distinct columns of the files, in order of their first place in any of them."""
    places = files.select(F.posexplode("columns").alias("place", "name")).groupBy("name").agg(F.min("place").alias("place"))
    return [r["name"] for r in places.orderBy("place", "name").collect()]


def read_stored(spark: SparkSession, root: str, table: str, tag: str) -> DataFrame | None:
    """All rows of a raw table, every column text; None where it was never loaded."""
    files = stored_files(spark, root, table, tag)
    if files is None:
        return None
    schema = ", ".join(f"`{name}` string" for name in [*column_names(files), tag, LOAD])
    return read_table(spark, f"{root}/{table}", schema).drop(LOAD)


def store(
    rows: DataFrame, files: DataFrame, root: str, table: str, tag: str, load: str = WHOLE, release: str | None = None
) -> None:
    """Write ``rows`` of ``table`` and the ``files`` they came from.

    A whole load replaces the table, or only ``release`` if one is given. Any
    other ``load`` adds its rows to the table and replaces what it wrote before,
    so that repeating it changes nothing.
    """
    for df, path in ((rows, f"{root}/{table}"), (files, f"{root}/files/{table}")):
        df = df.withColumn(LOAD, F.lit(load))
        if release is not None:
            write_table(df.drop(tag), f"{path}/{tag}={release}", [LOAD])
        else:
            write_table(df, path, [tag, LOAD], replace_partitions_only=load != WHOLE)
