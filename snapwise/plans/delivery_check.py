"""Check delivered releases before they are loaded: missing files, changed columns, renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwise.functions import ccn_lenient
from snapwise.operators.lookup import bounded_broadcast
from snapwise.plans.ingest import snapshot_files
from snapwise.sources import delivered as d
from snapwise.sources.sinks import materialize


def _series_files(source_files: DataFrame) -> DataFrame:
    """Snapshot files with ``root``, the folder that holds a series of releases."""
    return snapshot_files(source_files).withColumn("root", F.regexp_extract("path", r"^(.*)/[^/]+/[^/]+$", 1))


def check_delivery(source_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, malformed)`` for every release folder among ``source_files``.

    The report has a row per folder and expected file: whether it came, its
    records, malformed ones, and the columns added and removed since the release
    before. ``malformed`` holds each record whose number of fields differs from
    its header, with path, record number (from 1) and all its fields.
    """
    files = _series_files(source_files)
    recs = materialize(
        d.records(d.decoded(files).select("path", "text")).withColumn("n_fields", d.field_count(F.col("record"))), "delivered-records"
    )
    width = d.record_width(recs)
    heads = d.header_table(recs, width).select("path", "column_names", F.size("column_names").alias("expected"))
    data = recs.where("record_no > 0").join(heads.select("path", "expected"), "path")
    wrong = F.col("n_fields") != F.col("expected")
    cells = F.transform(d.parse_fields(F.col("record"), width), lambda c: F.coalesce(c, F.lit("")))
    malformed = data.where(wrong).select("path", F.col("record_no").cast("long").alias("record_no"), F.slice(cells, 1, F.col("n_fields")).alias("fields"))

    counts = data.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(wrong).alias("n_malformed"))
    before = F.lag("columns").over(Window.partitionBy("root", "file_name").orderBy("vintage"))
    found = (
        files.select("path", "root", "vintage", "file_name")
        .join(heads, "path", "left")
        .join(counts, "path", "left")
        .withColumn("columns", F.coalesce("column_names", F.array().cast("array<string>")))
        .withColumn("before", before)
        .select(
            "root", "vintage", "file_name", F.lit(True).alias("found"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_malformed", F.lit(0)).cast("long").alias("n_malformed"),
            F.array_sort(F.array_except("columns", "before")).alias("added_columns"),
            F.array_sort(F.array_except("before", "columns")).alias("removed_columns"),
        )
    )
    names = F.explode(F.array(*map(F.lit, d.SNAPSHOT_FILE_TABLES))).alias("file_name")
    wanted = files.select("root", "vintage").distinct().select("root", "vintage", names)
    report = wanted.join(found, ["root", "vintage", "file_name"], "left").select(
        "root", "vintage", "file_name", F.coalesce("found", F.lit(False)).alias("is_delivered"),
        "n_rows", "n_malformed", "added_columns", "removed_columns",
    )
    return report, malformed


def _words(source_files: DataFrame) -> DataFrame:
    """The words that each provider has in the columns a rename may join.

    For every file that lacks a column of the release before: ``is_old`` rows hold
    the removed columns, read from that earlier file; the others hold the file's
    own columns that the first release of its series lacks.
    """
    files = _series_files(source_files)
    recs = materialize(d.records(d.decoded(files).select("path", "text")), "delivered-records")
    width = d.header_width(recs)
    series = Window.partitionBy("root", "file_name").orderBy("vintage")
    key = F.coalesce(*[F.when(F.array_contains("raw_names", a), F.array_position("raw_names", a)) for a in d.KEY_ALIASES])
    listed = (
        files.select("path", "root", "file_name", "vintage")
        .join(d.header_table(recs, width), "path", "left")
        .withColumn("columns", F.coalesce("column_names", F.array().cast("array<string>")))
        .withColumns({
            "key_at": key.cast("int"),
            "next_vintage": F.lead("vintage").over(series),
            "dropped": F.array_except("columns", F.lead("columns").over(series)),
            "removed": F.array_except(F.lag("columns").over(series), "columns"),
            "added": F.array_except("columns", F.first("columns").over(series)),
        })
    )
    same = ["path", "columns", "key_at", "root", "file_name"]
    old = listed.where(F.size("dropped") > 0).select(*same, F.col("next_vintage").alias("vintage"), F.lit(True).alias("is_old"), F.col("dropped").alias("names"))
    new = listed.where(F.size("removed") > 0).select(*same, "vintage", F.lit(False).alias("is_old"), F.col("added").alias("names"))
    wanted = materialize(old.unionByName(new).where("key_at is not null"), "compared-columns")

    cells = F.transform(d.parse_fields(F.col("record"), width), d.as_missing)
    rows = recs.where("record_no > 0").join(bounded_broadcast(wanted), "path").select(*wanted.columns, cells.alias("cells"))
    rows = rows.withColumn("provider", ccn_lenient(F.get("cells", F.col("key_at") - 1))).where("provider is not null")
    rows = rows.select("root", "file_name", "vintage", "is_old", "provider", "columns", "cells", F.explode("names").alias("name"))
    cell = F.get("cells", F.array_position("columns", F.col("name")).cast("int") - 1)
    word = F.explode(F.regexp_extract_all(F.lower(cell), F.lit(r"[\p{L}\p{Nd}]+"), 0))
    return rows.select("root", "file_name", "vintage", "is_old", "provider", "name", word.alias("word")).distinct()


def detect_renamed_columns(source_files: DataFrame) -> DataFrame:
    """Pairs of a removed and a newer column, with how alike their words are for the same providers.

    ``overlap`` is the mean share of common words over providers with words in
    both; the best pair of both its columns is a rename if most providers share a word.
    """
    words = materialize(_words(source_files), "column-words")
    file = ["root", "file_name", "vintage"]
    old = words.where("is_old").drop("is_old").withColumnRenamed("name", "removed_column")
    new = words.where("not is_old").drop("is_old").withColumnRenamed("name", "new_column")
    n_old = old.groupBy(*file, "provider", "removed_column").agg(F.count(F.lit(1)).alias("n_old"))
    n_new = new.groupBy(*file, "provider", "new_column").agg(F.count(F.lit(1)).alias("n_new"))
    pair = [*file, "provider", "removed_column", "new_column"]
    common = old.join(new, [*file, "provider", "word"]).groupBy(*pair).agg(F.count(F.lit(1)).alias("n_common"))
    both = n_old.join(n_new, [*file, "provider"]).join(common, pair, "left").na.fill(0, ["n_common"])
    pairs = both.groupBy(*file, "removed_column", "new_column").agg(
        F.count(F.lit(1)).alias("n_providers"),
        F.avg(F.col("n_common") / (F.col("n_old") + F.col("n_new") - F.col("n_common"))).alias("overlap"),
        F.count_if(F.col("n_common") > 0).alias("n_alike"),
    )
    best = F.greatest(*[F.max("overlap").over(Window.partitionBy(*file, c)) for c in ("removed_column", "new_column")])
    is_rename = (F.col("n_alike") * 2 > F.col("n_providers")) & (best <= F.col("overlap") + 1e-9)
    return pairs.withColumn("is_rename", is_rename).drop("n_alike")
