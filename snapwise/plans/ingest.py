"""Load delivered CSV releases into all-text raw tables, and profile them.

Files of one type are stacked by normalised column name across roots and
releases: a column missing from one release is NULL there, every cell stays
text exactly as delivered (missing-value tokens aside), and each row is
tagged with its release. Only distinct header lines reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwise.functions import ccn_lenient, round_half_away
from snapwise.operators.lookup import bounded_broadcast
from snapwise.sources import delivered as d
from snapwise.sources.raw_store import LOAD, WHOLE, column_names, store, stored_files
from snapwise.sources.sinks import materialize


# 4096 registers: a relative standard error of about 1.6 %.
KEY_SKETCH_BITS = 12


def snapshot_files(source_files: DataFrame, known_only: bool = True) -> DataFrame:
    """Snapshot files (``.../<yyyy-MM-dd>/<name>.csv``) with release and table."""
    vintage = F.regexp_extract("path", d.SNAPSHOT_PATH, 1)
    name = F.regexp_extract("path", d.SNAPSHOT_PATH, 2)
    mapping = F.create_map(*[x for kv in d.SNAPSHOT_FILE_TABLES.items() for x in map(F.lit, kv)])
    files = source_files.where(F.col("path").rlike(d.SNAPSHOT_PATH)).select(
        "path",
        "content",
        "modification_time",
        vintage.alias("vintage"),
        name.alias("file_name"),
        F.try_element_at(mapping, name).alias("table_name"),
    )
    return files.where(F.col("table_name").isNotNull()) if known_only else files


def charge_files(source_files: DataFrame) -> DataFrame:
    """Yearly charges files (``.../inpatient/<name>.csv``) with their year."""
    name = F.regexp_extract("path", d.CHARGES_PATH, 2)
    return source_files.where(F.col("path").rlike(d.CHARGES_PATH)).select(
        "path",
        "content",
        "modification_time",
        name.alias("file_name"),
        F.regexp_extract(name, d.YEAR_IN_NAME, 1).alias("release_year"),
        F.lit(d.CHARGES_TABLE).alias("table_name"),
    )


def detect_file_encodings(source_files: DataFrame) -> DataFrame:
    """Per file: UTF-8 when every byte decodes, else Latin-1; and the byte-order mark."""
    content = F.col("content")
    return source_files.select(
        "path",
        F.when(d.is_utf8(content), "utf-8").otherwise("latin-1").alias("encoding"),
        d.has_bom(content).alias("has_bom"),
    )


def _header_records(files: DataFrame) -> DataFrame:
    first = F.regexp_extract("text", d.RECORD_PATTERN, 0)
    return d.decoded(files).select(
        "path", F.lit(0).alias("record_no"), first.alias("record")
    ).where(F.col("record") != "")


def normalize_file_headers(source_files: DataFrame) -> DataFrame:
    """Each CSV file's header fields with the normalised raw-table column name."""
    heads = _header_records(source_files.where(F.col("path").endswith(".csv")))
    width = d.header_width(heads)
    table = d.header_table(heads, width)
    return table.select(
        "path", F.posexplode(F.arrays_zip("raw_names", "column_names")).alias("_p", "_f")
    ).select(
        "path",
        (F.col("_p") + 1).cast("long").alias("position"),
        F.col("_f.raw_names").alias("raw_name"),
        F.col("_f.column_names").alias("column_name"),
    )


def surplus_names(count: int) -> list[str]:
    """Columns for cells beyond a file's header. No header gives a name with two underscores in a row."""
    return [f"SURPLUS__{i + 1}" for i in range(count)]


def load_files(
    files: DataFrame, root: str, tag: str, tag_name: str, load: str = WHOLE, release: str | None = None
) -> list[str]:
    """Parse ``files`` and store one raw table per file type under ``root``; return the tables.

    Column ``tag`` of ``files`` becomes ``tag_name`` in the tables. ``load`` and
    ``release`` say what is replaced (:func:`snapwise.sources.raw_store.store`).
    The files are split into records once and stored by table, so each record is
    read once more, by the write of its own table.
    """
    files = files.withColumnRenamed(tag, tag_name)
    recs = d.records(d.decoded(files).select("path", "table_name", "text")).withColumn("n_fields", d.field_count(F.col("record")))
    recs = materialize(recs, "delivered-records", ["table_name"])
    sizes = recs.groupBy("table_name", "path", "header").agg(
        F.count_if(F.col("record_no") > 0).alias("n_rows"), F.max("n_fields").alias("width")
    )
    sizes = materialize(files.select("path", "table_name", tag_name).join(sizes, ["table_name", "path"], "left"), "delivered-files")
    # Distinct header lines: a few per file type, however many files there are.
    found = sizes.groupBy("table_name", "header").agg(F.max("width").alias("width")).collect()
    width = max((r["width"] or 0 for r in found), default=0) or 1
    tables: dict[str, list] = {}
    for row in found:
        tables.setdefault(row["table_name"], []).append(row)

    spark = files.sparkSession
    lines = sorted({r["header"] for r in found if r["header"] is not None})
    named = spark.createDataFrame([(h,) for h in lines], "header string").select(
        "header", d.header_names(d.header_fields(F.col("header"), width)).alias("_names")
    )
    named = spark.createDataFrame(named.collect(), "header string, _names array<string>")

    def write(table: str) -> None:
        widest = max(r["width"] or 1 for r in tables[table])
        extra = F.array(*map(F.lit, surplus_names(widest))).cast("array<string>")
        own = sizes.where(F.col("table_name") == table).join(F.broadcast(named), "header", "left")
        used = F.slice(F.concat("_names", extra), 1, F.greatest(F.size("_names"), "width"))
        # The release tag wins over a delivered column of that name.
        columns = F.array_remove(F.coalesce(used, F.array().cast("array<string>")), tag_name)
        own = own.select("path", columns.alias("columns"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"), tag_name)

        rows = recs.where((F.col("table_name") == table) & (F.col("record_no") > 0)).join(F.broadcast(named), "header")
        rows = rows.join(bounded_broadcast(own.select("path", tag_name)), "path")
        filled = F.greatest(F.size("_names"), "n_fields")
        cells = F.map_from_arrays(
            F.slice(F.concat("_names", extra), 1, filled), F.slice(d.parse_fields(F.col("record"), widest), 1, filled)
        )
        rows = rows.select(cells.alias("_cells"), tag_name)
        names = [d.as_missing(F.try_element_at("_cells", F.lit(n))).alias(n) for n in column_names(own)]
        store(rows.select(*names, tag_name), own, root, table, tag_name, load, release)

    # The tables are independent; their write jobs run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, tables))
    return sorted(tables)


def _stored(spark: SparkSession, root: str, tables: list[str], tag: str) -> DataFrame:
    """The files of several raw tables, with ``table_name``; tables never loaded are left out."""
    found = [(t, stored_files(spark, root, t, tag)) for t in tables]
    parts = [files.select(F.lit(t).alias("table_name"), *files.columns) for t, files in found if files is not None]
    empty = spark.createDataFrame([], f"table_name string, path string, columns array<string>, n_rows long, {tag} string, {LOAD} string")
    return reduce(DataFrame.unionByName, parts, empty)


def summarize_raw_tables(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Rows and distinct columns (release tag included) of each loaded raw table."""
    names = F.array_distinct(F.flatten(F.collect_set("columns")))
    return _stored(spark, root, tables, "VINTAGE").groupBy("table_name").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), (F.size(names) + 1).cast("long").alias("n_cols")
    )


def load_snapshot_files(spark: SparkSession, source_files: DataFrame, root: str) -> DataFrame:
    """Stack delivered snapshot files into one raw table per file type.

    Each table is written under ``root`` partitioned by ``VINTAGE``,
    replacing earlier contents; file types without files are skipped.
    Returns one row per table written: rows and distinct columns.
    """
    return summarize_raw_tables(spark, root, load_files(snapshot_files(source_files), root, "vintage", "VINTAGE"))


def _dated_charges(source_files: DataFrame) -> DataFrame:
    files = charge_files(source_files)
    missing = [r["path"] for r in files.where(F.col("release_year") == "").select("path").collect()]
    if missing:
        raise ValueError(f"charges file names without a release year: {missing}")
    return files


def load_charge_releases(spark: SparkSession, source_files: DataFrame, root: str) -> DataFrame:
    """Stack every yearly charges file into ``INPATIENT_CHARGES``.

    The release year is the first ``20xx`` in the file name; a charges file
    without one fails the whole job before anything is written.
    """
    tables = load_files(_dated_charges(source_files), root, "release_year", "RELEASE_YEAR")
    return _stored(spark, root, tables, "RELEASE_YEAR").groupBy(F.col("RELEASE_YEAR").alias("release_year")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").cast("long").alias("n_rows")
    )


def newest_vintage(source_files: DataFrame) -> str | None:
    return snapshot_files(source_files).agg(F.max("vintage")).first()[0]


def load_new_vintage(
    spark: SparkSession, source_files: DataFrame, root: str, vintage: str | None = None
) -> DataFrame:
    """Add or redo one release in the raw tables, leaving other releases alone.

    Only the ``VINTAGE=<vintage>`` folder of each touched table is replaced, so
    running it twice leaves the tables as after one run.
    """
    vintage = vintage or newest_vintage(source_files)
    files = snapshot_files(source_files).where(F.col("vintage") == F.lit(vintage))
    stored = _stored(spark, root, load_files(files, root, "vintage", "VINTAGE", release=vintage), "VINTAGE")
    return stored.where(F.col("VINTAGE") == F.lit(vintage)).groupBy("table_name", F.col("VINTAGE").alias("vintage")).agg(
        F.sum("n_rows").cast("long").alias("n_rows")
    )


def _append(spark: SparkSession, files: DataFrame, tables: list[str], root: str, tag: str, load: str) -> None:
    stored = _stored(spark, root, tables, tag.upper())
    others = stored.where(F.col(LOAD) != load).select("path")
    load_files(files.join(others, "path", "left_anti"), root, tag, tag.upper(), load)


def append_files(spark: SparkSession, source_files: DataFrame, root: str, load: str) -> None:
    """Add snapshot files to the raw tables, each file once.

    Files that another load stored already are skipped. ``load`` names this one:
    repeating it with the same files replaces what it wrote.
    """
    _append(spark, snapshot_files(source_files), sorted(d.SNAPSHOT_FILE_TABLES.values()), root, "vintage", load)


def append_charges(spark: SparkSession, source_files: DataFrame, root: str, load: str) -> None:
    """Add yearly charges files to ``INPATIENT_CHARGES``, as :func:`append_files` does."""
    _append(spark, _dated_charges(source_files), [d.CHARGES_TABLE], root, "release_year", load)


def profile_snapshot_files(source_files: DataFrame) -> DataFrame:
    """Profile each delivered snapshot file before stacking.

    Rows, header fields, the provider-id column (first alias present), the
    distinct leniently normalised ids in it, and the largest per-column
    share of missing cells (percent, one decimal).
    """
    return profile_with_sketches(source_files).drop("key_sketch")


def profile_with_sketches(source_files: DataFrame) -> DataFrame:
    """The profile of each snapshot file, with a HyperLogLog sketch of its provider ids
    as ``key_sketch`` (NULL without data rows), which can be merged over files."""
    files = snapshot_files(source_files, known_only=False).withColumn("table_name", F.lit(""))
    recs = materialize(d.records(d.decoded(files).select("path", "text")), "delivered-records")
    width = d.header_width(recs)
    head = recs.where(F.col("record_no") == 0).select(
        "path",
        d.field_count(F.col("record")).alias("n_cols"),
        F.slice(d.parse_fields(F.col("record"), width), 1, d.field_count(F.col("record"))).alias("_raw"),
    )
    key = F.coalesce(*[F.when(F.array_contains("_raw", a), F.lit(a)) for a in d.KEY_ALIASES])
    head = head.select(
        "path", "n_cols", key.alias("key_column"),
        F.when(key.isNotNull(), F.array_position("_raw", key)).alias("_key_pos"),
    )
    cells = F.transform(d.parse_fields(F.col("record"), width), d.as_missing)
    data = recs.where(F.col("record_no") > 0).join(bounded_broadcast(head.select("path", "_key_pos")), "path").select(
        "path", cells.alias("_cells"), "_key_pos"
    )
    key_value = F.when(F.col("_key_pos").isNotNull(), F.try_element_at("_cells", F.col("_key_pos").cast("int")))
    agg = data.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(ccn_lenient(key_value)).alias("n_keys"),
        F.hll_sketch_agg(ccn_lenient(key_value), F.lit(KEY_SKETCH_BITS)).alias("key_sketch"),
        *[F.count_if(F.col("_cells")[i].isNull()).alias(f"_z{i}") for i in range(width)],
    )
    nulls = F.array(*[F.col(f"_z{i}") for i in range(width)])
    out = files.select("path", "vintage", "file_name").join(head, "path", "left").join(agg, "path", "left")
    n_rows = F.coalesce("n_rows", F.lit(0))
    worst = F.when(
        (n_rows == 0) | (F.coalesce("n_cols", F.lit(0)) == 0), F.lit(0.0)
    ).otherwise(round_half_away(100.0 * F.array_max(F.slice(nulls, 1, F.col("n_cols"))) / n_rows, 1))
    return out.select(
        "path",
        "vintage",
        "file_name",
        n_rows.cast("long").alias("n_rows"),
        F.coalesce("n_cols", F.lit(0)).cast("long").alias("n_cols"),
        "key_column",
        F.when(F.col("key_column").isNull(), F.lit(0)).otherwise(F.coalesce("n_keys", F.lit(0))).cast("long").alias("n_keys"),
        worst.cast("double").alias("worst_null_pct"),
        "key_sketch",
    )

