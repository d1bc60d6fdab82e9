"""Delivered CSV release files: decoding, record splitting, headers and cells.

The files arrive as rows of a table (``path``, ``content`` bytes, ...). All
work is done with built-in expressions on those rows: encoding detection
with ``is_valid_utf8`` over every byte, decoding with ``decode``, splitting
into CSV records with a quote-aware pattern (line breaks inside quotes stay
in the record), and field parsing with ``from_csv`` (RFC 4180 quoting). No
row is parsed in Python and no file is rewritten to local disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.functions import NULL_TOKENS

# Delivered snapshot file name -> raw table it is stacked into.
SNAPSHOT_FILE_TABLES = {
    "Hospital_General_Information.csv": "HOSPITAL_GENERAL_INFO",
    "HCAHPS-Hospital.csv": "HCAHPS",
    "Complications_and_Deaths-Hospital.csv": "COMPLICATIONS_DEATHS",
    "Healthcare_Associated_Infections-Hospital.csv": "INFECTIONS",
    "Unplanned_Hospital_Visits-Hospital.csv": "UNPLANNED_VISITS",
    "Medicare_Hospital_Spending_Per_Patient-Hospital.csv": "SPENDING_PER_PATIENT",
    "Footnote_Crosswalk.csv": "FOOTNOTE_CROSSWALK",
}
CHARGES_TABLE = "INPATIENT_CHARGES"

# Header names that hold the provider id, in priority order.
KEY_ALIASES = [
    "Facility ID",
    "Facility_ID",
    "Provider ID",
    "Provider_ID",
    "CMS Certification Number (CCN)",
    "Rndrng_Prvdr_CCN",
]

SNAPSHOT_PATH = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+\.csv)$"
CHARGES_PATH = r"(^|/)inpatient/([^/]+\.csv)$"
YEAR_IN_NAME = r"(20[0-9]{2})"

# One CSV record: commas and fields. A quote opens a quoted section, which may
# hold commas, doubled quotes and line breaks, only at the start of a field;
# elsewhere it is text, as in 5" pipe. Blank lines match nothing and are skipped.
RECORD_PATTERN = r'(?:(?:"[^"]*+")++[^,\r\n]*+|[^",\r\n][^,\r\n]*+|,)++'

BOM = "EFBBBF"


def has_bom(content: Column) -> Column:
    return F.substring(content, 1, 3) == F.unhex(F.lit(BOM))


def is_utf8(content: Column) -> Column:
    """True when every byte of ``content`` is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decoded(files: DataFrame) -> DataFrame:
    """Add ``encoding``, ``has_bom`` and the decoded ``text`` (mark dropped)."""
    content = F.col("content")
    body = F.when(has_bom(content), F.expr("substring(content, 4)")).otherwise(content)
    utf8 = is_utf8(content)
    return files.select(
        "*",
        F.when(utf8, "utf-8").otherwise("latin-1").alias("encoding"),
        has_bom(content).alias("has_bom"),
        F.when(utf8, F.decode(body, "UTF-8")).otherwise(F.decode(body, "ISO-8859-1")).alias("text"),
    )


def records(files: DataFrame) -> DataFrame:
    """One row per CSV record; ``record_no`` 0 is the header, which every row repeats as ``header``.

    Blank lines are skipped, and ``\\n``, ``\\r\\n`` and ``\\r`` line ends read
    alike outside quotes.
    """
    kept = [c for c in files.columns if c not in ("content", "text")]
    split = files.select(*kept, F.regexp_extract_all("text", F.lit(RECORD_PATTERN), 0).alias("_records"))
    return split.select(
        *kept, F.get("_records", F.lit(0)).alias("header"), F.posexplode("_records").alias("record_no", "record")
    )


def field_count(record: Column) -> Column:
    """Number of fields: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(record, r'(^|,)(?:"[^"]*+")++', "$1")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def parse_fields(record: Column, width: int) -> Column:
    """The record's fields as an array of ``width`` texts (missing ones NULL)."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(record, schema, {"escape": '"', "mode": "PERMISSIVE"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def as_missing(cell: Column) -> Column:
    """Cells holding a missing-value token become NULL; others stay verbatim."""
    return F.when(~cell.isin(NULL_TOKENS), cell)


def normalized_name(raw: Column) -> Column:
    """Column name used by the raw tables for a header field.

    Strip; punctuation (anything but letters, digits, ``_`` and whitespace)
    becomes a space; strip; whitespace runs become ``_``; ``_`` runs
    collapse; upper-case; strip outer ``_``; ``C_`` before a leading digit;
    ``UNNAMED`` when nothing is left.
    """
    s = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{Nd}_\s]", " ")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, r"(?U)\s+", "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(F.upper(s), "^_+|_+$", "")
    s = F.when(s.rlike(r"^\p{Nd}"), F.concat(F.lit("C_"), s)).otherwise(s)
    return F.when(s == "", F.lit("UNNAMED")).otherwise(s)


def deduplicated(names: Column) -> Column:
    """Give repeated names the smallest suffix ``_1``, ``_2`` ... still unused.

    Folds over the header in order, so each field sees only the names of
    the fields before it.
    """
    def pick(acc: Column, n: Column) -> Column:
        free = F.filter(
            F.sequence(F.lit(1), F.size(acc) + 1),
            lambda k: ~F.array_contains(acc, F.concat(n, F.lit("_"), k.cast("string"))),
        )
        chosen = F.when(~F.array_contains(acc, n), n).otherwise(
            F.concat(n, F.lit("_"), F.array_min(free).cast("string"))
        )
        return F.concat(acc, F.array(chosen))

    return F.aggregate(names, F.array().cast("array<string>"), pick)


def header_fields(record: Column, width: int) -> Column:
    """The fields of a header record, none of them NULL."""
    return F.slice(F.transform(parse_fields(record, width), lambda x: F.coalesce(x, F.lit(""))), 1, field_count(record))


def header_names(raw_names: Column) -> Column:
    """The raw-table column names of header fields."""
    return deduplicated(F.transform(raw_names, normalized_name))


def header_table(recs: DataFrame, width: int) -> DataFrame:
    """Per file: raw header fields and their normalised, deduplicated names."""
    head = recs.where(F.col("record_no") == F.lit(0))
    return head.select("path", header_fields(F.col("record"), width).alias("raw_names")).withColumn(
        "column_names", header_names(F.col("raw_names"))
    )


def header_width(recs: DataFrame) -> int:
    """The widest header among the files (one aggregate over header records)."""
    return record_width(recs.where(F.col("record_no") == F.lit(0)))


def record_width(recs: DataFrame) -> int:
    """Fields of the widest record."""
    width = recs.agg(F.max(field_count(F.col("record")))).first()[0]
    return int(width or 1)
