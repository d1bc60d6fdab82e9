"""Scalar column expressions.

All functions take and return ``Column`` objects and compile to built-in
Spark expressions, so they stay inside whole-stage code generation and work
unchanged on batch and streaming DataFrames with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values a delivered CSV file uses for "missing"; they are read as NULL.
# These are the default missing-value markers of the pandas CSV reader, which
# the releases were produced and first loaded with.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A plain decimal number: optional sign, then digits with an optional
# fraction, or a bare fraction. Exponents, thousands separators, "inf" and
# "NaN" are deliberately not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Remove outer U+0020 spaces only; tabs and other whitespace stay."""
    return F.trim(_col(c))


# Whitespace removed around numbers and lenient ids: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def whitespace_strip(c: Column | str) -> Column:
    """Remove all outer whitespace (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def to_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number is NULL."""
    s = whitespace_strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def to_whole(c: Column | str) -> Column:
    """Text to a 64-bit integer: the number rounded half away from zero.

    ``3.5`` gives 4 and ``12.0`` gives 12; values beyond the long range are
    NULL instead of failing the job.
    """
    return F.round(to_number(c), 0).try_cast("long")


ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def to_day(c: Column | str) -> Column:
    """Measurement dates: ISO ``yyyy-MM-dd`` or US ``M/d/yyyy``, else NULL.

    The text's shape picks the format before parsing, so well-formed values
    never go through a failing parse (which is slow) and other text is NULL
    without parsing at all.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd")).when(
        c.rlike(US_DAY), F.try_to_date(c, "M/d/yyyy")
    )


def to_vintage_date(c: Column | str) -> Column:
    """A release label read strictly as ``yyyy-MM-dd``; other labels are NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def ccn(c: Column | str) -> Column:
    """Strict provider-id rule used by the models.

    Outer spaces are trimmed and the value is left-padded with zeros to six
    characters, or cut to its first six. ``10001`` gives ``010001``,
    ``10001.0`` gives ``10001.`` and ``1234567`` gives ``123456``.
    """
    return F.lpad(space_trim(c), 6, "0")


def ccn_lenient(c: Column | str) -> Column:
    """Lenient provider-id rule used by profiling.

    All outer whitespace is stripped, one trailing ``.0`` removed, and the
    value left-padded with zeros to six characters; longer values stay whole.
    """
    s = F.regexp_replace(whitespace_strip(c), r"\.0$", "")
    return F.when(F.length(s) < 6, F.lpad(s, 6, "0")).otherwise(s)


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined with ``-``."""
    return F.md5(F.concat_ws("-", *[_col(p) for p in parts]))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``a / b`` that is NULL when either side is NULL and 0 when ``b`` is 0."""
    a, b = _col(numerator), _col(denominator)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.lit(0.0))
        .otherwise(F.try_divide(a, b))
    )


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double half away from zero (Spark's ``round`` semantics)."""
    return F.round(_col(c), places)


def is_suppressed(score: Column | str, footnote: Column | str) -> Column:
    """A value is suppressed when it is missing and a footnote says why."""
    return _col(score).isNull() & _col(footnote).isNotNull()


def matches_any(c: Column | str, patterns: Iterable[str]) -> Column:
    """Case-insensitive SQL ``LIKE`` against any pattern; NULL gives false."""
    c = _col(c)
    cond = None
    for p in patterns:
        one = c.ilike(p)
        cond = one if cond is None else (cond | one)
    return F.coalesce(cond, F.lit(False))


def is_safety_net(ownership: Column | str) -> Column:
    """Public or tribal ownership marks a safety-net provider."""
    return matches_any(ownership, ["government%", "%tribal%"])


def quality_tier(rating: Column | str) -> Column:
    """Star rating to tier: 4-5 High, 3 Average, up to 2 Low, else Not Rated."""
    r = _col(rating)
    return (
        F.when(r >= 4, "High")
        .when(r == 3, "Average")
        .when(r <= 2, "Low")
        .otherwise("Not Rated")
    )
