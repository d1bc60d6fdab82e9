"""Find credentials in documents with a trigram inverted index.

Each rule's regular expression yields a Boolean trigram query: three-letter
strings that every match must contain. One pass builds the postings (trigram,
row) for the trigrams the rules ask for; intersecting them names the rows that
can match, and only those are searched with the expression itself. A rule
without a mandatory trigram, such as a run of hex digits, searches every row.

The work is DataFrame expressions throughout. Rows are keyed by a hash of id
and text; the candidates are stored before the join, so adaptive execution can
split a key that many repeated rows share.
"""

from __future__ import annotations

import re._parser as regex_tree
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwise.llm.columns import unclashing
from snapwise.sources.sinks import materialize

# Literal sets larger than this are not expanded further.
MAX_LITERALS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. ``group`` holds the secret itself and ends the match;
    matches whose group is shorter than ``least`` characters are dropped. A
    ``block`` spans lines and is masked before other rules can break it up."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    block: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# From the BEGIN line to the END line; where that is missing, over the header
# fields and all base64 lines, be they quoted, indented or joined by a written \n.
# Possessive repeats keep Java's matcher from recursing once a line.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\\[nrt]|\s)*+[A-Z][A-Za-z-]*+: (?:(?!\\[nr])[^\r\n])*+)*+"
    r"""(?:(?:\\[nrt]|[\s"'>|#*,;+])*+(?:[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?=["'\\\r\n]|\Z)))*+)"""
)
# Published token formats of widely used services.
TOKEN_RULES = (
    SecretRule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("private_key", PRIVATE_KEY, block=True),
)
ALL_RULES = BASE_RULES + TOKEN_RULES

# A trigram query: every clause must hold; a clause holds if all trigrams of one alternative occur.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any match of ``pattern`` must contain."""
    exact, query = _literals(regex_tree.parse(pattern))
    return query + _clause(exact)


def _clause(strings: set[str] | None) -> Query:
    if not strings or min(map(len, strings)) < 3:
        return []
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return [sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)]


def _literals(tree) -> tuple[set[str] | None, Query]:
    """All strings the tree can match, or None if too many, and what it needs."""
    current, query, whole = {""}, [], True
    for kind, value in tree:
        name, strings, needs = str(kind), None, []
        if name == "LITERAL":
            strings = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            strings = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            strings, needs = _literals(value[-1])
        elif name == "BRANCH":
            options = [_literals(option)[0] for option in value[1]]
            strings = None if None in options else set().union(*options)
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = value
            strings, needs = _literals(inner)
            if least == 0:
                strings, needs = ({""} | strings if strings and most == 1 else None), []
            elif most != 1:
                strings, needs = None, needs + _clause(strings)
        query += needs
        if strings and len(current) * len(strings) <= MAX_LITERALS:
            current = {a + b for a in current for b in strings}
        else:
            query += _clause(current)
            current, whole = strings or {""}, False
    return (current, query) if whole else (None, query + _clause(current))


def trigram_postings(rows: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index ``(trigram, row_key)`` of ``rows(row_key, text)``."""
    folded = rows.select("row_key", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("row_key", F.explode(held).alias("trigram"))


def candidate_rows(postings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """``(row_key, kinds)``: rows whose postings satisfy a rule's trigram query."""
    found = postings.groupBy("row_key").agg(F.collect_set("trigram").alias("held"))

    def holds(query: Query) -> Column:
        result = F.lit(True)
        for clause in query:
            either = F.lit(False)
            for trigrams in clause:
                every = F.array(*map(F.lit, sorted(trigrams)))
                either = either | (F.size(F.array_except(every, "held")) == 0)
            result = result & either
        return result

    kinds = F.array_compact(F.array(*[F.when(holds(trigram_query(r.pattern)), r.kind) for r in rules]))
    return found.select("row_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _with_candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """``docs`` with ``_kinds``: the indexed rules that may match the row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    if not indexed:
        return docs.withColumn("_kinds", F.array().cast("array<string>"))
    key = F.xxhash64(F.col("doc_id"), text)
    trigrams = sorted({t for r in indexed for clause in trigram_query(r.pattern) for s in clause for t in s})
    postings = trigram_postings(docs.select(key.alias("row_key"), text.alias("text")), trigrams)
    found = materialize(candidate_rows(postings, indexed), "secret-candidates")
    found = found.select(F.col("row_key").alias("_key"), F.col("kinds").alias("_kinds"))
    return docs.withColumn("_key", key).join(found, "_key", "left").drop("_key")


def _matches(text: Column, rule: SecretRule) -> Column:
    """Array of (text before the match, match, secret), in reading order."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    secret = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    return F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), secret.alias("secret"))


def _may_match(rule: SecretRule, text: Column) -> Column:
    hit = text.rlike(rule.pattern)
    return F.array_contains("_kinds", rule.kind) & hit if trigram_query(rule.pattern) else hit


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    ``spans`` is an array of ``(start, rank, end, kind)`` in code points, end
    exclusive, ordered by start and then by the rule's rank in ``rules``. Per
    kind, matches are leftmost and do not overlap. NULL and empty texts have
    no spans; repeated rows are kept; other columns are ignored.
    """
    kind = "array<struct<start:int,rank:int,end:int,kind:string>>"
    rows = _with_candidates(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), rules)
    found = []
    for rank, rule in enumerate(rules):

        def step(state: Column, match: Column) -> Column:
            start = state["at"] + F.length(match["gap"])
            end = start + F.length(match["whole"])
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            kept = F.when(F.length(match["secret"]) >= rule.least, F.array(span)).otherwise(F.array().cast(kind))
            return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
        spans = F.aggregate(_matches(F.col("text"), rule), start, step, lambda state: state["spans"])
        found.append(F.when(_may_match(rule, F.col("text")), spans).otherwise(F.array().cast(kind)))
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.

    All rows and columns are kept; NULL texts stay NULL. The name of an
    assigned secret stays readable, only its value goes.
    """
    named = unclashing(docs, "doc_id", "text")
    rows = _with_candidates(named, rules)
    for rule in sorted(rules, key=lambda r: not r.block):

        def masked(match: Column) -> Column:
            name = F.substring(match["whole"], F.lit(1), F.length(match["whole"]) - F.length(match["secret"]))
            shown = F.when(F.length(match["secret"]) >= rule.least, F.concat(name, F.lit(mask))).otherwise(match["whole"])
            return F.concat(match["gap"], shown)

        tail = F.element_at(F.split(F.col("text"), rule.pattern, -1), -1)
        clean = F.concat(F.array_join(F.transform(_matches(F.col("text"), rule), masked), ""), tail)
        rows = rows.withColumn("text", F.when(_may_match(rule, F.col("text")), clean).otherwise(F.col("text")))
    return rows.select(*named.columns).toDF(*docs.columns)
