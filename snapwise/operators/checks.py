"""Declarative data checks.

Each check has a violations DataFrame (what fails) and a failure count. A
suite runs many checks as one Spark job: row-level checks on one table share
a single aggregate with ``count_if``, grouped checks aggregate their keys
(partially, inside each task) and relationship checks are anti-joins. Row-level
checks of a table that is about to be written can be counted by that write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ROW_LEVEL = {"not_null", "accepted_range"}


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def unique_combination_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per key tuple that occurs more than once; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def accepted_values_violations(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def out_of_range(column: str, low, high) -> Column:
    """Non-NULL values outside the inclusive bounds ``[low, high]``."""
    c = F.col(column)
    return c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))


def accepted_range_violations(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive bounds."""
    return df.where(out_of_range(column, low, high))


def relationships_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


@dataclass(frozen=True)
class Check:
    """One declared check on a named table."""

    table: str
    check: str
    columns: tuple[str, ...]
    severity: str = "error"
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    parent: str | None = None
    parent_column: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)

    def violations(self, tables: dict[str, DataFrame]) -> DataFrame:
        df = tables[self.table]
        col = self.columns[0]
        if self.check == "not_null":
            return not_null_violations(df, col)
        if self.check == "unique":
            return unique_violations(df, col)
        if self.check == "unique_combination":
            return unique_combination_violations(df, self.columns)
        if self.check == "accepted_values":
            return accepted_values_violations(df, col, self.values)
        if self.check == "accepted_range":
            return accepted_range_violations(df, col, self.low, self.high)
        if self.check == "relationships":
            return relationships_violations(df, col, tables[self.parent], self.parent_column)
        raise ValueError(f"unknown check {self.check}")

    def failing_row(self) -> Column:
        """Row-level predicate for checks that count failing rows."""
        if self.check == "not_null":
            return F.col(self.columns[0]).isNull()
        return out_of_range(self.columns[0], self.low, self.high)


class WriteCounts:
    """Failures of row-level checks, counted while their tables are written.

    Wrap a table's rows in :meth:`watch` right before the write. A shuffle between
    the two could count rows again when lost tasks are repeated; tasks of the write
    itself count once.
    """

    def __init__(self, checks: Sequence[Check]):
        self._checks = [c for c in checks if c.check in ROW_LEVEL]
        self._watched: list[tuple[list[Check], Observation]] = []

    def watch(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` with the checks of ``table`` counted by the first action on it."""
        own = [c for c in self._checks if c.table == table]
        if not own:
            return df
        seen = Observation()
        self._watched.append((own, seen))
        return df.observe(seen, *[F.count_if(c.failing_row()).alias(f"f{i}") for i, c in enumerate(own)])

    def failures(self) -> dict[Check, int]:
        """Failing rows of every watched check. Waits for the writes, so call it after them."""
        return {c: seen.get[f"f{i}"] for own, seen in self._watched for i, c in enumerate(own)}


def _summary(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.table).alias("table_name"),
        F.lit(check.check).alias("check_name"),
        F.lit(check.column_names).alias("column_names"),
        failures.cast("long").alias("failures"),
        F.lit(check.severity).alias("severity"),
        F.lit(0).alias("_order"),
    )


def run_checks(checks: Sequence[Check], tables: dict[str, DataFrame], counted: Mapping[Check, int] | None = None) -> DataFrame:
    """One row per check: table, check, columns, failures and status.

    Status is ``pass`` without failures, else the check's severity (``warn``
    or ``error``). Warn-level failures are reported, never raised. Checks in
    ``counted`` have their failures from there, and read no table.
    """
    counted = counted or {}
    parts: list[DataFrame] = []
    order = {c: i for i, c in enumerate(checks)}
    by_table: dict[str, list[Check]] = {}
    known = [_summary(c, F.lit(counted[c])).withField("_order", F.lit(order[c])) for c in checks if c in counted]
    if known:
        spark = tables[checks[0].table].sparkSession
        parts.append(spark.range(1).select(F.explode(F.array(*known)).alias("s")).select("s.*"))
    for c in checks:
        if c in counted:
            continue
        if c.check in ROW_LEVEL:
            by_table.setdefault(c.table, []).append(c)
        else:
            failing = c.violations(tables).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                failing.select(_summary(c, F.col("failures")).alias("s")).select(
                    "s.*"
                ).withColumn("_order", F.lit(order[c]))
            )
    for table, row_checks in by_table.items():
        agg = tables[table].agg(
            *[F.count_if(c.failing_row()).alias(f"f{i}") for i, c in enumerate(row_checks)]
        )
        rows = F.array(
            *[
                _summary(c, F.col(f"f{i}")).withField("_order", F.lit(order[c]))
                for i, c in enumerate(row_checks)
            ]
        )
        parts.append(agg.select(F.explode(rows).alias("s")).select("s.*"))
    allrows = reduce(DataFrame.unionByName, parts)
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return allrows.orderBy("_order").select(
        "table_name", "check_name", "column_names", "failures", status.alias("status")
    )
