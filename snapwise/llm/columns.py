"""Keep the columns of a table apart from helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unclashing(docs: DataFrame, *kept: str) -> DataFrame:
    """``docs`` with all columns but ``kept`` renamed by position, so that none has the name of a helper column."""
    return docs.toDF(*[c if c in kept else f"c{i}" for i, c in enumerate(docs.columns)])
