"""Column helpers of the document operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def without(df: DataFrame, *names: str) -> DataFrame:
    """The table without the columns that an operator is about to add, whatever
    the case of their letters."""
    gone = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in gone])
