"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df`` to be broadcast in a join if it has ``max_rows`` or fewer; else Spark joins it by a shuffle.

    For saved tables of a few numbers in each row: two million take about 100 MB.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
