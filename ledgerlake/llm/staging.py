"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import staged

__all__ = ["free_name", "staged"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
