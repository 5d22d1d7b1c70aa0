"""Attach a one-row aggregate to every row of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame (such as a global total) to every row.

    The one row is broadcast, so the join moves nothing else; when both
    sides come from the same aggregate, Spark reuses its shuffle output
    instead of computing it twice.
    """
    return df.join(F.broadcast(one_row), how="inner")
