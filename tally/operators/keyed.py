"""Keyed aggregates, ranking and unions.

All aggregates here are decomposable (count, sum, min, max), so Spark
computes a partial aggregate in each map task before the shuffle: a key
holding a large share of the rows sends one partial row per task, not
its rows.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate same-shaped inputs by column name, keeping duplicates."""
    return functools.reduce(lambda a, b: a.unionByName(b), dfs)


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "cnt") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def wide_sum(value: str | Column) -> Column:
    """Sum of 64-bit integers as a decimal, for totals that are summed further."""
    column = F.col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(28,0)"))


def exact_sum(value: str | Column) -> Column:
    """BIGINT sum of 64-bit integers. Partial sums may exceed 64 bits; a total that does fails."""
    return wide_sum(value).cast("bigint")


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str | Column, name: str) -> DataFrame:
    """Exact BIGINT sum per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(exact_sum(value).alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task
    keeps its own top k and only those reach the final merge, so no task
    ever holds more than k rows per partition.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group with a 1-based ``rank``.

    The window is partitioned by the group, and Spark's window-group limit
    keeps only the best ``k`` rows per group in each task before the
    shuffle, so a large group does not move all its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
