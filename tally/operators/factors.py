"""Learned low-rank factors (alternating least squares) and what is built on them.

Spark ML's ALS trains distributed: ratings are split into user and item
blocks and each half-step solves the blocks' least-squares problems in
parallel. Its ids must be integers, so string keys first get dense ids.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(values: DataFrame, col: str, id_col: str, buckets: int = 1024) -> DataFrame:
    """Map each distinct value of ``col`` to an integer 0..n-1, without a single-task sort.

    Values are numbered within hash buckets (each bucket sorted on its own),
    and each bucket is offset by the sizes of the buckets before it; the
    offsets are one row per bucket, a bounded broadcast.
    """
    distinct = values.select(col).distinct().withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    ranked = distinct.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    sizes = distinct.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    return ranked.join(F.broadcast(offsets), "_b").select(
        col, (F.col("_off") + F.col("_rn") - 1).cast("int").alias(id_col))


def fit_als(ratings: DataFrame, user: str, item: str, rating: str, rank: int = 10, implicit: bool = False,
            reg: float = 0.05, iterations: int = 15, seed: int = 7) -> ALSModel:
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, implicitPrefs=implicit, alpha=1.0,
              userCol=user, itemCol=item, ratingCol=rating, nonnegative=False, seed=seed,
              coldStartStrategy="drop", checkpointInterval=5)
    return als.fit(ratings)


def dot(x: Column, y: Column) -> Column:
    """Dot product of two equal-length numeric arrays, as a JVM expression."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
