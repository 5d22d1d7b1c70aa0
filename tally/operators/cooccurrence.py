"""Pair counts: for each pair of items, how many baskets hold both.

This is the sparse product ``X^T X`` of the basket x item incidence matrix.
A basket with d items yields d(d-1)/2 pairs, all of which are answer rows,
so the pairs have to be formed; what must not happen is a task that holds
more pairs than fit in its memory. Items are therefore split by hash into
groups, and each pair of groups is a cell of the result that is counted on
its own. A basket sends each cell the items it has in the two groups, so
the pairs themselves are formed where they are counted and are never
shuffled. The number of groups follows from the number of pairs: a cell
gets about ``block * block`` of them however large the input is, and the
pairs of a busy basket spread over all cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(baskets: DataFrame, basket: str, item: str, block: int = 512,
                names: tuple[str, str] = ("item_a", "item_b"), count: str = "baskets") -> DataFrame:
    """One row per unordered pair ``item_a < item_b`` held by at least one common basket."""
    # NULL basket or item ids pair with nothing.
    items = (baskets.select(F.col(basket).alias("_basket"), F.col(item).alias("_item"))
             .where(F.col("_basket").isNotNull() & F.col("_item").isNotNull()).distinct())
    size = F.col("_d").cast("double")
    sizes = items.groupBy("_basket").agg(F.count(F.lit(1)).alias("_d"))
    ordered_pairs = sizes.agg(F.sum(size * (size - 1))).first()[0] or 0.0
    groups = max(1, math.ceil(math.sqrt(ordered_pairs) / block))
    cells = groups * (groups + 1) // 2

    group = F.pmod(F.xxhash64("_item"), F.lit(groups)).cast("int")
    grouped = (items.repartition(cells, "_basket").groupBy("_basket", group.alias("_group"))
               .agg(F.collect_list("_item").alias("_items")))
    left = grouped.select("_basket", F.col("_group").alias("_x"), F.col("_items").alias("_left"))
    right = grouped.select("_basket", F.col("_group").alias("_y"), F.col("_items").alias("_right"))
    shared = left.join(right, "_basket").where(F.col("_x") <= F.col("_y")).drop("_basket").repartition(cells, "_x", "_y")
    pairs = (shared.select("_x", "_y", "_right", F.explode("_left").alias("_a"))
             .select("_x", "_y", "_a", F.explode("_right").alias("_b")))
    # Inside one group each pair appears in both orders: keep a < b. Across groups each pair appears once.
    pairs = pairs.where((F.col("_x") < F.col("_y")) | (F.col("_a") < F.col("_b")))
    counted = pairs.groupBy("_x", "_y", F.least("_a", "_b").alias(names[0]), F.greatest("_a", "_b").alias(names[1]))
    return counted.agg(F.count(F.lit(1)).alias(count)).select(*names, count)
