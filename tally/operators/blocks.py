"""Sparse product of two matrices of any shape, block by block.

Neither operand is small enough to send to every task. The result is therefore divided into blocks of
rows and columns, and each block's task gets the cells of A's rows and of B's columns that it needs. It
forms and adds up all products there, so only stored cells and finished sums are moved. With a and b
blocks of rows and columns, A's cells are copied b times and B's a times, which is the least for tasks
of that size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CELLS, PRODUCTS_AT_ONCE = 1_000_000, 4_000_000


def _added_up(places: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(places, return_inverse=True)
    return found, np.bincount(at, values, len(found)).astype(np.float64)  # of no values, it would be integers


def block_product(a: pa.Table, b: pa.Table) -> pa.Table:
    """``row, col, v`` of one block, from ``row, k, v`` cells of A and ``k, col, v`` cells of B."""
    if not a.num_rows or not b.num_rows:
        return pa.table({"row": pa.array([], pa.int32()), "col": pa.array([], pa.int32()), "v": pa.array([], pa.float64())})
    order = np.argsort(b["k"].to_numpy(), kind="stable")
    inner, cols, right = (b[name].to_numpy()[order] for name in ("k", "col", "v"))
    rows, left = a["row"].to_numpy().astype(np.int64), a["v"].to_numpy()
    first = np.searchsorted(inner, a["k"].to_numpy(), "left")
    partners = np.searchsorted(inner, a["k"].to_numpy(), "right") - first
    # A few of A's cells at a time, so that their products fit the task.
    share = np.cumsum(partners) // PRODUCTS_AT_ONCE
    places, sums = np.empty(0, np.int64), np.empty(0)
    for own in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(share)) + 1):
        cell = np.repeat(own, partners[own])
        match = np.arange(len(cell)) + np.repeat(first[own] - np.cumsum(partners[own]) + partners[own], partners[own])
        places, sums = _added_up(np.append(places, rows[cell] << 32 | cols[match]), np.append(sums, left[cell] * right[match]))
    return pa.table({"row": pa.array((places >> 32).astype(np.int32)), "col": pa.array((places & 0xFFFFFFFF).astype(np.int32)), "v": pa.array(sums)})


def multiply_blocks(left: DataFrame, right: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``left x right`` as ``row, col, v`` without zero cells, for operands of any size.

    Both have one value per ``row, col``, with indices of 0 or more. Where a single row of A or column of B
    has more than ``block_cells`` cells, the inner index is divided too, and the parts' sums are added.
    """
    a = left.select("row", F.col("col").alias("k"), "v").checkpoint()
    b = right.select(F.col("row").alias("k"), "col", "v").checkpoint()

    def sizes(cells: DataFrame, line: str) -> tuple[int, int]:
        lines = cells.groupBy(line).agg(F.count(F.lit(1)).alias("n"))
        total, longest = lines.agg(F.sum("n"), F.max("n")).first()
        return -(-(total or 1) // block_cells), -(-(longest or 1) // block_cells)

    (across, longest_row), (down, longest_col) = sizes(a, "row"), sizes(b, "col")
    depth = max(longest_row, longest_col)
    dealt = lambda index, parts: F.pmod(F.xxhash64(index), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))
    a = a.withColumns({"i": dealt("row", across), "part": dealt("k", depth)}).withColumn("j", every(down))
    b = b.withColumns({"j": dealt("col", down), "part": dealt("k", depth)}).withColumn("i", every(across))
    product = a.groupBy("i", "j", "part").cogroup(b.groupBy("i", "j", "part")).applyInArrow(block_product, "row int, col int, v double")
    if depth > 1:
        product = product.groupBy("row", "col").agg(F.sum("v").alias("v"))
    return product.where("v != 0")
