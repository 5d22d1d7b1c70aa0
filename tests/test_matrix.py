"""Sparse products worked out by hand and on random matrices checked with NumPy."""

import numpy as np
import pytest

from tally.plans import matrix
from tests.helpers import file_rows, write_table

A = ["0,0,2", "1,0,1", "1,1,-1", "2,1,4"]
B = ["0,0,1", "0,1,3", "1,0,2", "1,1,3", "1,2,-5"]


def _write(spark, scratch, a_lines, b_lines):
    write_table(spark, scratch, "mat_a_lines", file_rows("mats/a/p0.txt", a_lines), dated=False)
    write_table(spark, scratch, "mat_b_lines", file_rows("mats/b/p0.txt", b_lines), dated=False)


def test_small_product(spark, scratch):
    _write(spark, scratch, A, B)
    got = {(r.i, r.j): r.v for r in matrix.matrix_multiply(spark, scratch).collect()}
    # Row 1: 1*1 - 1*2 = -1, 1*3 - 1*3 = 0 (no cell), -1 * -5 = 5.
    want = {(0, 0): 2.0, (0, 1): 6.0, (1, 0): -1.0, (1, 2): 5.0, (2, 0): 8.0, (2, 1): 12.0, (2, 2): -20.0}
    assert got == want


def test_dirty_lines_duplicates_and_range(spark, scratch):
    a_lines = ["0,0,2.0,extra", "0,1, 2.50e+00", "0, 0,1", "0,0", "", "5,7,NaN", "1,1000,3",
               "-1,1,3", "4,1,1.2.3", "1,1,4.0E0", "1,1,-1"]
    b_lines = ["0,0,1", "1,0,1", "1,1,1", "1000,1,1"]
    _write(spark, scratch, a_lines, b_lines)
    got = {(r.i, r.j): r.v for r in matrix.matrix_multiply_checked(spark, scratch).collect()}
    # Row 1 keeps -1 (the later line) for cell (1,1), never 4 + (-1).
    assert got == {(0, 0): 2.0 + 2.5, (0, 1): 2.5, (1, 0): -1.0, (1, 1): -1.0}
    reasons = sorted((r.matrix, r.reason) for r in matrix.matrix_line_rejects(spark, scratch).collect())
    assert reasons == sorted([("A", "bad_index"), ("A", "field_count"), ("A", "field_count"),
                              ("A", "bad_value"), ("A", "out_of_range"), ("A", "out_of_range"),
                              ("A", "bad_value"), ("B", "out_of_range")])
    dups = [(r.matrix, r.row, r.col, r.lines, r.distinct_values, r.kept)
            for r in matrix.matrix_duplicate_cells(spark, scratch).collect()]
    assert dups == [("A", 1, 1, 2, 2, -1.0)]


def test_random_products_match_numpy(spark, scratch):
    rng = np.random.default_rng(7)
    a = np.where(rng.random((40, 1000)) < 0.02, rng.integers(-5, 6, (40, 1000)), 0).astype(float)
    b = np.where(rng.random((1000, 1000)) < 0.003, rng.integers(-5, 6, (1000, 1000)), 0).astype(float)
    b[7, :] = rng.integers(1, 4, 1000)  # a dense row
    a_lines = [f"{i},{k},{a[i, k]}" for i, k in zip(*np.nonzero(a))]
    b_lines = [f"{k},{j},{b[k, j]}" for k, j in zip(*np.nonzero(b))]
    _write(spark, scratch, a_lines, b_lines)

    def dense(rows, shape, key=("i", "j", "v")):
        m = np.zeros(shape)
        for r in rows:
            m[r[key[0]], r[key[1]]] = r[key[2]]
        return m

    assert np.allclose(dense(matrix.matrix_multiply_checked(spark, scratch).collect(), (40, 1000)), a @ b)
    assert np.allclose(dense(matrix.matrix_chain_product(spark, scratch).collect(), (40, 1000)), a @ b @ b)
    assert np.allclose(dense(matrix.matrix_square(spark, scratch).collect(), (1000, 1000)), b @ b)
    gram = dense(matrix.matrix_gram(spark, scratch).collect(), (1000, 1000), ("k", "l", "g"))
    assert np.allclose(gram, a.T @ a)
    sums = {r.i: r.s for r in matrix.product_row_sums(spark, scratch).collect()}
    assert np.allclose([sums[i] for i in sorted(sums)], (a @ b).sum(axis=1)[sorted(sums)])
    sigma = matrix.matrix_top_singular_value(spark, scratch).collect()[0].sigma
    assert abs(sigma - np.linalg.svd(b, compute_uv=False)[0]) <= 1e-6 * sigma


def test_power_matches_numpy(spark, scratch):
    rng = np.random.default_rng(3)
    b = np.where(rng.random((1000, 1000)) < 0.002, rng.integers(-3, 4, (1000, 1000)), 0).astype(float)
    b_lines = [f"{k},{j},{b[k, j]}" for k, j in zip(*np.nonzero(b))]
    _write(spark, scratch, ["0,0,1"], b_lines)
    m = np.zeros((1000, 1000))
    for r in matrix.matrix_power(spark, scratch).collect():
        m[r.i, r.j] = r.v
    assert np.allclose(m, np.linalg.matrix_power(b, 4))


def test_chain_product_sums_strips_of_columns(spark, scratch):
    _write(spark, scratch, A, B)
    plan = matrix.matrix_chain_product(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    # One group for each row of A and strip of columns, not for each cell of the result.
    assert "keys=[i#" in plan and any("strip#" in line and "keys=[i#" in line for line in plan.splitlines())
