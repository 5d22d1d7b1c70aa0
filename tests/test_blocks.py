"""Products of matrices of any shape against NumPy."""

import os

import numpy as np
import pytest

from tally.operators import blocks
from tally.plans import matrix


def random_cells(rng, rows: int, cols: int, filled: float) -> np.ndarray:
    return np.where(rng.random((rows, cols)) < filled, rng.integers(-3, 4, (rows, cols)), 0).astype(float)


def cells(spark, dense: np.ndarray):
    return spark.createDataFrame([(int(i), int(k), float(dense[i, k])) for i, k in zip(*np.nonzero(dense))], "row int, col int, v double")


@pytest.mark.parametrize("block_cells", [300, 10 ** 6])
def test_products_equal_numpy(spark, block_cells):
    rng = np.random.default_rng(4)
    a, b = random_cells(rng, 40, 1300, 0.02), random_cells(rng, 1300, 1500, 0.002)
    a[7] = rng.integers(1, 3, 1300)  # one row has most cells
    product = blocks.multiply_blocks(cells(spark, a), cells(spark, b), block_cells)
    assert "Broadcast" not in product._jdf.queryExecution().executedPlan().toString()
    want = a @ b
    got = {(row.row, row.col): row.v for row in product.collect()}
    assert got == {(int(i), int(j)): want[i, j] for i, j in zip(*np.nonzero(want))}


def test_products_are_added_up_a_few_at_a_time(spark, monkeypatch):
    import pyarrow as pa

    rng = np.random.default_rng(5)
    a, b = random_cells(rng, 9, 20, 0.6), random_cells(rng, 20, 8, 0.6)
    monkeypatch.setattr(blocks, "PRODUCTS_AT_ONCE", 7)
    table = lambda dense, names: pa.table(dict(zip([*names, "v"], [*(index.astype(np.int32) for index in np.nonzero(dense)), dense[np.nonzero(dense)]])))
    found = blocks.block_product(table(a, ["row", "k"]), table(b, ["k", "col"])).to_pydict()
    result = np.zeros((9, 8))
    result[found["row"], found["col"]] = found["v"]
    assert (result == a @ b).all()


def test_the_job_multiplies_text_files_beyond_a_thousand_columns(spark, scratch):
    for name, lines in (("a", ["0,1500,2", "3,0,1", "0,1500,4"]), ("b", ["1500,70000,2.5", "0,1,-1", "5,5,5", "-1,0,9"])):
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/cells.txt", "w") as file:
            file.write("\n".join(lines))
    matrix.matrix_multiply_any_size_job(spark, f"{scratch}/a", f"{scratch}/b", f"{scratch}/out", text_files=True)
    assert sorted(row.value for row in spark.read.text(f"{scratch}/out").collect()) == ["0,70000\t10.0", "3,1\t-1.0"]
