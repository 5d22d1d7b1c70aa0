"""Exact quartiles and price outliers."""

import datetime as dt
import math
import random

import pytest

from tally.plans import prices
from tests.conftest import assert_same_rows, duckdb_rows
from tests.helpers import file_rows, write_table

MOST = 2 ** 63 - 1


@pytest.mark.parametrize("query,sql", [(prices.price_outliers, prices.PRICE_OUTLIERS_SQL),
                                       (prices.category_price_index, prices.CATEGORY_PRICE_INDEX_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, query, sql, folder):
    tables_dir = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql, ["txn_lines"]))


def test_quartiles_equal_those_of_a_sorted_list(spark):
    rng = random.Random(3)
    values = {f"P{size}": [rng.randint(-50, 50) for _ in range(size)] for size in range(1, 14)}
    # One product has most rows and more values than a task's stretch holds.
    values["hot"] = [rng.randint(-10 ** 6, 10 ** 6) for _ in range(5000)]
    values["limits"] = [MOST, -MOST - 1, MOST, -MOST - 1, 0]
    rows = spark.createDataFrame([(key, value) for key, own in values.items() for value in own], "k string, v long")
    got = {row.k: (row.lower_quartile, row.upper_quartile) for row in prices.quartiles(rows, "k", "v").collect()}
    rank = lambda own, share: sorted(own)[math.ceil(len(own) * share) - 1]
    assert got == {key: (rank(own, 0.25), rank(own, 0.75)) for key, own in values.items()}


def test_quartiles_count_null_values_first_and_skip_null_keys(spark):
    rows = [("a", None), ("a", 1), ("a", 2), ("a", 3), ("b", None), (None, 5), ("", 70000), ("", -70000)]
    got = {row.k: (row.lower_quartile, row.upper_quartile)
           for row in prices.quartiles(spark.createDataFrame(rows, "k string, v long"), "k", "v").collect()}
    assert got == {"a": (1, 2), "b": (None, None), "": (-70000, 70000)}


def test_only_suspects_are_shuffled_with_their_ids(spark, sf001):
    plan = prices.price_outliers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines = plan[:plan.index("FileScan parquet")].splitlines()
    joined = max(n for n, line in enumerate(lines) if "BroadcastHashJoin" in line)
    shuffled = max(n for n, line in enumerate(lines) if "Exchange hashpartitioning(path#" in line)
    assert shuffled < joined  # the plan is printed from its end to the scan


@pytest.mark.parametrize("buckets", [1, 1 << 17])
def test_a_price_at_the_limit_is_usual(spark, scratch, monkeypatch, buckets):
    monkeypatch.setattr(prices, "BUCKETS", buckets)

    def lines(product: str, own: list[int]) -> list[str]:
        return [f"T{i},{product},Toys,1,{price}" for i, price in enumerate(own)]

    # Quartiles 10 and 20, so that prices from -20 to 50 are usual.
    write_table(spark, scratch, "txn_lines", file_rows("t/a.csv", lines("P1", [10] * 6 + [20] * 6 + [50, 51, -20, -21]))
                + file_rows("t/b.csv", lines("P2", [5, 5, 5, 5, 6])) + file_rows("t/c.csv", lines("P3", [1, 1000, 10 ** 9]))
                + file_rows("t/d.csv", lines("P4", [MOST, -MOST, MOST, -MOST])))
    got = sorted((row.product_id, row.price, row.lower_quartile, row.upper_quartile)
                 for row in prices.price_outliers(spark, scratch).collect())
    assert got == [("P1", -21, 10, 20), ("P1", 51, 10, 20), ("P2", 6, 5, 5)]


def test_index_compares_equal_baskets(spark, scratch):
    def month(number: int, lines: list[str]) -> list[tuple]:
        return file_rows(f"t/{number}.csv", lines, dt.date(2026, number, 9))

    # P1 doubles in price while far more of the dear P2 is sold; P3 is new; nothing is sold in March.
    write_table(spark, scratch, "txn_lines",
                month(1, ["T1,P1,Toys,3,10", "T2,P2,Toys,1,90", "T3,P1,Games,1,10"])
                + month(2, ["T4,P1,Toys,1,20", "T5,P2,Toys,50,90", "T6,P3,Toys,1,7", "T7,P2,Toys,-9,1"])
                + month(4, ["T8,P1,Toys,1,500", "T9,P4,Art,1,5"]))
    got = {(row.category, row.month.month): (row.products, round(row.price_index, 9))
           for row in prices.category_price_index(spark, scratch).collect()}
    toys = round(100 * (4 * 20 + 90) / (4 * 10 + 90), 9)
    assert got == {("Toys", 1): (0, 100), ("Toys", 2): (2, toys), ("Toys", 3): (0, toys), ("Toys", 4): (0, toys),
                   **{("Art", number): (0, 100) for number in range(1, 5)}}
