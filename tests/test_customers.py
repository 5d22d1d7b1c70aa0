"""Spending, retention and basket rules, worked out by hand or by trying every set."""

import datetime as dt
import itertools
import random

import pytest

from tally.plans import customers
from tests.conftest import assert_same_rows, duckdb_rows
from tests.helpers import file_rows, write_table

JAN = [dt.date(2026, 1, day) for day in range(1, 32)]


@pytest.mark.parametrize("query,sql,tables", [
    (customers.customer_spend, customers.CUSTOMER_SPEND_SQL, ["sales_lines", "txn_lines"]),
    (customers.customer_value_scores, customers.CUSTOMER_VALUE_SCORES_SQL, ["sales_lines", "txn_lines"]),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL, ["sales_lines"])])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, query, sql, tables, folder):
    tables_dir = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql, tables))


def test_lines_are_worth_the_latest_price_by_their_day(spark, scratch):
    most = 2 ** 63 - 1
    txns = (file_rows("txn/b.csv", ["T1,P1,Toys,1,100", "T2,P1,Toys,1,120", "T3,P1,Toys,1,0"], JAN[4])  # 120 is last above 0
            + file_rows("txn/a.csv", ["T4,P1,Toys,1,999"], JAN[4])     # an earlier path of the same day
            + file_rows("txn/c.csv", ["T5,P1,Toys,1,200"], JAN[9])
            + file_rows("txn/d.csv", [f"T6,P2,Toys,1,{most}"], JAN[0]))
    sales = (file_rows("sales/a.csv", ["C1,P1,5"], JAN[3])             # before any price
             + file_rows("sales/b.csv", ["C1,P1,2", "C1,P1,-1", "C1,p1,9"], JAN[4])
             + file_rows("sales/c.csv", ["C1,P1,3"], JAN[8]) + file_rows("sales/d.csv", ["C1,P1,1"], JAN[9])
             + file_rows("sales/e.csv", ["C2,P2,2147483647", "C2,P2,2147483647", ",P3,4"], JAN[30]))
    write_table(spark, scratch, "txn_lines", txns)
    write_table(spark, scratch, "sales_lines", sales + sales[:1])      # a line stored twice counts once
    got = {row.customer_id: (int(row.amount), row.lines, row.unpriced) for row in customers.customer_spend(spark, scratch).collect()}
    assert got == {"C1": (120 + 3 * 120 + 200, 6, 2), "C2": (2 * 2147483647 * most, 2, 0), "": (0, 1, 1)}


def test_customers_return_in_later_weeks(spark, scratch):
    # 5 January 2026 is a Monday.
    bought = [("A", 5), ("A", 11), ("A", 12), ("A", 26), ("B", 6), ("B", 13), ("C", 4), ("C", 19), ("D", 14)]
    rows = [row for customer, day in bought for row in file_rows(f"s/{customer}{day}.csv", [f"{customer},P1,1"], JAN[day - 1])]
    rows += file_rows("s/back.csv", ["B,P1,-1", "E,P1,0"], JAN[19])    # returns are no purchases
    write_table(spark, scratch, "sales_lines", rows)
    got = {(row.cohort_week, row.weeks_after): (row.customers, row.cohort_size, row.share)
           for row in customers.customer_retention(spark, scratch).collect()}
    first, second, third = dt.date(2025, 12, 29), JAN[4], JAN[11]
    assert got == {(first, 0): (1, 1, 1.0), (first, 3): (1, 1, 1.0), (second, 0): (2, 2, 1.0), (second, 1): (2, 2, 1.0),
                   (second, 3): (1, 2, 0.5), (third, 0): (1, 1, 1.0)}


def rules_by_trying_all(baskets: dict[str, set[str]], needed: int) -> set[tuple]:
    products = sorted(set().union(*baskets.values()))
    count = {chosen: sum(set(chosen) <= basket for basket in baskets.values())
             for size in range(1, len(products) + 1) for chosen in itertools.combinations(products, size)}
    found = set()
    for chosen, customers_of_all in count.items():
        if len(chosen) > 1 and customers_of_all >= needed:
            for product in chosen:
                others = tuple(item for item in chosen if item != product)
                confidence = customers_of_all / count[others]
                lift = confidence / (count[(product,)] / len(baskets))
                found.add((",".join(others), product, customers_of_all, round(confidence, 9), round(lift, 9)))
    return found


@pytest.mark.parametrize("buyers,percent", [(40, 1), (40, 10), (41, 10), (40, 25)])
def test_rules_equal_a_search_of_all_sets(spark, buyers, percent):
    rng = random.Random(buyers + percent)
    products = ["", "P1", "P10", "P2", "é", "Z", "a"]
    baskets = {f"C{i}": set(rng.sample(products, rng.randint(1, 6))) for i in range(buyers)}
    rows = [(customer, product, 1) for customer, basket in baskets.items() for product in basket] * 2
    rows += [("C0", "P99", 0), ("nobody", "P1", -3)]
    records = spark.createDataFrame(rows, "customer_id string, product_id string, quantity int")
    got = customers.association_rules(records, percent=percent).collect()
    needed = max(3, -(-percent * buyers // 100))
    want = rules_by_trying_all(baskets, needed)
    assert {(r.antecedent, r.consequent, r.customers, round(r.confidence, 9), round(r.lift, 9)) for r in got} == want
    assert len(got) == len(want) > 0


def test_no_purchases_give_no_rules(spark):
    records = spark.createDataFrame([("C1", "P1", 0)], "customer_id string, product_id string, quantity int")
    assert customers.association_rules(records).collect() == []


def test_scores_follow_the_share_of_worse_customers(spark, scratch):
    # Ten customers; the n-th last bought on day n, and A to D spent the same.
    sales = [row for n, name in enumerate("ABCDEFGHIJ")
             for row in file_rows(f"s/{name}.csv", [f"{name},P1,{max(1, n - 2)}"], JAN[n])]
    sales += file_rows("s/back.csv", ["J,P1,-20", "K,P1,-1"], JAN[19])    # K never bought anything
    write_table(spark, scratch, "sales_lines", sales)
    write_table(spark, scratch, "txn_lines", file_rows("t/a.csv", ["T1,P1,Toys,1,10"], JAN[0]))
    got = {row.customer_id: row for row in customers.customer_value_scores(spark, scratch).collect()}
    assert [got[name].days_since for name in "AJ"] == [19, 10] and len(got) == 10
    assert [got[name].recency for name in "ABCDEFGHIJ"] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert {row.frequency for row in got.values()} == {1}
    # J's returns outweigh what it bought, so it is last.
    assert [got[name].spend for name in "ABCDEFGHIJ"] == [1, 1, 1, 1, 3, 4, 4, 5, 5, 1]
