"""How business days' totals move as later files arrive."""

import datetime as dt

import pytest

from tally.plans import transactions
from tests.conftest import assert_same_rows, duckdb_rows
from tests.helpers import file_rows, write_table


def day(number: int) -> dt.date:
    return dt.date(2026, 1, number)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    found = transactions.sales_restatements(spark, tables_dir).collect()
    assert_same_rows(found, duckdb_rows(tables_dir, transactions.SALES_RESTATEMENTS_SQL, ["txn_lines"]))
    standing = transactions.transaction_upsert(spark, tables_dir).collect()
    assert sum(row.change for row in found) == sum(row.amount for row in standing)


def test_corrections_move_totals(spark, scratch):
    loaded = lambda number, hour=12: dt.datetime(2026, 1, number, hour)
    write_table(spark, scratch, "txn_lines",
                file_rows("t/a.csv", ["T1,P1,Toys,1,100", "T2,P1,Toys,1,50"], day(5), loaded(5))
                + file_rows("t/b.csv", ["T1,P1,Toys,1,70"], day(5), loaded(7))           # a correction
                + file_rows("t/c.csv", ["T2,P1,Toys,1,50"], day(6), loaded(8, 1))        # moves to the next day,
                + file_rows("t/d.csv", ["T2,P1,Toys,1,60"], day(6), loaded(8, 23))       # and is mended the same day
                + file_rows("t/e.csv", ["T3,P1,Toys,1,9", "T3,P1,Toys,0,9"], day(5), loaded(9)))   # counts for nothing
    got = sorted((row.dt.day, row.known_on.day, int(row.total_sales), int(row.change))
                 for row in transactions.sales_restatements(spark, scratch).collect())
    assert got == [(5, 5, 150, 150), (5, 7, 120, -30), (5, 8, 70, -50), (6, 8, 60, 60)]
