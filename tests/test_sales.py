"""Sales and transaction parsing on small hand-made files, including dirty lines."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tally.plans import sales, transactions
from tests.helpers import file_rows, write_table

SALES_FILE = ["CustomerID,ProductID,Quantity", "C7,P31,12", "C8,P31,-4", "C7,P40,9", "C9,P31,20", "C9,P40,1"]


def test_sales_totals(spark, scratch):
    write_table(spark, scratch, "sales_lines", file_rows("sales/a.csv", SALES_FILE))
    got = {r.product_id: r.total_quantity for r in sales.quantity_by_product(spark, scratch).collect()}
    assert got == {"P31": 28, "P40": 10}


def test_sales_dirty_lines(spark, scratch):
    lines = [
        "x, P1 , +5",       # padded fields and a plus sign
        "1,P1,-2",          # a return
        "1,P1,7,,",         # trailing empty fields vanish
        "1,,5",             # empty product
        "1,P2,",            # two fields: dropped
        "1,P1,5,x",         # four fields: dropped
        '1,"a,b",5',        # quotes mean nothing: four fields
        "",                 # blank line
        "1,P1,5.0",         # not an integer
        "1,p1,2147483647",  # case matters; 32-bit maximum
        "1,p1,1",
        "CustomerID,ProductID,Quantity",  # header not at offset 0
    ]
    rows = file_rows("sales/b.csv", lines)
    rows.append(rows[1])  # a loader retry stored the same line twice
    write_table(spark, scratch, "sales_lines", rows)
    got = {r.product_id: r.total_quantity for r in sales.quantity_by_product_checked(spark, scratch).collect()}
    assert got == {"P1": 10, "": 5, "p1": 2147483648}
    rejects = {(r.offset, r.reason) for r in sales.sales_line_rejects(spark, scratch).collect()}
    reasons = sorted(reason for _, reason in rejects)
    assert reasons == ["bad_quantity", "bad_quantity"] + ["field_count"] * 4
    summary = sales.sales_file_summary(spark, scratch).collect()[0]
    assert (summary.lines, summary.headers, summary.accepted, summary.field_count, summary.bad_quantity) == (
        12, 0, 6, 4, 2)
    assert summary.has_header is False
    with pytest.raises((CapturedException, PySparkException)):
        sales.quantity_by_product(spark, scratch).collect()


def test_lower_case_header_is_a_bad_quantity(spark, scratch):
    write_table(spark, scratch, "sales_lines", file_rows("sales/c.csv", ["customerid,productid,quantity", "C,P,1"]))
    rejects = [r.reason for r in sales.sales_line_rejects(spark, scratch).collect()]
    assert rejects == ["bad_quantity"]


TXN_FILE = ["TransactionID,ProductID,Category,Quantity,Price", "T51,P7,Garden,3,40", "T52,P8,Toys,2,15",
            "T53,P9,Garden,1,75", "T54,P8,Toys,4,15", "T55,P7,Garden,2,-40"]


def test_transaction_totals(spark, scratch):
    write_table(spark, scratch, "txn_lines", file_rows("txn/a.csv", TXN_FILE))
    got = {r.category: r.total_sales for r in transactions.sales_by_category(spark, scratch).collect()}
    assert got == {"Garden": 115, "Toys": 90}


def test_transaction_rejects_in_order(spark, scratch):
    lines = [
        "T1,P1,Books,2,19.99",                   # bad price
        "T2,P1,books,two,5",                     # bad quantity (checked before price)
        "T3,P1,Books,2,9223372036854775807",     # amount overflows 64 bits
        "T4,P1,Books,1,10",
        "T4,P1,Books,1,10",                      # same transaction again at another offset
        "T5,P1,Books,5,-10",                     # refund: totals may reach zero
        "T6,P1",                                 # too few fields
    ]
    write_table(spark, scratch, "txn_lines", file_rows("txn/b.csv", lines))
    reasons = sorted(r.reason for r in transactions.txn_line_rejects(spark, scratch).collect())
    assert reasons == ["amount_overflow", "bad_price", "bad_quantity", "field_count"]
    got = {r.category: r.total_sales for r in transactions.sales_by_category_checked(spark, scratch).collect()}
    assert got == {"Books": -30}
    repeated = transactions.repeated_transactions(spark, scratch).collect()
    assert [(r.transaction_id, r.lines, r.versions, r.total_amount) for r in repeated] == [("T4", 2, 1, 20)]
    with pytest.raises((CapturedException, PySparkException)):
        transactions.sales_by_category(spark, scratch).collect()


MOST = 2 ** 63 - 1


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_totals_may_pass_64_bits_on_the_way(spark, scratch, partitions):
    lines = [f"T{i},P{i % 2},Tools,{quantity},{price}" for i, (quantity, price) in enumerate(
        [(1, MOST), (1, MOST), (-1, MOST), (-1, MOST), (1, 5)])]
    write_table(spark, scratch, "txn_lines", file_rows("txn/a.csv", lines))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert [tuple(r) for r in transactions.sales_by_category_checked(spark, scratch).collect()] == [("Tools", 5)]
        assert transactions.txn_file_summary(spark, scratch).first().amount == 5
        rollup = {(r.category, r.product_id): r.total_sales for r in transactions.sales_rollup(spark, scratch).collect()}
        assert rollup == {("Tools", "P0"): 5, ("Tools", "P1"): 0, ("Tools", None): 5, (None, None): 5}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_total_that_does_not_fit_fails(spark, scratch):
    write_table(spark, scratch, "txn_lines", file_rows("txn/a.csv", [f"T1,P1,Tools,1,{MOST}", f"T2,P1,Tools,1,{MOST}"]))
    with pytest.raises((CapturedException, PySparkException)):
        transactions.sales_by_category_checked(spark, scratch).collect()


def test_shares_and_conflicts_worked_out_by_hand(spark, scratch):
    write_table(spark, scratch, "txn_lines", file_rows("txn/a.csv", [*TXN_FILE, "T56,P8,Garden,1,95"]))
    shares = {r.category: (r.total_sales, r.share) for r in transactions.category_sales_share(spark, scratch).collect()}
    assert shares == {"Garden": (210, 0.7), "Toys": (90, 0.3)}
    conflicts = [tuple(r) for r in transactions.product_category_conflicts(spark, scratch).collect()]
    assert conflicts == [("P8", 2, ["Garden", "Toys"])]
