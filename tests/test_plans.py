"""Physical plans: pruned scans, no Python in the core jobs, no Cartesian products in products,
and matrix products that shuffle A once."""

import pytest

from tally.plans import matrix, sales, text, transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [text.word_count, sales.quantity_by_product_checked,
                                   transactions.sales_by_category_checked, matrix.matrix_multiply_checked])
def test_core_jobs_stay_in_the_jvm(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(sales.quantity_by_product_checked(spark, sf001))
    assert "ReadSchema: struct<path:string,offset:bigint,line:string>" in plan


def test_matrix_product_shuffles_a_by_row_and_broadcasts_b(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(matrix.matrix_multiply_checked(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan
    # A: one exchange for the per-cell dedupe, one by row; B: one for its dedupe. Products: none.
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("query,scans", [
    (text.word_tfidf, 1), (sales.product_copurchase, 1), (matrix.matrix_square, 1), (matrix.matrix_power, 1),
])
def test_shared_subplans_are_computed_once(spark, sf001, query, scans):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == scans
    assert "ReusedExchange" in plan
