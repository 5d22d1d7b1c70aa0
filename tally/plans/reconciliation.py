"""Cross-checks between the sales files and the transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.keyed import exact_sum
from tally.plans.sales import PARSED_SALES_SQL, accepted_sales, parsed_sales
from tally.plans.transactions import PARSED_TXNS_SQL, accepted_txns, parsed_txns


def sales_product_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per product in each source; ``diff`` = sales - transactions (NULL when one side lacks it).

    Both sides are aggregated before the full outer join, so the join moves
    one row per product and side.
    """
    sales_qty = accepted_sales(parsed_sales(spark, tables_dir), ["product_id", "quantity"]).groupBy(
        "product_id").agg(exact_sum("quantity").alias("sales_quantity"))
    txn_qty = accepted_txns(parsed_txns(spark, tables_dir), ["product_id", "quantity"]).groupBy(
        "product_id").agg(exact_sum("quantity").alias("txn_quantity"))
    joined = sales_qty.join(txn_qty, "product_id", "full")
    return joined.select("product_id", "sales_quantity", "txn_quantity",
                         (F.col("sales_quantity") - F.col("txn_quantity")).alias("diff"))


SALES_PRODUCT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS q FROM ({PARSED_SALES_SQL})
           WHERE status = 'accepted' GROUP BY 1),
t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS q FROM ({PARSED_TXNS_SQL})
      WHERE status = 'accepted' GROUP BY 1)
SELECT coalesce(s.product_id, t.product_id) AS product_id, s.q AS sales_quantity, t.q AS txn_quantity,
       s.q - t.q AS diff
FROM s FULL OUTER JOIN t ON s.product_id = t.product_id
"""
