"""Checks and measures of prices, from the transaction files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.keyed import wide_sum
from tally.operators.scalar import with_scalars
from tally.plans.transactions import TXN_RECORDS_SQL, accepted_txns, parsed_txns


# Buckets of products whose limits are broadcast, however many products there are.
BUCKETS = 1 << 17


def quartiles(values: DataFrame, key: str, value: str) -> DataFrame:
    """``key, lower_quartile, upper_quartile``: exact, by counts per distinct value of whole numbers.

    A quartile is the smallest value that at least a quarter (three quarters) of the key's rows do
    not exceed. A key's values are put in order by stretches of 65,536 neighbouring numbers, so that a
    key with very many rows and values is spread over tasks: each stretch adds up its own counts, and
    the short list of stretches tells how many rows came before.
    """
    counts = values.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("rows"))
    # NULL comes before all numbers.
    stretch = F.coalesce(F.shiftright(F.col(value).cast("bigint"), 16), F.lit(-(1 << 48)))
    placed = counts.withColumn("stretch", stretch)
    stretches = placed.groupBy(key, "stretch").agg(F.sum("rows").alias("own"))
    per_key = Window.partitionBy(key)
    before = F.sum("own").over(per_key.orderBy("stretch")) - F.col("own")
    stretches = stretches.select(key, "stretch", before.alias("before"), F.sum("own").over(per_key).alias("total"))
    up_to = F.sum("rows").over(Window.partitionBy(key, "stretch").orderBy(value))
    ranked = placed.withColumn("up_to", up_to).join(stretches, [key, "stretch"])

    def smallest(quarters: int) -> Column:
        reached = (F.col("before") + F.col("up_to")) * 4 >= F.col("total") * quarters
        return F.min(F.when(reached, F.col(value)))

    return ranked.groupBy(key).agg(smallest(1).alias("lower_quartile"), smallest(3).alias("upper_quartile"))


def with_limits(usual: DataFrame, distance: int = 3) -> DataFrame:
    """Quartiles with ``lowest`` and ``highest``, ``distance`` quartile ranges outside them.

    The limits are decimals, as they can pass 64 bits.
    """
    low, high = (F.col(name).cast("decimal(20,0)") for name in ("lower_quartile", "upper_quartile"))
    reach = (high - low) * F.lit(distance)
    return usual.withColumn("lowest", low - reach).withColumn("highest", high + reach)


def outliers(records: DataFrame, usual: DataFrame) -> DataFrame:
    """Records whose ``price`` lies outside the limits of their product."""
    return records.join(usual, "product_id").where(_outside())


def suspects(records: DataFrame, usual: DataFrame) -> DataFrame:
    """All outliers, and few other records, found without a shuffle of the records.

    Products are dealt into ``BUCKETS`` by hash. The broadcast table has the narrowest limits of each
    bucket, so it stays small with any number of products; only more records then remain to be checked.
    """
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(BUCKETS))
    limits = usual.groupBy(bucket.alias("bucket")).agg(F.max("lowest").alias("lowest"), F.min("highest").alias("highest"))
    return records.withColumn("bucket", bucket).join(F.broadcast(limits), "bucket").where(_outside()).drop("bucket", "lowest", "highest")


def _outside() -> Column:
    price = F.col("price").cast("decimal(20,0)")
    return (price < F.col("lowest")) | (price > F.col("highest"))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines whose price is far from the product's usual ones, likely typing errors.

    Only suspects are shuffled with all their columns.
    """
    parsed = parsed_txns(spark, tables_dir)
    prices = accepted_txns(parsed, ["product_id", "price"])
    # Stored, as both steps below need these few rows.
    usual = with_limits(quartiles(prices, "product_id", "price")).checkpoint()
    records = accepted_txns(suspects(parsed, usual), ["path", "offset", "transaction_id", "product_id", "price"])
    return outliers(records, usual).select("path", "offset", "transaction_id", "product_id", "price", "lower_quartile", "upper_quartile")


PRICE_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM ({TXN_RECORDS_SQL})),
q AS (SELECT product_id, quantile_disc(price, 0.25) AS lower_quartile, quantile_disc(price, 0.75) AS upper_quartile
      FROM r GROUP BY product_id)
SELECT path, "offset", transaction_id, r.product_id, price, lower_quartile, upper_quartile
FROM r JOIN q ON r.product_id = q.product_id
WHERE price::HUGEINT < lower_quartile::HUGEINT - 3 * (upper_quartile::HUGEINT - lower_quartile::HUGEINT)
   OR price::HUGEINT > upper_quartile::HUGEINT + 3 * (upper_quartile::HUGEINT - lower_quartile::HUGEINT)
"""


# --- price index: prices over time, apart from what was sold ------------------------------

def price_index(records: DataFrame) -> DataFrame:
    """``category, month, products, price_index``: a chained index that starts at 100.

    Each month compares what the last month's quantities cost at both months' prices, over the products
    sold in both. A product belongs to the category on most of its lines, and its price is its amount
    divided by its quantity. Lines are summed per product, category and month first; later steps see
    at most a row per product and calendar month.
    """
    sold = records.where((F.col("quantity") > 0) & (F.col("price") > 0))
    sums = sold.groupBy("product_id", "category", F.trunc("dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), wide_sum("amount").alias("amount"), wide_sum("quantity").alias("quantity"))
    named = sums.groupBy("product_id", "category").agg(F.sum("lines").alias("lines")).groupBy("product_id").agg(
        F.min(F.struct(-F.col("lines"), "category"))["category"].alias("category"))
    monthly = sums.groupBy("product_id", "month").agg(
        F.sum("amount").cast("double").alias("amount"), F.sum("quantity").cast("double").alias("quantity"))
    by_month = Window.partitionBy("product_id").orderBy("month")
    in_both = F.lag("month").over(by_month) == F.add_months("month", -1)
    cost = F.lag("quantity").over(by_month) * F.col("amount") / F.col("quantity")
    compared = monthly.select("product_id", "month", in_both.alias("in_both"), cost.alias("cost"),
                              F.lag("amount").over(by_month).alias("cost_before")).where("in_both")
    steps = compared.join(named, "product_id").groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("products"), F.ln(F.sum("cost") / F.sum("cost_before")).alias("step"))
    span = sums.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = with_scalars(named.select("category").distinct(), span).select(
        "category", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(steps, ["category", "month"], "left").select(
        "category", "month", F.coalesce("products", F.lit(0)).alias("products"),
        (100 * F.exp(F.coalesce(F.sum("step").over(so_far), F.lit(0.0)))).alias("price_index"))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much dearer or cheaper each category became from month to month."""
    return price_index(accepted_txns(parsed_txns(spark, tables_dir),
                                     ["dt", "product_id", "category", "quantity", "price", "amount"]))


CATEGORY_PRICE_INDEX_SQL = f"""
WITH RECURSIVE r AS (SELECT *, CAST(date_trunc('month', dt) AS DATE) AS month FROM ({TXN_RECORDS_SQL}) WHERE quantity > 0 AND price > 0),
c AS (SELECT product_id, category FROM r GROUP BY product_id, category
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1),
p AS (SELECT product_id, month, CAST(sum(amount) AS DOUBLE) AS amount, CAST(sum(quantity) AS DOUBLE) AS quantity
      FROM r GROUP BY ALL),
s AS (SELECT category, b.month, count(*) AS products, sum(a.quantity * b.amount / b.quantity) / sum(a.amount) AS ratio
      FROM p a JOIN p b ON a.product_id = b.product_id AND b.month = a.month + INTERVAL 1 MONTH
      JOIN c ON c.product_id = a.product_id GROUP BY ALL),
i AS (SELECT DISTINCT category, (SELECT min(month) FROM r) AS month, 0::BIGINT AS products, 100.0::DOUBLE AS price_index FROM c
      UNION ALL
      SELECT i.category, CAST(i.month + INTERVAL 1 MONTH AS DATE), coalesce(s.products, 0), i.price_index * coalesce(s.ratio, 1)
      FROM i LEFT JOIN s ON s.category = i.category AND s.month = i.month + INTERVAL 1 MONTH
      WHERE i.month < (SELECT max(month) FROM r))
SELECT * FROM i
"""
