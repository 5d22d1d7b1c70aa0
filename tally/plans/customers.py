"""What customers do over time, from the sales files: what they spent, when they come back, what they buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.keyed import wide_sum
from tally.operators.scalar import with_scalars
from tally.plans.sales import SALES_RECORDS_SQL, accepted_sales, parsed_sales
from tally.plans.transactions import TXN_RECORDS_SQL, accepted_txns, parsed_txns


# --- spending: sales lines valued at the price of their day --------------------------

def prices_by_day(txns: DataFrame, days: DataFrame) -> DataFrame:
    """``product_id, dt, day_price`` for every product and day of ``days``: the latest price by that day.

    ``txns`` has ``path, offset, dt, product_id, price``. Only prices above 0 count; of one day's
    lines, the one with the greatest ``(path, offset)`` does. A product has at most a row per day
    on either side, so the search for the latest price never sees a product's lines.
    """
    known = txns.where(F.col("price") > 0).groupBy("product_id", "dt").agg(
        F.max_by("price", F.struct("path", "offset")).alias("price"))
    wanted = days.select("product_id", "dt", F.lit(None).cast("bigint").alias("price"))
    both = known.union(wanted).groupBy("product_id", "dt").agg(F.max("price").alias("price"))
    so_far = Window.partitionBy("product_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return both.select("product_id", "dt", F.last("price", ignorenulls=True).over(so_far).alias("day_price"))


def spend_by_customer(sales: DataFrame, txns: DataFrame) -> DataFrame:
    """``customer_id, amount, lines, unpriced``: each customer's sales lines at the prices of their days.

    Lines are summed per customer, product and day before the price is looked up, so a product with
    a large share of all lines is spread over its days and, there, split by the skew join.
    """
    bought = sales.groupBy("customer_id", "product_id", "dt").agg(
        wide_sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    prices = prices_by_day(txns, bought.select("product_id", "dt").distinct())
    worth = F.col("quantity").cast("decimal(19,0)") * F.col("day_price").cast("decimal(19,0)")
    return bought.join(prices, ["product_id", "dt"]).groupBy("customer_id").agg(
        F.coalesce(F.sum(worth.cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("amount"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("day_price").isNull(), F.col("lines")).otherwise(0)).alias("unpriced"))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer spent, in cents; returns count against it and lines without a price as nothing."""
    sales = accepted_sales(parsed_sales(spark, tables_dir), ["dt", "customer_id", "product_id", "quantity"])
    txns = accepted_txns(parsed_txns(spark, tables_dir), ["path", "offset", "dt", "product_id", "price"])
    return spend_by_customer(sales, txns)


CUSTOMER_SPEND_SQL = f"""
WITH p AS (SELECT product_id, dt, arg_max(price, (path, "offset")) AS price
           FROM ({TXN_RECORDS_SQL}) WHERE price > 0 GROUP BY product_id, dt)
SELECT s.customer_id,
       CAST(coalesce(sum(CAST(s.quantity AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(20,0))), 0) AS DECIMAL(38,0)) AS amount,
       count(*) AS lines, count(*) FILTER (WHERE p.price IS NULL) AS unpriced
FROM ({SALES_RECORDS_SQL}) s ASOF LEFT JOIN p ON s.product_id = p.product_id AND s.dt >= p.dt
GROUP BY s.customer_id
"""


# --- retention: who buys again in later weeks ---------------------------------------------

def retention(records: DataFrame) -> DataFrame:
    """``cohort_week, weeks_after, customers, cohort_size, share`` of customers by the week they first bought in.

    A customer is reduced to the weeks it bought in, of which the calendar allows only so many.
    """
    bought = records.where(F.col("quantity") > 0)
    weeks = bought.groupBy("customer_id").agg(F.collect_set(F.trunc("dt", "week")).alias("weeks"))
    after = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = after.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")).agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a given week, how many bought again in each later one."""
    return retention(accepted_sales(parsed_sales(spark, tables_dir), ["dt", "customer_id", "quantity"]))


CUSTOMER_RETENTION_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', dt) AS DATE) AS week
           FROM ({SALES_RECORDS_SQL}) WHERE quantity > 0),
c AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM b),
n AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS customers
      FROM c GROUP BY 1, 2)
SELECT *, max(customers) FILTER (WHERE weeks_after = 0) OVER (PARTITION BY cohort_week) AS cohort_size,
       customers / max(customers) FILTER (WHERE weeks_after = 0) OVER (PARTITION BY cohort_week) AS share
FROM n
"""


# --- value: how recently, how often and for how much customers buy ------------------------

def score_limits(values: DataFrame, value: str, name: str, scores: int = 5) -> DataFrame:
    """One row with the array ``name``: the smallest values that reach the scores 2, 3, ... of ``scores``.

    A value reaches score ``s`` when at least ``s - 1`` in ``scores`` of all rows have a smaller one.
    Distinct values are put in order over all tasks together: each task counts within its own stretch,
    and the short list of stretches tells how many rows came before.
    """
    counts = values.groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    # Stored, as the stretches have to stay the same for both steps.
    placed = counts.repartitionByRange(value).withColumn("stretch", F.spark_partition_id()).checkpoint()
    stretches = placed.groupBy("stretch").agg(F.sum("rows").alias("own"))
    before = stretches.select("stretch", (F.sum("own").over(Window.orderBy("stretch")) - F.col("own")).alias("before"),
                              F.sum("own").over(Window.partitionBy()).alias("total"))
    smaller = F.sum("rows").over(Window.partitionBy("stretch").orderBy(value)) - F.col("rows")
    ranked = placed.withColumn("smaller", smaller).join(F.broadcast(before), "stretch")
    reached = (F.col("before") + F.col("smaller")) * scores
    return ranked.agg(F.array(*(F.min(F.when(reached >= F.col("total") * score, F.col(value)))
                                for score in range(1, scores))).alias(name))


def value_scores(sales: DataFrame, txns: DataFrame) -> DataFrame:
    """``customer_id, days_since, buying_days, amount, recency, frequency, spend``, with scores from 1 to 5.

    Only customers who ever bought something have a row. Equal values get equal scores.
    """
    days = sales.where(F.col("quantity") > 0).select("customer_id", "dt").distinct()
    habits = days.groupBy("customer_id").agg(F.max("dt").alias("last"), F.count(F.lit(1)).alias("buying_days"))
    today = sales.agg(F.max("dt").alias("today"))
    spent = spend_by_customer(sales, txns).select("customer_id", "amount")
    known = with_scalars(habits, today).join(spent, "customer_id").select(
        "customer_id", F.datediff("today", "last").alias("days_since"), "buying_days", "amount").checkpoint()
    known = known.withColumn("nearness", -F.col("days_since"))
    scored = known
    for value, score in (("nearness", "recency"), ("buying_days", "frequency"), ("amount", "spend")):
        limits = score_limits(known, value, "limits")
        passed = F.size(F.filter("limits", lambda limit: limit <= F.col(value)))
        scored = with_scalars(scored, limits).withColumn(score, passed + 1).drop("limits")
    return scored.drop("nearness")


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to keep and who is leaving: each customer's last purchase, buying days and spending, scored."""
    sales = accepted_sales(parsed_sales(spark, tables_dir), ["dt", "customer_id", "product_id", "quantity"])
    txns = accepted_txns(parsed_txns(spark, tables_dir), ["path", "offset", "dt", "product_id", "price"])
    return value_scores(sales, txns)


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH s AS (SELECT * FROM ({SALES_RECORDS_SQL})),
b AS (SELECT customer_id, CAST((SELECT max(dt) FROM s) - max(dt) AS INTEGER) AS days_since, count(DISTINCT dt) AS buying_days
      FROM s WHERE quantity > 0 GROUP BY customer_id),
v AS (SELECT b.*, amount, count(*) OVER () AS n FROM b JOIN ({CUSTOMER_SPEND_SQL}) USING (customer_id))
SELECT customer_id, days_since, buying_days, amount,
       CAST(1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // n AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY buying_days) - 1) // n AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n AS INTEGER) AS spend
FROM v
"""


# --- baskets: what is bought together -----------------------------------------------------

def association_rules(records: DataFrame, least: int = 3, percent: int = 1) -> DataFrame:
    """``antecedent, consequent, customers, confidence, lift``: who bought these products also bought that one.

    A set of products is frequent when at least ``least`` customers, and at least ``percent`` in a
    hundred of all who bought anything, bought all of it. There is a row per frequent set and per
    product of it as the consequent. Sets of any size are found by a prefix-tree search. Products
    that are not frequent on their own are in no such set, so they are left out of the baskets
    first, which bounds each by the few products that reach the limit.
    """
    pairs = records.where(F.col("quantity") > 0).select("customer_id", "product_id").distinct()
    buyers = pairs.select("customer_id").distinct().count()
    needed = max(least, -(-percent * buyers // 100))
    frequent = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    baskets = (pairs.join(frequent, "product_id", "left_semi").groupBy("customer_id")
               .agg(F.collect_list("product_id").alias("items")).select("items").checkpoint())
    # The search takes a share and rounds its count up; half a basket less keeps rounding from adding one.
    share = min(1.0, (needed - 0.5) / max(baskets.count(), 1))
    found = FPGrowth(minSupport=share, numPartitions=max(1, baskets.rdd.getNumPartitions())).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("customers")).checkpoint()
    rules = sets.where(F.size("items") > 1).select("items", "customers", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("others"), "consequent", "customers")
    others = sets.select(F.col("items").alias("others"), F.col("customers").alias("with_others"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("customers").alias("with_it"))
    confidence = F.col("customers") / F.col("with_others")
    return rules.join(others, "others").join(single, "consequent").select(
        F.array_join("others", ",").alias("antecedent"), "consequent", "customers", confidence.alias("confidence"),
        (confidence / (F.col("with_it") / F.lit(buyers))).alias("lift"))


def product_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket rules of any length over all customers' purchases."""
    return association_rules(accepted_sales(parsed_sales(spark, tables_dir), ["customer_id", "product_id", "quantity"]))
