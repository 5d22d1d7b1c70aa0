"""Jobs that learn a model: product recommendations and low-rank factors of matrix A."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.factors import dense_ids, dot, fit_als
from tally.operators.keyed import top_k_per_group, wide_sum
from tally.plans.matrix import cells_a
from tally.plans.sales import accepted_sales, parsed_sales

SHARED_PLACES, PLACE_COPIES = 1000, 16


def recommend_products(records: DataFrame, k: int = 10, groups: int = 32, rank: int = 10) -> DataFrame:
    """Top ``k`` new products per customer, from implicit-feedback ALS factors.

    Customers are clustered into ``groups`` by their factors. Every product is ranked once for each
    group, and a customer gets the first ``k`` of its group's list that it has not bought. A
    customer with n products needs at most the first ``k`` + n places, so the work grows with
    purchases, not with customers times products, and no product is left out.
    """
    bought = records.where(F.col("quantity") > 0).groupBy("customer_id", "product_id").agg(wide_sum("quantity").alias("qty"))
    customers = dense_ids(bought, "customer_id", "user")
    products = dense_ids(bought, "product_id", "item")
    ratings = (bought.join(customers, "customer_id").join(products, "product_id")
               .select("user", "item", F.log1p("qty").cast("float").alias("rating")))
    model = fit_als(ratings, "user", "item", "rating", rank=rank, implicit=True, reg=0.1, iterations=10)
    factors = model.userFactors.select(F.col("id").alias("user"), array_to_vector("features").alias("features"))
    clusters = KMeans(k=groups, seed=1).fit(factors)
    members = clusters.transform(factors).select("user", F.col("prediction").alias("group")).join(customers, "user")

    centres = F.array(*[F.struct(F.lit(number).alias("group"), F.array(*map(F.lit, map(float, centre))).alias("centre"))
                        for number, centre in enumerate(clusters.clusterCenters())])
    scored = (model.itemFactors.select(F.col("id").alias("item"), "features", F.explode(centres).alias("c"))
              .select("item", "c.group", dot(F.col("features"), F.col("c.centre")).alias("score")).join(products, "item"))
    order = Window.partitionBy("group").orderBy(F.desc("score"), "product_id")
    places = scored.select("group", "product_id", "score", F.row_number().over(order).alias("place"))
    # The first places are wanted by every customer of a group; copies of them share that load.
    share = F.when(F.col("place") <= SHARED_PLACES, F.lit(PLACE_COPIES)).otherwise(1)
    places = places.withColumn("copy", F.explode(F.sequence(F.lit(0), share - 1)))
    wanted = (bought.groupBy("customer_id").agg(F.count("*").cast("int").alias("n")).join(members, "customer_id")
              .select("customer_id", "group", F.explode(F.sequence(F.lit(1), F.col("n") + k)).alias("place"))
              .withColumn("copy", F.pmod(F.hash("customer_id"), share)))
    new = wanted.join(places, ["group", "place", "copy"]).join(bought, ["customer_id", "product_id"], "left_anti")
    ranked = top_k_per_group(new, ["customer_id"], k, [F.col("place").asc()])
    return ranked.select("customer_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = accepted_sales(parsed_sales(spark, tables_dir), ["customer_id", "product_id", "quantity"])
    return recommend_products(records)


def low_rank_factors(cells: DataFrame, rank: int = 10) -> DataFrame:
    """Rank-``rank`` factors U, V with A[i,k] ~ U[i] . V[k] over the stored cells (explicit ALS).

    Returns ``side`` ('row' or 'col'), ``index`` and ``factors``.
    """
    model = fit_als(cells.select("row", "col", F.col("v").cast("float").alias("v")), "row", "col", "v",
                    rank=rank, implicit=False, reg=0.05, iterations=15)
    rows = model.userFactors.select(F.lit("row").alias("side"), F.col("id").alias("index"),
                                    F.col("features").cast("array<double>").alias("factors"))
    cols = model.itemFactors.select(F.lit("col").alias("side"), F.col("id").alias("index"),
                                    F.col("features").cast("array<double>").alias("factors"))
    return rows.unionByName(cols)


def reconstruct(factors: DataFrame, cells: DataFrame) -> DataFrame:
    """``row, col, v, estimate`` for the given cells from learned factors."""
    u = factors.where(F.col("side") == "row").select(F.col("index").alias("row"), F.col("factors").alias("u"))
    w = factors.where(F.col("side") == "col").select(F.col("index").alias("col"), F.col("factors").alias("w"))
    return cells.join(u, "row").join(w, "col").select("row", "col", "v", dot(F.col("u"), F.col("w")).alias("estimate"))


def matrix_low_rank_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return low_rank_factors(cells_a(spark, tables_dir))
