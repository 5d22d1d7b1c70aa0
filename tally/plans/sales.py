"""Sales files (``sales_lines``, layout ``CustomerID,ProductID,Quantity``):
typed records, quantity roll-ups, data-quality reports and customer analytics.

Lines are parsed once by ``parse_sales_lines``; each query filters on the
resulting ``status`` before deduplicating on ``(path, offset)``, so only
the rows a query needs cross the dedupe shuffle, projected to the columns
it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.cooccurrence import pair_counts
from tally.operators.keyed import exact_sum, sum_by_key, top_k
from tally.operators.lines import distinct_lines
from tally.operators.records import ACCEPTED, HEADER, SALES_REJECT_REASONS, fail_on, parse_sales_lines
from tally.sources.sinks import require_absent, write_by_day, write_kv
from tally.sources.files import load_lines
from tally.sources.tables import read_table

RECORD_COLUMNS = ["path", "offset", "dt", "customer_id", "product_id", "quantity"]


def parsed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_sales_lines(read_table(spark, tables_dir, "sales_lines"))


def accepted_sales(parsed: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Accepted lines, one row per ``(path, offset)``, projected to ``columns``."""
    keep = list(dict.fromkeys(["path", "offset", *columns]))
    return distinct_lines(parsed.where(F.col("status") == ACCEPTED).select(*keep)).select(*columns)


def sales_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_sales(parsed_sales(spark, tables_dir))


def quantity_totals(records: DataFrame) -> DataFrame:
    return sum_by_key(records, "product_id", "quantity", "total_quantity")


def quantity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per product; the job fails on any three-field line with a bad quantity.

    The check runs in the map stage, before the dedupe shuffle, so a bad
    line stops the job as early as possible.
    """
    parsed = parsed_sales(spark, tables_dir).where(F.col("status").isin(ACCEPTED, "bad_quantity"))
    checked = parsed.select(
        "path", "offset", "product_id",
        fail_on(F.col("status"), ["bad_quantity"], "unparseable quantity", F.col("quantity")).alias("quantity"),
    )
    return quantity_totals(distinct_lines(checked))


def quantity_by_product_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per product over accepted lines; bad lines are set aside, not fatal."""
    return quantity_totals(accepted_sales(parsed_sales(spark, tables_dir), ["product_id", "quantity"]))


def sales_quarantine(parsed: DataFrame) -> DataFrame:
    """Three-field lines with a bad quantity: ``path, offset, line``."""
    bad = parsed.where(F.col("status") == "bad_quantity").select("path", "offset", "line")
    return distinct_lines(bad)


def sales_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_sales(spark, tables_dir)
    rejects = parsed.where(F.col("status").isin(*SALES_REJECT_REASONS)).select(
        "path", "offset", "line", F.col("status").alias("reason"))
    return distinct_lines(rejects)


def sales_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: line counts by outcome, to audit each load."""
    lines = distinct_lines(parsed_sales(spark, tables_dir).select("path", "offset", "dt", "loaded_at", "status"))

    def n(status: str):
        return F.count(F.when(F.col("status") == status, 1))

    return lines.groupBy("path").agg(
        F.first("dt").alias("dt"),
        F.first("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        n(HEADER).alias("headers"),
        n(ACCEPTED).alias("accepted"),
        n("field_count").alias("field_count"),
        n("bad_quantity").alias("bad_quantity"),
    ).withColumn("has_header", F.col("headers") > 0)


def quantity_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = accepted_sales(parsed_sales(spark, tables_dir), ["customer_id", "quantity"])
    return records.groupBy("customer_id").agg(
        exact_sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"))


def quantity_by_customer_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = accepted_sales(parsed_sales(spark, tables_dir), ["customer_id", "product_id", "quantity"])
    return records.groupBy("customer_id", "product_id").agg(
        exact_sum("quantity").alias("total_quantity"))


def top_products_by_quantity(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    totals = quantity_by_product_checked(spark, tables_dir)
    ranked = top_k(totals, k, [F.col("total_quantity").desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "total_quantity")


def quantity_by_product_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = accepted_sales(parsed_sales(spark, tables_dir), ["dt", "product_id", "quantity"])
    return records.groupBy("dt", "product_id").agg(
        exact_sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"))


def distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per product.

    The hot product is no problem: each task ships one fixed-size sketch
    per product rather than its customer ids.
    """
    records = accepted_sales(parsed_sales(spark, tables_dir), ["customer_id", "product_id"])
    return records.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd=0.01).alias("customers"))


def product_copurchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of products, how many customers bought both (quantity > 0 on an accepted line)."""
    records = accepted_sales(parsed_sales(spark, tables_dir), ["customer_id", "product_id", "quantity"])
    bought = records.where(F.col("quantity") > 0)
    return pair_counts(bought, "customer_id", "product_id", names=("product_a", "product_b"),
                       count="customers")


# --- file-to-file jobs -----------------------------------------------------------

def quantity_by_product_job(spark: SparkSession, lines_path: str, output_path: str,
                            text_files: bool = False) -> None:
    """Strict job over a stored line table: fails on a bad quantity, else writes sorted totals."""
    from tally.operators.records import parse_sales_lines as parse

    lines = load_lines(spark, lines_path, text_files)
    parsed = parse(lines).where(F.col("status").isin(ACCEPTED, "bad_quantity"))
    checked = parsed.select("path", "offset", "product_id", fail_on(
        F.col("status"), ["bad_quantity"], "unparseable quantity", F.col("quantity")).alias("quantity"))
    write_kv(quantity_totals(distinct_lines(checked)), output_path, ["product_id"], "total_quantity",
             validate=True)


def quantity_by_product_checked_job(spark: SparkSession, lines_path: str, output_path: str,
                                    quarantine_path: str, text_files: bool = False) -> None:
    """Write the quarantine of bad lines, then the sorted totals of the accepted ones."""
    require_absent(spark, output_path, quarantine_path)
    parsed = parse_sales_lines(load_lines(spark, lines_path, text_files))
    sales_quarantine(parsed).write.mode("errorifexists").parquet(quarantine_path)
    totals = quantity_totals(accepted_sales(parsed, ["product_id", "quantity"]))
    write_kv(totals, output_path, ["product_id"], "total_quantity")


def sales_records_job(spark: SparkSession, lines_path: str, output_path: str,
                      text_files: bool = False) -> None:
    """Write the typed records as a table partitioned by ``dt``."""
    write_by_day(accepted_sales(parse_sales_lines(load_lines(spark, lines_path, text_files))), output_path)


def quantity_by_product_by_day_job(spark: SparkSession, lines_path: str, output_path: str,
                                   text_files: bool = False) -> None:
    """Write per-day totals, replacing only the days present in the input."""
    lines = load_lines(spark, lines_path, text_files)
    records = accepted_sales(parse_sales_lines(lines), ["dt", "product_id", "quantity"])
    totals = records.groupBy("dt", "product_id").agg(
        exact_sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("lines"))
    write_by_day(totals, output_path, mode="overwrite")


# --- reference SQL (DuckDB) over the same tables ---------------------------------
# The line rules stated once: distinct (path, offset) lines, header at offset 0,
# comma split without quoting (trailing empty fields dropped), trim of
# U+0000..U+0020, quantity = optional sign and ASCII digits in 32-bit range.

JAVA_TRIM_RE = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"

PARSED_SALES_SQL = f"""
WITH l AS (SELECT DISTINCT path, "offset", line, dt, loaded_at FROM sales_lines),
f AS (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM l),
t AS (SELECT *, regexp_replace(f[3], '{JAVA_TRIM_RE}', '', 'g') AS qt FROM f)
SELECT path, "offset", line, dt, loaded_at,
       regexp_replace(f[1], '{JAVA_TRIM_RE}', '', 'g') AS customer_id,
       regexp_replace(f[2], '{JAVA_TRIM_RE}', '', 'g') AS product_id,
       CASE WHEN regexp_full_match(qt, '[+-]?[0-9]+') THEN TRY_CAST(qt AS INTEGER) END AS quantity,
       CASE WHEN "offset" = 0 AND contains(line, 'CustomerID,ProductID,Quantity') THEN 'header'
            WHEN len(f) <> 3 THEN 'field_count'
            WHEN NOT regexp_full_match(qt, '[+-]?[0-9]+') OR TRY_CAST(qt AS INTEGER) IS NULL THEN 'bad_quantity'
            ELSE 'accepted' END AS status
FROM t
"""

SALES_RECORDS_SQL = f"""
SELECT path, "offset", dt, customer_id, product_id, quantity
FROM ({PARSED_SALES_SQL}) WHERE status = 'accepted'
"""

QUANTITY_BY_PRODUCT_CHECKED_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({SALES_RECORDS_SQL}) GROUP BY product_id
"""

SALES_LINE_REJECTS_SQL = f"""
SELECT path, "offset", line, status AS reason
FROM ({PARSED_SALES_SQL}) WHERE status IN ('field_count', 'bad_quantity')
"""

SALES_FILE_SUMMARY_SQL = f"""
SELECT path, any_value(dt) AS dt, any_value(loaded_at) AS loaded_at, count(*) AS lines,
       count(*) FILTER (WHERE status = 'header') AS headers,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'field_count') AS field_count,
       count(*) FILTER (WHERE status = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (WHERE status = 'header') > 0 AS has_header
FROM ({PARSED_SALES_SQL}) GROUP BY path
"""

QUANTITY_BY_CUSTOMER_SQL = f"""
SELECT customer_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM ({SALES_RECORDS_SQL}) GROUP BY customer_id
"""

QUANTITY_BY_CUSTOMER_PRODUCT_SQL = f"""
SELECT customer_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({SALES_RECORDS_SQL}) GROUP BY customer_id, product_id
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_id ASC) AS INTEGER) AS rank,
       product_id, total_quantity
FROM ({QUANTITY_BY_PRODUCT_CHECKED_SQL}) ORDER BY total_quantity DESC, product_id ASC LIMIT 20
"""

PRODUCT_COPURCHASE_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM ({SALES_RECORDS_SQL}) WHERE quantity > 0)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
GROUP BY 1, 2
"""

QUANTITY_BY_PRODUCT_BY_DAY_SQL = f"""
SELECT dt, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM ({SALES_RECORDS_SQL}) GROUP BY dt, product_id
"""
