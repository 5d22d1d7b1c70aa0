"""Transaction files (``txn_lines``, layout
``TransactionID,ProductID,Category,Quantity,Price``): typed records with
their amount, category and product roll-ups, reject reports, per-file
audits and duplicate-transaction checks.

``amount`` is quantity x price as a 64-bit integer; a product that does
not fit rejects the line (``amount_overflow``) instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.keyed import exact_sum, sum_by_key, top_k, wide_sum
from tally.operators.lines import distinct_lines, loaded_at_micros
from tally.operators.records import ACCEPTED, HEADER, TXN_REJECT_REASONS, fail_on, parse_txn_lines
from tally.operators.scalar import with_scalars
from tally.sources.sinks import require_absent, write_by_day, write_kv
from tally.sources.files import load_lines
from tally.sources.tables import read_table

RECORD_COLUMNS = ["path", "offset", "dt", "transaction_id", "product_id", "category",
                  "quantity", "price", "amount"]
FATAL = ["bad_quantity", "bad_price", "amount_overflow"]


def parsed_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_txn_lines(read_table(spark, tables_dir, "txn_lines"))


def accepted_txns(parsed: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Accepted lines, one row per ``(path, offset)``, projected to ``columns``."""
    keep = list(dict.fromkeys(["path", "offset", *columns]))
    return distinct_lines(parsed.where(F.col("status") == ACCEPTED).select(*keep)).select(*columns)


def txn_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_txns(parsed_txns(spark, tables_dir))


def category_totals(records: DataFrame) -> DataFrame:
    return sum_by_key(records, "category", "amount", "total_sales")


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per category; the job fails on any five-field line with a bad number or overflow."""
    parsed = parsed_txns(spark, tables_dir).where(F.col("status").isin(ACCEPTED, *FATAL))
    checked = parsed.select("path", "offset", "category", fail_on(
        F.col("status"), FATAL, "unparseable transaction", F.col("amount")).alias("amount"))
    return category_totals(distinct_lines(checked))


def sales_by_category_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_totals(accepted_txns(parsed_txns(spark, tables_dir), ["category", "amount"]))


def txn_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected five-field lines: ``path, offset, line, reason``."""
    bad = parsed.where(F.col("status").isin(*FATAL)).select(
        "path", "offset", "line", F.col("status").alias("reason"))
    return distinct_lines(bad)


def txn_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_txns(spark, tables_dir)
    rejects = parsed.where(F.col("status").isin(*TXN_REJECT_REASONS)).select(
        "path", "offset", "line", F.col("status").alias("reason"))
    return distinct_lines(rejects)


def txn_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = distinct_lines(parsed_txns(spark, tables_dir).select(
        "path", "offset", "dt", "loaded_at", "status", "amount"))

    def n(status: str):
        return F.count(F.when(F.col("status") == status, 1))

    accepted_amount = exact_sum(F.when(F.col("status") == ACCEPTED, F.col("amount")))
    return lines.groupBy("path").agg(
        F.first("dt").alias("dt"),
        F.first("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        n(HEADER).alias("headers"),
        n(ACCEPTED).alias("accepted"),
        *[n(r).alias(r) for r in TXN_REJECT_REASONS],
        F.coalesce(accepted_amount, F.lit(0).cast("bigint")).alias("amount"),
    )


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = accepted_txns(parsed_txns(spark, tables_dir), ["product_id", "quantity", "amount"])
    return records.groupBy("product_id").agg(
        exact_sum("amount").alias("total_sales"), exact_sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"))


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per (category, product), per category (product NULL) and overall (both NULL)."""
    records = accepted_txns(parsed_txns(spark, tables_dir), ["category", "product_id", "amount"])
    # Lines are summed per product first, so the roll-up multiplies only that small result.
    products = records.groupBy("category", "product_id").agg(wide_sum("amount").alias("amount"))
    return products.rollup("category", "product_id").agg(exact_sum("amount").alias("total_sales"))


def top_products_by_sales(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest sales amount; ties by product id (UTF-8 bytes)."""
    totals = accepted_txns(parsed_txns(spark, tables_dir), ["product_id", "amount"]).groupBy(
        "product_id").agg(exact_sum("amount").alias("total_sales"))
    ranked = top_k(totals, k, [F.col("total_sales").desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "total_sales")


def category_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = sales_by_category_checked(spark, tables_dir)
    grand = totals.agg(wide_sum("total_sales").alias("grand"))
    shared = with_scalars(totals, grand)
    share = F.when(F.col("grand") != 0, F.col("total_sales").cast("double") / F.col("grand").cast("double"))
    return shared.select("category", "total_sales", share.alias("share"))


def price_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = accepted_txns(parsed_txns(spark, tables_dir), ["category", "quantity", "price"])
    return records.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        exact_sum("quantity").alias("total_quantity"),
    )


def amount_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 of the line amount per category.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most n / accuracy), merged across tasks; amounts are never
    sorted or collected.
    """
    records = accepted_txns(parsed_txns(spark, tables_dir), ["category", "amount"])
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return records.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def repeated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = accepted_txns(parsed_txns(spark, tables_dir),
                            ["transaction_id", "product_id", "category", "quantity", "price", "amount"])
    version = F.struct("product_id", "category", "quantity", "price")
    stats = records.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(version).alias("versions"),
        exact_sum("amount").alias("total_amount"),
    )
    return stats.where(F.col("lines") >= 2)


def product_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products recorded under two or more category strings (compared exactly)."""
    records = accepted_txns(parsed_txns(spark, tables_dir), ["product_id", "category"])
    # Distinct (product, category) pairs first: the per-product set then
    # holds categories only, whatever the product's line count.
    pairs = records.distinct()
    grouped = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("categories"),
        F.array_sort(F.collect_list("category")).alias("category_list"))
    return grouped.where(F.col("categories") >= 2)


def daily_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = accepted_txns(parsed_txns(spark, tables_dir), ["dt", "category", "amount"])
    return records.groupBy("dt", "category").agg(
        exact_sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("lines"))


def latest_transactions(records: DataFrame) -> DataFrame:
    """One row per transaction id: the line with the greatest ``(loaded_at, path, offset)``."""
    order = F.struct("loaded_at", "path", "offset")
    fields = F.struct("product_id", "category", "quantity", "price", "amount", "path", "offset")
    latest = records.groupBy("transaction_id").agg(F.max_by(fields, order).alias("r"))
    return latest.select("transaction_id", "r.*")


def transaction_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed transaction table after merging every accepted line (latest line wins)."""
    records = accepted_txns(parsed_txns(spark, tables_dir), [
        "transaction_id", "product_id", "category", "quantity", "price", "amount",
        "path", "offset", "loaded_at"])
    return latest_transactions(records)


def restatements(records: DataFrame) -> DataFrame:
    """``dt, known_on, total_sales, change``: each day on which a business day's total moved.

    A line is known from the UTC day it was loaded on, and from then replaces the earlier lines of its
    transaction. A transaction is first reduced to its last line of each such day, so one with very
    many lines has no more rows than the calendar has days. Each of these rows adds its amount to its
    business day and takes back the amount of the row it replaces.
    """
    known_on = F.date_from_unix_date(F.floor(loaded_at_micros() / 86_400_000_000).cast("int"))
    latest = records.groupBy("transaction_id", known_on.alias("known_on")).agg(
        F.max_by(F.struct("dt", "amount"), F.struct("loaded_at", "path", "offset")).alias("new"))
    replaced = F.lag("new").over(Window.partitionBy("transaction_id").orderBy("known_on"))
    amount = lambda row, sign: F.struct(row["dt"].alias("dt"), (row["amount"].cast("decimal(20,0)") * sign).alias("amount"))
    moves = latest.withColumn("old", replaced).select("known_on", F.inline(F.array(
        amount(F.col("new"), F.lit(1)), amount(F.col("old"), F.lit(-1)))))
    changes = moves.where(F.col("amount").isNotNull()).groupBy("dt", "known_on").agg(
        F.sum("amount").cast("decimal(38,0)").alias("change")).where("change != 0")
    so_far = Window.partitionBy("dt").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("dt", "known_on", F.sum("change").over(so_far).cast("decimal(38,0)").alias("total_sales"), "change")


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late files and corrected transactions moved the sales total of each business day."""
    return restatements(accepted_txns(parsed_txns(spark, tables_dir),
                                      ["path", "offset", "dt", "loaded_at", "transaction_id", "amount"]))


# --- file-to-file jobs -----------------------------------------------------------

def sales_by_category_job(spark: SparkSession, lines_path: str, output_path: str,
                          text_files: bool = False) -> None:
    """Strict job over a stored line table: fails on a bad number, else writes sorted totals."""
    lines = load_lines(spark, lines_path, text_files)
    parsed = parse_txn_lines(lines).where(F.col("status").isin(ACCEPTED, *FATAL))
    checked = parsed.select("path", "offset", "category", fail_on(
        F.col("status"), FATAL, "unparseable transaction", F.col("amount")).alias("amount"))
    write_kv(category_totals(distinct_lines(checked)), output_path, ["category"], "total_sales", validate=True)


def sales_by_category_checked_job(spark: SparkSession, lines_path: str, output_path: str,
                                  quarantine_path: str, text_files: bool = False) -> None:
    require_absent(spark, output_path, quarantine_path)
    parsed = parse_txn_lines(load_lines(spark, lines_path, text_files))
    txn_quarantine(parsed).write.mode("errorifexists").parquet(quarantine_path)
    totals = category_totals(accepted_txns(parsed, ["category", "amount"]))
    write_kv(totals, output_path, ["category"], "total_sales")


def txn_records_job(spark: SparkSession, lines_path: str, output_path: str, text_files: bool = False) -> None:
    write_by_day(accepted_txns(parse_txn_lines(load_lines(spark, lines_path, text_files))), output_path)


def daily_sales_by_category_job(spark: SparkSession, lines_path: str, output_path: str,
                                text_files: bool = False) -> None:
    lines = load_lines(spark, lines_path, text_files)
    records = accepted_txns(parse_txn_lines(lines), ["dt", "category", "amount"])
    totals = records.groupBy("dt", "category").agg(
        exact_sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("lines"))
    write_by_day(totals, output_path)


# --- reference SQL (DuckDB) over the same tables ---------------------------------
# Quantity and price: optional sign and ASCII digits in 64-bit range; the
# amount must fit 64 bits (computed in 128 bits, then narrowed).

JAVA_TRIM_RE = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"

PARSED_TXNS_SQL = f"""
WITH l AS (SELECT DISTINCT path, "offset", line, dt, loaded_at FROM txn_lines),
f AS (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM l),
t AS (SELECT *, regexp_replace(f[4], '{JAVA_TRIM_RE}', '', 'g') AS qt,
                regexp_replace(f[5], '{JAVA_TRIM_RE}', '', 'g') AS pt FROM f),
n AS (SELECT *, CASE WHEN regexp_full_match(qt, '[+-]?[0-9]+') THEN TRY_CAST(qt AS BIGINT) END AS quantity,
                CASE WHEN regexp_full_match(pt, '[+-]?[0-9]+') THEN TRY_CAST(pt AS BIGINT) END AS price FROM t)
SELECT path, "offset", line, dt, loaded_at,
       regexp_replace(f[1], '{JAVA_TRIM_RE}', '', 'g') AS transaction_id,
       regexp_replace(f[2], '{JAVA_TRIM_RE}', '', 'g') AS product_id,
       regexp_replace(f[3], '{JAVA_TRIM_RE}', '', 'g') AS category,
       quantity, price,
       TRY_CAST(CAST(quantity AS HUGEINT) * CAST(price AS HUGEINT) AS BIGINT) AS amount,
       CASE WHEN "offset" = 0 AND contains(line, 'TransactionID,ProductID,Category,Quantity,Price') THEN 'header'
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN price IS NULL THEN 'bad_price'
            WHEN TRY_CAST(CAST(quantity AS HUGEINT) * CAST(price AS HUGEINT) AS BIGINT) IS NULL THEN 'amount_overflow'
            ELSE 'accepted' END AS status
FROM n
"""

TXN_RECORDS_SQL = f"""
SELECT path, "offset", dt, transaction_id, product_id, category, quantity, price, amount
FROM ({PARSED_TXNS_SQL}) WHERE status = 'accepted'
"""

SALES_BY_CATEGORY_CHECKED_SQL = f"""
SELECT category, CAST(sum(amount) AS BIGINT) AS total_sales FROM ({TXN_RECORDS_SQL}) GROUP BY category
"""

TXN_LINE_REJECTS_SQL = f"""
SELECT path, "offset", line, status AS reason FROM ({PARSED_TXNS_SQL})
WHERE status NOT IN ('header', 'accepted')
"""

TXN_FILE_SUMMARY_SQL = f"""
SELECT path, any_value(dt) AS dt, any_value(loaded_at) AS loaded_at, count(*) AS lines,
       count(*) FILTER (WHERE status = 'header') AS headers,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'field_count') AS field_count,
       count(*) FILTER (WHERE status = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (WHERE status = 'bad_price') AS bad_price,
       count(*) FILTER (WHERE status = 'amount_overflow') AS amount_overflow,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS amount
FROM ({PARSED_TXNS_SQL}) GROUP BY path
"""

SALES_BY_PRODUCT_SQL = f"""
SELECT product_id, CAST(sum(amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS lines
FROM ({TXN_RECORDS_SQL}) GROUP BY product_id
"""

SALES_ROLLUP_SQL = f"""
SELECT category, product_id, CAST(sum(amount) AS BIGINT) AS total_sales
FROM ({TXN_RECORDS_SQL}) GROUP BY ROLLUP (category, product_id)
"""

CATEGORY_SALES_SHARE_SQL = f"""
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS share
FROM ({SALES_BY_CATEGORY_CHECKED_SQL})
"""

PRICE_STATS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS lines, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({TXN_RECORDS_SQL}) GROUP BY category
"""

REPEATED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, count(*) AS lines,
       count(DISTINCT (product_id, category, quantity, price)) AS versions,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM ({TXN_RECORDS_SQL}) GROUP BY transaction_id HAVING count(*) >= 2
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = f"""
SELECT product_id, count(DISTINCT category) AS categories, list_sort(list(DISTINCT category)) AS category_list
FROM ({TXN_RECORDS_SQL}) GROUP BY product_id HAVING count(DISTINCT category) >= 2
"""

DAILY_SALES_BY_CATEGORY_SQL = f"""
SELECT dt, category, CAST(sum(amount) AS BIGINT) AS total_sales, count(*) AS lines
FROM ({TXN_RECORDS_SQL}) GROUP BY dt, category
"""

TRANSACTION_UPSERT_SQL = f"""
SELECT transaction_id, product_id, category, quantity, price, amount, path, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, path DESC, "offset" DESC) AS rn
      FROM ({PARSED_TXNS_SQL}) WHERE status = 'accepted')
WHERE rn = 1
"""

# The table as it stood on every day, written out in full, and the differences between the days.
SALES_RESTATEMENTS_SQL = f"""
WITH r AS (SELECT *, CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS loaded_on
           FROM ({PARSED_TXNS_SQL}) WHERE status = 'accepted'),
days AS (SELECT DISTINCT loaded_on AS known_on FROM r),
standing AS (SELECT known_on, dt, amount FROM days JOIN r ON loaded_on <= known_on
             QUALIFY row_number() OVER (PARTITION BY known_on, transaction_id
                                        ORDER BY loaded_at DESC, path DESC, "offset" DESC) = 1),
totals AS (SELECT known_on, dt, sum(amount) AS total FROM standing GROUP BY known_on, dt),
every AS (SELECT known_on, dt, coalesce(total, 0) AS total
          FROM days CROSS JOIN (SELECT DISTINCT dt FROM r) LEFT JOIN totals USING (known_on, dt)),
moved AS (SELECT *, total - coalesce(lag(total) OVER (PARTITION BY dt ORDER BY known_on), 0) AS change FROM every)
SELECT dt, known_on, CAST(total AS DECIMAL(38,0)) AS total_sales, CAST(change AS DECIMAL(38,0)) AS change
FROM moved WHERE change <> 0
"""

TOP_PRODUCTS_BY_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id ASC) AS INTEGER) AS rank, product_id, total_sales
FROM (SELECT product_id, CAST(sum(amount) AS BIGINT) AS total_sales FROM ({TXN_RECORDS_SQL}) GROUP BY product_id)
ORDER BY total_sales DESC, product_id ASC LIMIT 20
"""
