"""Incremental batch jobs that keep stored tables current as new files land.

A store folder holds, per run ``r`` (ids sort by start time):

- ``files/run=r``: the paths the run takes and when they were loaded (written first);
- ``<output>/run=r``: what the run adds: increments of the stored table
  (``increments``) and side outputs such as the quarantine;
- ``commits/run=r``: a single row that marks the run as finished, written last.

A run counts only once its mark is complete, so a run stopped at any
point leaves nothing that readers see, and the next run takes its files
again. The files of finished runs are never taken twice.

The stored table is merged on read: ``fold`` (sum per key, or the latest
line per key) over the newest complete snapshot and the committed runs
after it. Every ``SNAPSHOT_EVERY`` runs the job folds them into a new
snapshot (``table_snapshots/upto=r``), so a run writes only its own rows and
a read touches a bounded number of runs.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.keyed import union_all, wide_sum
from tally.operators.lines import distinct_lines
from tally.operators.records import ACCEPTED, parse_sales_lines, parse_txn_lines
from tally.operators.text import explode_tokens
from tally.plans.transactions import FATAL
from tally.streaming.running import with_types
from tally.streaming.store import new_store

Fold = Callable[[DataFrame], DataFrame]

SNAPSHOT_EVERY = 8


def _complete(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of the completely written sub-folders, in ascending order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    paths = [status.getPath() for status in fs.listStatus(root)]
    return sorted(path.getName().removeprefix(prefix) for path in paths
                  if path.getName().startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def committed_runs(spark: SparkSession, store: str) -> list[str]:
    """Ids of the finished runs, oldest first."""
    return _complete(spark, f"{store}/commits", "run=")


def _snapshots(spark: SparkSession, store: str) -> list[str]:
    """Run ids folded into complete snapshots, oldest first."""
    return _complete(spark, f"{store}/table_snapshots", "upto=")


def _of_runs(spark: SparkSession, store: str, name: str, runs: list[str]) -> DataFrame | None:
    """What these runs wrote under a name; None without runs."""
    return spark.read.parquet(*[f"{store}/{name}/run={run}" for run in runs]) if runs else None


def _folded(spark: SparkSession, store: str, fold: Fold) -> DataFrame | None:
    """``fold`` over the newest snapshot and the committed runs after it."""
    snapshots = _snapshots(spark, store)
    since = [run for run in committed_runs(spark, store) if not snapshots or run > snapshots[-1]]
    parts = [_of_runs(spark, store, "increments", since)]
    if snapshots:
        parts.append(spark.read.parquet(f"{store}/table_snapshots/upto={snapshots[-1]}"))
    parts = [part for part in parts if part is not None]
    return fold(union_all(parts)) if parts else None


def stored_table(spark: SparkSession, store: str, fold: Fold, schema: str) -> DataFrame:
    """The stored table as of the last committed run."""
    rows = _folded(spark, store, fold)
    return with_types(rows, schema) if rows is not None else spark.createDataFrame([], schema)


def committed_output(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """Rows of an append-only output (such as the quarantine) from committed runs only."""
    rows = _of_runs(spark, store, name, committed_runs(spark, store))
    return rows if rows is not None else spark.createDataFrame([], schema)


def run_once(spark: SparkSession, lines: DataFrame, store: str, fold: Fold, table_schema: str,
             outputs: dict[str, Callable[[DataFrame], DataFrame]],
             max_files: int | None = None) -> bool:
    """One run over the files not yet finished: all of them, or the first ``max_files`` in
    arrival order (``loaded_at``, then ``path``).

    ``outputs["increments"]`` gives the run's rows of the stored table; other
    outputs are side tables. Returns False when there was nothing to do.
    """
    run = f"r{time.time_ns():020d}"
    paths = lines.groupBy("path").agg(F.min("loaded_at").alias("loaded_at"))
    finished = _of_runs(spark, store, "files", committed_runs(spark, store))
    if finished is not None:
        paths = paths.join(finished.select("path"), "path", "left_anti")
    if max_files is not None:
        # A distributed top-n (each task keeps its first n files), not a global sort.
        paths = paths.orderBy("loaded_at", "path").limit(max_files)
    paths.select("path", "loaded_at").write.mode("errorifexists").parquet(f"{store}/files/run={run}")
    taken = spark.read.parquet(f"{store}/files/run={run}")
    files, first, last = taken.agg(F.count("*"), F.min("loaded_at"), F.max("loaded_at")).first()
    if not files:
        return False
    # All lines of a file share one load time, so Parquet skips what was loaded before or after.
    # A load time may be missing.
    recent = lines.where(F.col("loaded_at").isNull() | F.col("loaded_at").between(F.lit(first), F.lit(last)))
    pending = recent.join(taken.select("path"), "path", "left_semi")
    for name, fn in outputs.items():
        fn(pending).write.mode("errorifexists").parquet(f"{store}/{name}/run={run}")
    spark.range(1).coalesce(1).write.mode("errorifexists").parquet(f"{store}/commits/run={run}")
    _maybe_snapshot(spark, store, run, fold)
    return True


def _maybe_snapshot(spark: SparkSession, store: str, run: str, fold: Fold) -> None:
    snapshots = _snapshots(spark, store)
    if sum(not snapshots or done > snapshots[-1] for done in committed_runs(spark, store)) >= SNAPSHOT_EVERY:
        _folded(spark, store, fold).write.mode("overwrite").parquet(f"{store}/table_snapshots/upto={run}")


def sum_fold(key: str, value: str) -> Fold:
    return lambda rows: rows.groupBy(key).agg(wide_sum(value).alias(value))


def run_until_done(spark: SparkSession, name: str, run: Callable[..., bool], lines_path: str,
                   batches: int = 2) -> str:
    """Run a job until every file is finished, taking files in arrival order in about
    ``batches`` runs (as they would land), then once more with nothing new to do."""
    files = spark.read.parquet(lines_path).select("path").distinct().count()
    per_run = max(1, -(-files // batches))
    store = new_store(spark, name)
    while run(spark, lines_path, store, max_files=per_run):
        pass
    return store


# --- word counts --------------------------------------------------------------------

WORD_TABLE = "word string, cnt bigint"


def word_count_run(spark: SparkSession, lines_path: str, store: str, max_files: int | None = None) -> bool:
    lines = spark.read.parquet(lines_path).select("path", "offset", "line", "loaded_at")

    def increments(pending: DataFrame) -> DataFrame:
        return explode_tokens(distinct_lines(pending)).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    return run_once(spark, lines, store, sum_fold("word", "cnt"), WORD_TABLE,
                    {"increments": increments}, max_files)


def word_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = run_until_done(spark, "word-count-incremental", word_count_run, f"{tables_dir}/text_lines.parquet")
    return stored_table(spark, store, sum_fold("word", "cnt"), WORD_TABLE)


# --- sales and transactions ----------------------------------------------------------

QUANTITY_TABLE = "product_id string, total_quantity bigint"
CATEGORY_TABLE = "category string, total_sales bigint"


def quantity_run(spark: SparkSession, lines_path: str, store: str, max_files: int | None = None) -> bool:
    lines = spark.read.parquet(lines_path).select("path", "offset", "line", "loaded_at")

    def increments(pending: DataFrame) -> DataFrame:
        parsed = parse_sales_lines(pending).where(F.col("status") == ACCEPTED)
        return distinct_lines(parsed.select("path", "offset", "product_id", "quantity")).groupBy(
            "product_id").agg(wide_sum("quantity").alias("total_quantity"))

    def quarantine(pending: DataFrame) -> DataFrame:
        bad = parse_sales_lines(pending).where(F.col("status") == "bad_quantity")
        return distinct_lines(bad.select("path", "offset", "line"))

    return run_once(spark, lines, store, sum_fold("product_id", "total_quantity"), QUANTITY_TABLE,
                    {"quarantine": quarantine, "increments": increments}, max_files)


def quantity_by_product_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = run_until_done(spark, "quantity-incremental", quantity_run, f"{tables_dir}/sales_lines.parquet")
    return stored_table(spark, store, sum_fold("product_id", "total_quantity"), QUANTITY_TABLE)


def category_run(spark: SparkSession, lines_path: str, store: str, max_files: int | None = None) -> bool:
    lines = spark.read.parquet(lines_path).select("path", "offset", "line", "loaded_at")

    def increments(pending: DataFrame) -> DataFrame:
        parsed = parse_txn_lines(pending).where(F.col("status") == ACCEPTED)
        return distinct_lines(parsed.select("path", "offset", "category", "amount")).groupBy(
            "category").agg(wide_sum("amount").alias("total_sales"))

    def quarantine(pending: DataFrame) -> DataFrame:
        bad = parse_txn_lines(pending).where(F.col("status").isin(*FATAL))
        return distinct_lines(bad.select("path", "offset", "line", F.col("status").alias("reason")))

    return run_once(spark, lines, store, sum_fold("category", "total_sales"), CATEGORY_TABLE,
                    {"quarantine": quarantine, "increments": increments}, max_files)


def sales_by_category_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = run_until_done(spark, "category-incremental", category_run, f"{tables_dir}/txn_lines.parquet")
    return stored_table(spark, store, sum_fold("category", "total_sales"), CATEGORY_TABLE)


def latest_per_transaction(rows: DataFrame) -> DataFrame:
    """One row per transaction id: the line with the greatest ``(loaded_at, path, offset)``."""
    order = F.struct("loaded_at", "path", "offset")
    fields = F.struct("product_id", "category", "quantity", "price", "amount", "path", "offset", "loaded_at")
    return rows.groupBy("transaction_id").agg(F.max_by(fields, order).alias("r")).select("transaction_id", "r.*")


TXN_TABLE = ("transaction_id string, product_id string, category string, quantity bigint, price bigint, "
             "amount bigint, path string, offset bigint, loaded_at timestamp")


def transaction_upsert_run(spark: SparkSession, lines_path: str, store: str,
                           max_files: int | None = None) -> bool:
    """Merge the accepted lines of new files into the table keyed by transaction id.

    The latest line by ``(loaded_at, path, offset)`` wins, so merging the
    same lines again, in any order or batching, changes nothing.
    """
    lines = spark.read.parquet(lines_path).select("path", "offset", "line", "loaded_at")

    def increments(pending: DataFrame) -> DataFrame:
        parsed = parse_txn_lines(pending).where(F.col("status") == ACCEPTED)
        return distinct_lines(parsed.select("transaction_id", "product_id", "category", "quantity", "price",
                                            "amount", "path", "offset", "loaded_at"))

    return run_once(spark, lines, store, latest_per_transaction, TXN_TABLE, {"increments": increments}, max_files)


def transaction_upsert_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = run_until_done(spark, "transaction-upsert", transaction_upsert_run, f"{tables_dir}/txn_lines.parquet")
    return stored_table(spark, store, latest_per_transaction, TXN_TABLE).drop("loaded_at")

