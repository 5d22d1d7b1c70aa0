"""Running totals over line tables read as a stream.

Shape of every job here:

1. ``readStream`` over the line table's Parquet files (any order, any batching);
2. ``dropDuplicates(["path", "offset"])``: a repeated line arriving later is
   dropped. Its state lives in the checkpoint, so a restart neither loses
   nor repeats a line. No watermark bounds it (files can arrive
   in any order, and a watermark would silently drop late ones);
3. the line parser, then ``foreachBatch``. Each micro-batch writes its
   per-key increments (and its quarantined lines) to a partition named
   after the epoch. A replayed epoch rewrites the same partition, so output
   is exactly once even when a run stops between writes;
4. the result table is the sum of increments per key (``running_totals``):
   the newest folded snapshot plus the epochs after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.keyed import wide_sum
from tally.operators.records import ACCEPTED, HEADER, parse_sales_lines, parse_txn_lines
from tally.operators.text import explode_tokens
from tally.plans.transactions import PARSED_TXNS_SQL
from tally.streaming.store import new_store

TXN_QUARANTINE = ["bad_quantity", "bad_price", "amount_overflow"]


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders; a table stored as one file is watched through a one-file glob."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A line table (``path, offset, line, ...``) as a deduplicated stream.

    Every ``(path, offset)`` ever seen stays in the dedupe state, which is
    exact whatever order the files arrive in.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(_stream_path(spark, path))
    return lines.dropDuplicates(["path", "offset"])


def _write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(folder))


# --- epoch logs with folded snapshots ----------------------------------------------
# A log ``store/name`` has one partition per epoch. Every ``SNAPSHOT_EVERY`` epochs it is
# folded (``fold``: e.g. sum per key) into ``store/name_snapshots/upto=N``; readers combine
# the newest complete snapshot with the epochs after it, so what a micro-batch reads stays
# bounded instead of growing with the number of epochs.

SNAPSHOT_EVERY = 16


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_snapshot(spark: SparkSession, store: str, name: str, before: int | None = None) -> int | None:
    """Epoch folded into the newest complete snapshot (below ``before`` when given)."""
    root, fs = _hadoop_fs(spark, f"{store}/{name}_snapshots")
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        label = status.getPath().getName()
        if not label.startswith("upto="):
            continue
        upto = int(label[len("upto="):])
        complete = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if complete and (before is None or upto < before) and (best is None or upto > best):
            best = upto
    return best


def read_epochs(spark: SparkSession, store: str, name: str, after: int | None = None,
                before: int | None = None) -> DataFrame | None:
    """Rows of the log's epochs in a range, with their ``epoch``; None when there are none.

    Only the folders of those epochs are opened, however many older ones there are.
    """
    root, fs = _hadoop_fs(spark, f"{store}/{name}")
    if not fs.exists(root):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    epochs = sorted(int(label[len("epoch="):]) for label in names if label.startswith("epoch="))
    paths = [f"{store}/{name}/epoch={epoch}" for epoch in epochs
             if (after is None or epoch > after) and (before is None or epoch < before)]
    return spark.read.option("basePath", f"{store}/{name}").parquet(*paths) if paths else None


def with_types(df: DataFrame, schema: str) -> DataFrame:
    """The columns of ``schema`` with its types; a sum that does not fit its type fails."""
    fields = df.sparkSession.createDataFrame([], schema).schema
    return df.select(*[F.col(field.name).cast(field.dataType) for field in fields])


def read_log(spark: SparkSession, store: str, name: str, fold: Callable[[DataFrame], DataFrame],
             before: int | None = None) -> DataFrame | None:
    """Folded log: the newest snapshot plus the epochs after it (and before ``before``)."""
    upto = latest_snapshot(spark, store, name, before)
    log = read_epochs(spark, store, name, after=upto, before=before)
    log = log.drop("epoch") if log is not None else None
    snap = spark.read.parquet(f"{store}/{name}_snapshots/upto={upto}") if upto is not None else None
    parts = [p for p in (snap, log) if p is not None]
    if not parts:
        return None
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return fold(both)


def maybe_snapshot(spark: SparkSession, store: str, name: str, epoch: int,
                   fold: Callable[[DataFrame], DataFrame]) -> None:
    """Fold the log up to ``epoch`` into a snapshot once enough epochs have accumulated."""
    last = latest_snapshot(spark, store, name)
    if epoch - (last if last is not None else -1) < SNAPSHOT_EVERY:
        return
    folded = read_log(spark, store, name, fold, before=epoch + 1)
    if folded is not None:
        folded.write.mode("overwrite").parquet(f"{store}/{name}_snapshots/upto={epoch}")


def run_increments(lines: DataFrame, store: str,
                   outputs: dict[str, Callable[[DataFrame], DataFrame]],
                   keys: dict[str, list[str]] | None = None,
                   until_done: bool = True):
    """Start a stream whose micro-batches write each ``outputs[name](batch)`` to ``store/name``.

    Outputs listed in ``keys`` are increments summed per those keys; their
    logs are folded into snapshots as epochs accumulate. With ``until_done``
    the query processes everything available and stops (``availableNow``);
    otherwise it keeps running and the caller owns it.
    """
    keys = keys or {}

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        for name, fn in outputs.items():
            _write_epoch(fn(batch), f"{store}/{name}", epoch)
            if name in keys:
                maybe_snapshot(spark, store, name, epoch, summed(keys[name]))
        batch.unpersist()

    spark = lines.sparkSession
    writer = lines.writeStream.option("checkpointLocation", f"{store}/_checkpoint").foreachBatch(per_batch)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        query.awaitTermination()
    return query


def summed(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold increments: the sum of every other column per key."""
    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "epoch"]
        return rows.groupBy(*keys).agg(*[wide_sum(c).alias(c) for c in values])
    return fold


def running_totals(spark: SparkSession, store: str, name: str, keys: list[str], schema: str) -> DataFrame:
    """Current totals of an increment log: newest snapshot plus the epochs after it, summed per key."""
    totals = read_log(spark, store, name, summed(keys))
    return with_types(totals, schema) if totals is not None else spark.createDataFrame([], schema)


# --- word counts -------------------------------------------------------------------

def word_count_increments(batch: DataFrame) -> DataFrame:
    return explode_tokens(batch).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def run_word_count_stream(spark: SparkSession, lines_path: str, store: str, **opts) -> None:
    run_increments(stream_lines(spark, lines_path, **opts), store, {"counts": word_count_increments},
                   keys={"counts": ["word"]})


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over ``text_lines`` to the end and return the result table."""
    store = new_store(spark, "word-count-stream")
    run_word_count_stream(spark, f"{tables_dir}/text_lines.parquet", store)
    return running_totals(spark, store, "counts", ["word"], "word string, cnt bigint")


# --- sales and transactions --------------------------------------------------------

def quantity_increments(batch: DataFrame) -> DataFrame:
    parsed = parse_sales_lines(batch).where(F.col("status") == ACCEPTED)
    return parsed.groupBy("product_id").agg(wide_sum("quantity").alias("total_quantity"))


def sales_quarantine_rows(batch: DataFrame) -> DataFrame:
    return parse_sales_lines(batch).where(F.col("status") == "bad_quantity").select("path", "offset", "line")


def run_quantity_by_product_stream(spark: SparkSession, lines_path: str, store: str, **opts) -> None:
    run_increments(stream_lines(spark, lines_path, **opts), store,
                   {"quarantine": sales_quarantine_rows, "totals": quantity_increments},
                   keys={"totals": ["product_id"]})


def quantity_by_product_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "quantity-stream")
    run_quantity_by_product_stream(spark, f"{tables_dir}/sales_lines.parquet", store)
    return running_totals(spark, store, "totals", ["product_id"], "product_id string, total_quantity bigint")


def category_increments(batch: DataFrame) -> DataFrame:
    parsed = parse_txn_lines(batch).where(F.col("status") == ACCEPTED)
    return parsed.groupBy("category").agg(wide_sum("amount").alias("total_sales"))


def txn_quarantine_rows(batch: DataFrame) -> DataFrame:
    return parse_txn_lines(batch).where(F.col("status").isin(*TXN_QUARANTINE)).select(
        "path", "offset", "line", F.col("status").alias("reason"))


def run_sales_by_category_stream(spark: SparkSession, lines_path: str, store: str, **opts) -> None:
    run_increments(stream_lines(spark, lines_path, **opts), store,
                   {"quarantine": txn_quarantine_rows, "totals": category_increments},
                   keys={"totals": ["category"]})


def sales_by_category_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "category-stream")
    run_sales_by_category_stream(spark, f"{tables_dir}/txn_lines.parquet", store)
    return running_totals(spark, store, "totals", ["category"], "category string, total_sales bigint")


# --- day closing and hourly load monitor ---------------------------------------------

CLOSE_AFTER_DAYS = 3  # a business day closes two days after it ends


def _on_time(batch: DataFrame) -> DataFrame:
    close = F.unix_date("dt").cast("bigint") * F.lit(86_400_000_000) + F.lit(CLOSE_AFTER_DAYS * 86_400_000_000)
    return batch.withColumn("_on_time", F.unix_micros("loaded_at") < close)


def daily_increments(batch: DataFrame) -> DataFrame:
    accepted = _on_time(parse_txn_lines(batch)).where((F.col("status") == ACCEPTED) & F.col("_on_time"))
    return accepted.groupBy("dt", "category").agg(
        wide_sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("lines"))


def late_rows(batch: DataFrame) -> DataFrame:
    late = _on_time(parse_txn_lines(batch)).where((F.col("status") == ACCEPTED) & ~F.col("_on_time"))
    return late.select("path", "offset", "dt", "loaded_at", "category", "amount")


def _day_close(dt_col: str = "dt") -> Column:
    return F.unix_date(dt_col).cast("bigint") * F.lit(86_400_000_000) + F.lit(CLOSE_AFTER_DAYS * 86_400_000_000)


def _daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt", "category").agg(wide_sum("total_sales").alias("total_sales"),
                                              wide_sum("lines").alias("lines"))


def _latest_seen(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("latest").alias("latest"))


def run_daily_sales_stream(spark: SparkSession, lines_path: str, store: str, **opts) -> None:
    """On-time sales per day and category, late lines to a side output, closed days emitted.

    Each micro-batch records the latest load time it saw (``seen``). A day
    closes when that horizon passes 00:00 UTC of the day plus three days;
    the batch that closes a day writes the day's totals to ``closed``, and
    a later batch that still adds on-time lines to a closed day (the stream
    may arrive in any order) writes the corrected totals again. The
    newest emission per ``(dt, category)`` is the day's row.
    """
    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        _write_epoch(late_rows(batch), f"{store}/late", epoch)
        _write_epoch(daily_increments(batch), f"{store}/daily", epoch)
        _write_epoch(batch.agg(F.max("loaded_at").alias("latest")).where(F.col("latest").isNotNull()),
                     f"{store}/seen", epoch)
        before = read_log(spark, store, "seen", _latest_seen, before=epoch)
        now = read_log(spark, store, "seen", _latest_seen, before=epoch + 1)
        totals = read_log(spark, store, "daily", _daily_totals, before=epoch + 1)
        if now is not None and totals is not None:
            horizons = now.select(F.unix_micros("latest").alias("now")).join(
                (before if before is not None else spark.createDataFrame([(None,)], "latest timestamp"))
                .select(F.unix_micros("latest").alias("before")), how="inner")
            changed = daily_increments(batch).select("dt", "category", F.lit(True).alias("changed"))
            totals = totals.join(changed, ["dt", "category"], "left")
            closing = totals.join(F.broadcast(horizons), how="inner").where(
                (_day_close() <= F.col("now"))
                & (F.col("changed").isNotNull() | F.col("before").isNull() | (_day_close() > F.col("before"))))
            _write_epoch(closing.select("dt", "category", "total_sales", "lines"), f"{store}/closed", epoch)
        maybe_snapshot(spark, store, "daily", epoch, _daily_totals)
        maybe_snapshot(spark, store, "seen", epoch, _latest_seen)
        batch.unpersist()

    stream = stream_lines(spark, lines_path, **opts)
    query = (stream.writeStream.option("checkpointLocation", f"{store}/_checkpoint")
             .foreachBatch(per_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def closed_days(spark: SparkSession, store: str) -> DataFrame:
    """The emitted rows of closed days: the newest emission per ``(dt, category)``."""
    schema = "dt date, category string, total_sales bigint, lines bigint"
    closed = read_epochs(spark, store, "closed")
    if closed is None:
        return spark.createDataFrame([], schema)
    newest = closed.groupBy("dt", "category").agg(
        F.max_by(F.struct("total_sales", "lines"), "epoch").alias("r"))
    return with_types(newest.select("dt", "category", "r.total_sales", "r.lines"), schema)


def daily_sales_by_category_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time sales per day and category after the whole stream has arrived."""
    store = new_store(spark, "daily-stream")
    run_daily_sales_stream(spark, f"{tables_dir}/txn_lines.parquet", store)
    return running_totals(spark, store, "daily", ["dt", "category"],
                          "dt date, category string, total_sales bigint, lines bigint")


def utc_hour(ts: str) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def monitor_increments(batch: DataFrame) -> DataFrame:
    parsed = parse_txn_lines(batch).where(F.col("status") != HEADER)
    hour = utc_hour("loaded_at")
    accepted = F.col("status") == ACCEPTED
    return parsed.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.coalesce(wide_sum(F.when(accepted, F.col("amount"))), F.lit(0)).alias("amount"),
    )


def run_txn_load_monitor_stream(spark: SparkSession, lines_path: str, store: str, **opts) -> None:
    run_increments(stream_lines(spark, lines_path, **opts), store, {"hours": monitor_increments},
                   keys={"hours": ["window_start"]})


def txn_load_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "load-monitor-stream")
    run_txn_load_monitor_stream(spark, f"{tables_dir}/txn_lines.parquet", store)
    return running_totals(spark, store, "hours", ["window_start"],
                          "window_start timestamp, lines bigint, accepted bigint, rejected bigint, amount bigint")


# --- reference SQL (DuckDB): the final state of the streams, stated over the whole table ----

DAILY_SALES_BY_CATEGORY_STREAM_SQL = f"""
SELECT dt, category, CAST(sum(amount) AS BIGINT) AS total_sales, count(*) AS lines
FROM ({PARSED_TXNS_SQL})
WHERE status = 'accepted' AND epoch_us(loaded_at) < epoch_us(CAST(dt AS TIMESTAMP)) + 3 * 86400000000
GROUP BY dt, category
"""

TXN_LOAD_MONITOR_STREAM_SQL = f"""
SELECT to_timestamp((epoch_us(loaded_at) - epoch_us(loaded_at) % 3600000000) / 1000000) AS window_start,
       count(*) AS lines,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status <> 'accepted') AS rejected,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS amount
FROM ({PARSED_TXNS_SQL}) WHERE status <> 'header' GROUP BY 1
"""
