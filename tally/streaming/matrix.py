"""Keep ``A x B`` current while A's cell lines stream in; B is read whole and fixed.

Per micro-batch (epoch N):

1. parse the new A lines; malformed ones go to ``quarantine/epoch=N``;
2. store the batch's cells in ``cells/epoch=N``. Of all lines for a coordinate the
   one with the greatest ``(path, offset)`` counts, so a later line replaces a stored cell;
3. multiply every row that the batch touches anew, from its current cells and the
   broadcast B (at most 10^6 cells), and store it in ``products/epoch=N``. A row
   without cells is marked by a null column.

The newest version of each row is the result, so no difference of large numbers is ever
summed. A replayed epoch rewrites the same output. Both logs are folded into snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.matrix import by_row, multiply
from tally.operators.records import ACCEPTED, parse_matrix_lines
from tally.plans.matrix import MALFORMED, cells_b
from tally.streaming.running import _write_epoch, maybe_snapshot, read_log, stream_lines
from tally.streaming.store import new_store

# Each row has up to 1000 sums, which a task keeps in memory.
ROWS_PER_TASK = 500


def _winners(rows: DataFrame) -> DataFrame:
    """One stored cell per coordinate: the line with the greatest ``(path, offset)``."""
    best = rows.groupBy("row", "col").agg(F.max_by(F.struct("v", "path", "offset"), F.struct("path", "offset")).alias("w"))
    return best.select("row", "col", "w.v", "w.path", "w.offset")


def _newest_rows(rows: DataFrame) -> DataFrame:
    """The result rows of the newest version of each row of A.

    Every version has one mark, so versions are compared without their cells. While none has been
    replaced, nothing is moved.
    """
    marks = rows.where(F.col("col").isNull())
    newest = marks.groupBy("row").agg(F.max("version").alias("version"), F.count(F.lit(1)).alias("versions"))
    if newest.where("versions > 1").isEmpty():
        return rows
    return rows.join(newest, ["row", "version"], "left_semi")


def run_matrix_stream(spark: SparkSession, a_path: str, b: DataFrame, store: str, **opts) -> None:
    b = b.cache()

    def per_batch(batch: DataFrame, epoch: int) -> None:
        parsed = parse_matrix_lines(batch).persist()
        _write_epoch(parsed.where(F.col("status").isin(*MALFORMED)).select(
            "path", "offset", "line", F.col("status").alias("reason")), f"{store}/quarantine", epoch)
        fresh = parsed.where(F.col("status") == ACCEPTED).select("row", "col", "v", "path", "offset")
        touched = fresh.select("row").distinct()
        _write_epoch(fresh, f"{store}/cells", epoch)
        cells = read_log(spark, store, "cells", _winners, before=epoch + 1)
        if cells is not None:
            current = cells.join(touched, "row", "left_semi").select("row", "col", "v")
            product = multiply(by_row(current, -(-touched.count() // ROWS_PER_TASK)), b, right_is_bounded=True)
            marks = touched.select("row", F.lit(None).cast("int").alias("col"), F.lit(None).cast("double").alias("v"))
            rows = product.select("row", "col", "v").union(marks).withColumn("version", F.lit(epoch).cast("bigint"))
            _write_epoch(rows, f"{store}/products", epoch)
        maybe_snapshot(spark, store, "cells", epoch, _winners)
        maybe_snapshot(spark, store, "products", epoch, _newest_rows)
        parsed.unpersist()

    stream = stream_lines(spark, a_path, **opts)
    query = (stream.writeStream.option("checkpointLocation", f"{store}/_checkpoint")
             .foreachBatch(per_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def current_product(spark: SparkSession, store: str) -> DataFrame:
    rows = read_log(spark, store, "products", _newest_rows)
    if rows is None:
        return spark.createDataFrame([], "i int, j int, v double")
    return rows.where(F.col("v").isNotNull()).select(F.col("row").alias("i"), F.col("col").alias("j"), "v")


def matrix_multiply_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "matrix-stream")
    run_matrix_stream(spark, f"{tables_dir}/mat_a_lines.parquet", cells_b(spark, tables_dir), store)
    return current_product(spark, store)

