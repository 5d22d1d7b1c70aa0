"""Command line: ``python -m tally JOB [--text] INPUT... OUTPUT [QUARANTINE]``.

Restartable jobs take ``INPUT STORE`` instead: the store folder keeps their
checkpoint, ledger and result tables, and each call continues from it.

Line-table inputs are Parquet line tables (``path, offset, line, ...``);
with ``--text`` they are folders of plain text files instead (hidden names
skipped, ``.gz`` decoded, byte offsets computed). Word counts always read
text files. Outputs must not exist.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tally.plans import files, matrix, sales, text, transactions
from tally.streaming import incremental, running
from tally.streaming.matrix import run_matrix_stream

# Jobs over line tables: they take the --text flag.
LINE_JOBS = {
    "quantity-by-product": sales.quantity_by_product_job,
    "quantity-by-product-checked": sales.quantity_by_product_checked_job,
    "sales-records": sales.sales_records_job,
    "quantity-by-product-by-day": sales.quantity_by_product_by_day_job,
    "sales-by-category": transactions.sales_by_category_job,
    "sales-by-category-checked": transactions.sales_by_category_checked_job,
    "txn-records": transactions.txn_records_job,
    "daily-sales-by-category": transactions.daily_sales_by_category_job,
    "matrix-multiply": matrix.matrix_multiply_job,
    "matrix-multiply-any-size": matrix.matrix_multiply_any_size_job,
    "matrix-multiply-checked": matrix.matrix_multiply_checked_job,
}

# Jobs over folders of text files.
TEXT_JOBS = {
    "word-count": text.word_count_job,
    "word-count-split": text.word_count_split_job,
    "word-count-two-inputs": text.word_count_two_inputs_job,
    "word-count-files": files.word_count_files_job,
}


# Restartable jobs: INPUT STORE. Each call processes what has landed since the last one
# (streams: everything available, then stop; incremental: every file not yet finished).
STATE_JOBS = {
    "word-count-incremental": incremental.word_count_run,
    "quantity-by-product-incremental": incremental.quantity_run,
    "sales-by-category-incremental": incremental.category_run,
    "transaction-upsert": incremental.transaction_upsert_run,
    "word-count-stream": running.run_word_count_stream,
    "quantity-by-product-stream": running.run_quantity_by_product_stream,
    "sales-by-category-stream": running.run_sales_by_category_stream,
    "daily-sales-by-category-stream": running.run_daily_sales_stream,
    "txn-load-monitor-stream": running.run_txn_load_monitor_stream,
}


def _matrix_stream(spark: SparkSession, a_path: str, b_path: str, store: str) -> None:
    """``matrix-multiply-stream A_LINES B_LINES STORE``: B is read whole and clipped."""
    from tally.operators.matrix import clean_cells
    from tally.operators.records import MATRIX_SIZE, parse_matrix_lines

    b = clean_cells(parse_matrix_lines(spark.read.parquet(b_path), max_rows=MATRIX_SIZE))
    run_matrix_stream(spark, a_path, b, store)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally")
    parser.add_argument("job", choices=sorted({**LINE_JOBS, **TEXT_JOBS, **STATE_JOBS, "matrix-multiply-stream": 0}))
    parser.add_argument("--text", action="store_true", help="line-table inputs are folders of text files")
    parser.add_argument("paths", nargs="+", help="input locations, then output location(s)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tally {args.job}").getOrCreate()
    if args.job in LINE_JOBS:
        LINE_JOBS[args.job](spark, *args.paths, text_files=args.text)
    elif args.job in TEXT_JOBS:
        TEXT_JOBS[args.job](spark, *args.paths)
    elif args.job == "matrix-multiply-stream":
        _matrix_stream(spark, *args.paths)
    else:
        STATE_JOBS[args.job](spark, *args.paths)
    return 0


if __name__ == "__main__":
    sys.exit(main())
