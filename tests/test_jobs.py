"""File-to-file jobs: sorted output, refusal of existing outputs, strict failures that write nothing,
quarantines and day-partitioned tables."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tally.plans import sales, text, transactions
from tests.helpers import LINE_SCHEMA, file_rows
from tests.test_sinks_and_files import _read_parts


def _table(spark, scratch, name, rows):
    path = os.path.join(scratch, name)
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(path)
    return path


def test_word_count_job_reads_text_files(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("red fish\nblue fish\nold boot\nred")
    with open(os.path.join(folder, "_ignored"), "w") as f:
        f.write("not counted")
    out = os.path.join(scratch, "out")
    text.word_count_job(spark, folder, out)
    assert _read_parts(out) == ["blue\t1", "boot\t1", "fish\t2", "old\t1", "red\t2"]


def test_strict_job_writes_nothing_on_a_bad_quantity(spark, scratch):
    lines = _table(spark, scratch, "sales", file_rows("s/a.csv", ["CustomerID,ProductID,Quantity", "C,P1,5", "C,P1,x"]))
    out = os.path.join(scratch, "out")
    with pytest.raises((CapturedException, PySparkException)):
        sales.quantity_by_product_job(spark, lines, out)
    assert not os.path.exists(out)


def test_checked_job_writes_quarantine_and_totals_and_refuses_existing_output(spark, scratch):
    lines = _table(spark, scratch, "txn", file_rows("t/a.csv", [
        "TransactionID,ProductID,Category,Quantity,Price", "T1,P1,Books,2,10", "T2,P1,Books,1,19.99"]))
    out, quarantine = os.path.join(scratch, "out"), os.path.join(scratch, "q")
    transactions.sales_by_category_checked_job(spark, lines, out, quarantine)
    assert _read_parts(out) == ["Books\t20"]
    assert [(r.line, r.reason) for r in spark.read.parquet(quarantine).collect()] == [("T2,P1,Books,1,19.99", "bad_price")]
    with pytest.raises(FileExistsError):
        transactions.sales_by_category_checked_job(spark, lines, out, os.path.join(scratch, "q2"))
    assert not os.path.exists(os.path.join(scratch, "q2"))


def test_daily_table_replaces_only_days_present(spark, scratch):
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    first = _table(spark, scratch, "s1", file_rows("s/1.csv", ["C,P1,1"], day1) + file_rows("s/2.csv", ["C,P1,2"], day2))
    out = os.path.join(scratch, "daily")
    sales.quantity_by_product_by_day_job(spark, first, out)
    again = _table(spark, scratch, "s2", file_rows("s/3.csv", ["C,P1,7"], day2))
    sales.quantity_by_product_by_day_job(spark, again, out)
    got = sorted((r.dt, r.product_id, r.total_quantity) for r in spark.read.parquet(out).collect())
    assert got == [(day1, "P1", 1), (day2, "P1", 7)]


def test_records_table_is_partitioned_by_day(spark, scratch):
    lines = _table(spark, scratch, "s", file_rows("s/a.csv", ["C,P1,1", "C,P2,2"], dt.date(2026, 2, 3)))
    out = os.path.join(scratch, "records")
    sales.sales_records_job(spark, lines, out)
    assert os.path.isdir(os.path.join(out, "dt=2026-02-03"))
    assert spark.read.parquet(out).count() == 2


def test_line_files_have_byte_offsets_and_days(spark, scratch):
    from tally.sources.files import read_line_files

    folder = os.path.join(scratch, "sales", "dt=2026-01-07")
    os.makedirs(folder)
    data = "﻿CustomerID,ProductID,Quantity\r\nC1,P1,5\rC2,é,3\n\nC3,P1,2".encode("utf-8")
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write(data)
    rows = sorted((r.offset, r.line, r.dt) for r in read_line_files(spark, os.path.join(scratch, "sales")).collect())
    day = dt.date(2026, 1, 7)
    assert rows == [(0, "CustomerID,ProductID,Quantity", day), (34, "C1,P1,5", day), (42, "C2,é,3", day),
                    (50, "", day), (51, "C3,P1,2", day)]
    # The byte offsets point at the lines in the file.
    for offset, line, _ in rows[1:]:
        assert data[offset:offset + len(line.encode())].decode() == line


def test_command_line_runs_a_job_on_text_files(spark, scratch):
    from tally.__main__ import main

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "sales.txt"), "w") as f:
        f.write("CustomerID,ProductID,Quantity\nK1,P9,6\nK2,P5,2\nK1,P9,1\n")
    out = os.path.join(scratch, "out")
    assert main(["quantity-by-product", "--text", folder, out]) == 0
    assert _read_parts(out) == ["P5\t2", "P9\t7"]


def test_command_line_incremental_job_continues_from_its_store(spark, scratch):
    from tally.__main__ import main
    from tally.streaming import incremental

    lines = _table(spark, scratch, "txt", file_rows("c/a.txt", ["a b", "b"]) + file_rows("c/b.txt", ["b c"]))
    store = os.path.join(scratch, "store")
    assert main(["word-count-incremental", lines, store]) == 0
    assert main(["word-count-incremental", lines, store]) == 0  # nothing new: no change
    got = incremental.stored_table(spark, store, incremental.sum_fold("word", "cnt"), incremental.WORD_TABLE)
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("b", 3), ("c", 1)]


def test_two_input_word_count_job_sums_both_inputs(spark, scratch):
    from tally.__main__ import main

    first, second = os.path.join(scratch, "in1"), os.path.join(scratch, "in2")
    os.makedirs(first)
    os.makedirs(second)
    with open(os.path.join(first, "a.txt"), "w") as f:
        f.write("red fish\nblue fish\nred\n")
    with open(os.path.join(second, "b.txt"), "w") as f:
        f.write("red boat\nfish stew\nred")
    out = os.path.join(scratch, "out")
    assert main(["word-count-two-inputs", first, second, out]) == 0
    assert _read_parts(out) == ["blue\t1", "boat\t1", "fish\t3", "red\t4", "stew\t1"]


def test_the_same_input_listed_twice_is_read_twice(spark, scratch):
    from pyspark.sql import functions as F

    from tally.operators.text import explode_tokens
    from tally.sources.files import read_inputs

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("x y\nx\n")
    both = read_inputs(spark, [(folder, explode_tokens), (folder, explode_tokens)])
    got = sorted((r.source, r.word, r.n) for r in both.groupBy("source", "word").agg(F.count("*").alias("n")).collect())
    assert got == [(0, "x", 2), (0, "y", 1), (1, "x", 2), (1, "y", 1)]


def test_word_count_job_reads_nested_day_folders(spark, scratch):
    for day, text_ in (("dt=2026-01-01", "a b\n"), ("dt=2026-01-02", "b c\n")):
        folder = os.path.join(scratch, "corpus", day)
        os.makedirs(folder)
        with open(os.path.join(folder, "p0.txt"), "w") as f:
            f.write(text_)
        with open(os.path.join(folder, "_SUCCESS"), "w") as f:
            f.write("")
    out = os.path.join(scratch, "out")
    text.word_count_job(spark, os.path.join(scratch, "corpus"), out)
    assert _read_parts(out) == ["a\t1", "b\t2", "c\t1"]


def test_matrix_jobs_multiply_text_files(spark, scratch):
    from tally.__main__ import main

    for name, text_ in (("a", "0,0,2\n0,1,3\n1,1,-1\n"), ("b", "0,0,4\n1,0,5\n1,1,1\n")):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "m.txt"), "w") as f:
            f.write(text_)
    a, b, out = (os.path.join(scratch, name) for name in ("a", "b", "out"))
    assert main(["matrix-multiply", "--text", a, b, out]) == 0
    assert _read_parts(out) == ["0,0\t23.0", "0,1\t3.0", "1,0\t-5.0", "1,1\t-1.0"]
