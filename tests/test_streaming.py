"""Streams and incremental jobs: restarts, late copies and stopped runs leave exact totals."""

import os

import pytest
from pyspark.sql import functions as F

from tally.operators.text import count_line_tokens
from tally.streaming import incremental, running
from tests.helpers import LINE_SCHEMA, file_rows, write_table


def _lines(i):
    return file_rows(f"corpus/f{i}.txt", [f"w{i} common x", "", "  indented common", f"common w{i}"])


def _write_part(spark, folder, rows, name):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _flat(spark, folder):
    return spark.read.parquet(os.path.join(folder, "*"))


@pytest.mark.parametrize("fold_every", [16, 1])
def test_word_count_stream_resumes_and_drops_late_copies(spark, scratch, monkeypatch, fold_every):
    monkeypatch.setattr(running, "SNAPSHOT_EVERY", fold_every)
    source, store = os.path.join(scratch, "src"), os.path.join(scratch, "store")
    _write_part(spark, source, _lines(0), "p0")
    _write_part(spark, source, _lines(1), "p1")
    stream = running.stream_lines(spark, os.path.join(source, "*"), max_files_per_trigger=1)
    running.run_increments(stream, store, {"counts": running.word_count_increments}, keys={"counts": ["word"]})
    # New files land, one repeating an already counted line (a loader retry).
    _write_part(spark, source, _lines(2) + _lines(0)[:1], "p2")
    stream = running.stream_lines(spark, os.path.join(source, "*"), max_files_per_trigger=1)
    running.run_increments(stream, store, {"counts": running.word_count_increments}, keys={"counts": ["word"]})
    got = running.running_totals(spark, store, "counts", ["word"], "word string, cnt bigint")
    want = count_line_tokens(_flat(spark, source))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("fold_every", [8, 1])
def test_incremental_run_stopped_midway_leaves_no_partial_counts(spark, scratch, monkeypatch, fold_every):
    monkeypatch.setattr(incremental, "SNAPSHOT_EVERY", fold_every)
    source, store = os.path.join(scratch, "src"), os.path.join(scratch, "store")
    _write_part(spark, source, _lines(0) + _lines(1) + _lines(2) + _lines(3), "all")
    path = os.path.join(source, "all")
    assert incremental.word_count_run(spark, path, store, max_files=1)

    original = incremental.run_once

    def stopped(spark, lines, store, fold, schema, outputs, max_files=None):
        def fail(pending):
            raise RuntimeError("stopped")  # made up for the test: a run killed before it commits
        # The increments are written, then the run dies before its ledger entry.
        return original(spark, lines, store, fold, schema, {**outputs, "zz_stop": fail}, max_files)

    monkeypatch.setattr(incremental, "run_once", stopped)
    with pytest.raises(RuntimeError):
        incremental.word_count_run(spark, path, store, max_files=1)
    monkeypatch.setattr(incremental, "run_once", original)
    while incremental.word_count_run(spark, path, store, max_files=1):
        pass
    assert not incremental.word_count_run(spark, path, store)  # nothing new: no change
    got = incremental.stored_table(spark, store, incremental.sum_fold("word", "cnt"), incremental.WORD_TABLE)
    want = count_line_tokens(spark.read.parquet(path))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("fold_every", [16, 1])
def test_daily_stream_closes_days_and_sets_late_lines_aside(spark, scratch, monkeypatch, fold_every):
    monkeypatch.setattr(running, "SNAPSHOT_EVERY", fold_every)
    import datetime as dt

    source, store = os.path.join(scratch, "txn"), os.path.join(scratch, "store")
    files = [
        ("t/1.csv", "T1,P1,Books,1,10", dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 12)),
        ("t/2.csv", "T2,P1,Books,1,20", dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 12)),
        ("t/3.csv", "T3,P1,Books,1,30", dt.date(2026, 1, 3), dt.datetime(2026, 1, 4, 6)),   # closes Jan 1
        ("t/4.csv", "T4,P1,Books,1,40", dt.date(2026, 1, 1), dt.datetime(2026, 1, 5, 0)),   # late; closes Jan 2
    ]
    for i, (path, line, day, loaded) in enumerate(files):
        _write_part(spark, source, file_rows(path, [line], day, loaded), f"p{i}")
    running.run_daily_sales_stream(spark, os.path.join(source, "*"), store, max_files_per_trigger=1)
    closed = sorted((r.dt.day, r.total_sales) for r in running.closed_days(spark, store).collect())
    assert closed == [(1, 10), (2, 20)]
    final = sorted((r.dt.day, r.total_sales) for r in running.running_totals(
        spark, store, "daily", ["dt", "category"], "dt date, category string, total_sales bigint, lines bigint").collect())
    assert final == [(1, 10), (2, 20), (3, 30)]
    assert [r.amount for r in spark.read.parquet(f"{store}/late").collect()] == [40]


def test_stream_batch_dying_midway_is_replayed_exactly_once(spark, scratch):
    from pyspark.errors import StreamingQueryException

    source, store = os.path.join(scratch, "src"), os.path.join(scratch, "store")
    _write_part(spark, source, _lines(0), "p0")
    _write_part(spark, source, _lines(1), "p1")
    calls = {"n": 0}

    def quarantine_then_die(batch):
        calls["n"] += 1
        if calls["n"] == 2:
            # Made up for the test: the process dies after the batch's first output was written.
            raise RuntimeError("lost")
        return batch.select("path", "offset").limit(0)

    outputs = {"counts": running.word_count_increments, "zz_side": quarantine_then_die}
    stream = running.stream_lines(spark, os.path.join(source, "*"), max_files_per_trigger=1)
    with pytest.raises((StreamingQueryException, RuntimeError)):
        running.run_increments(stream, store, outputs, keys={"counts": ["word"]})
    # Restart from the checkpoint: the failed epoch is replayed and rewrites its partition.
    stream = running.stream_lines(spark, os.path.join(source, "*"), max_files_per_trigger=1)
    running.run_increments(stream, store, outputs, keys={"counts": ["word"]})
    got = running.running_totals(spark, store, "counts", ["word"], "word string, cnt bigint")
    want = count_line_tokens(_flat(spark, source))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_matrix_stream_keeps_small_values_that_replace_large_ones(spark, scratch):
    from tally.streaming.matrix import current_product, run_matrix_stream

    source, store = os.path.join(scratch, "a"), os.path.join(scratch, "store")
    b = spark.createDataFrame([(0, 0, 1.0)], "row int, col int, v double")
    for name, line in (("m1", "1,0,1e17"), ("m2", "1,0,1"), ("m3", "2,0,3"), ("m4", "2,0,0")):
        _write_part(spark, source, file_rows(f"mats/a/{name}.txt", [line]), name)
        run_matrix_stream(spark, os.path.join(source, "*"), b, store)
    assert [tuple(r) for r in current_product(spark, store).collect()] == [(1, 0, 1.0)]


def test_run_with_an_unfinished_mark_is_not_counted(spark, scratch):
    source, store = os.path.join(scratch, "src"), os.path.join(scratch, "store")
    _write_part(spark, source, _lines(0) + _lines(1), "all")
    path = os.path.join(source, "all")
    assert incremental.word_count_run(spark, path, store, max_files=1)
    assert incremental.word_count_run(spark, path, store, max_files=1)
    last = incremental.committed_runs(spark, store)[-1]
    os.remove(os.path.join(store, "commits", f"run={last}", "_SUCCESS"))  # as if the run had died while marking
    assert incremental.word_count_run(spark, path, store)
    got = incremental.stored_table(spark, store, incremental.sum_fold("word", "cnt"), incremental.WORD_TABLE)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, count_line_tokens(spark.read.parquet(path)).collect()))


def test_sales_jobs_continue_after_a_restart(spark, scratch):
    source, store, upserts = (os.path.join(scratch, name) for name in ("src", "store", "upserts"))
    most = 2 ** 63 - 1
    parts = [[f"T1,P1,Tools,1,{most}", "T2,P1,Toys,2,4"], [f"T3,P1,Tools,1,{most}"], [f"T4,P1,Tools,-2,{most // 2}", "T2,P9,Toys,1,7"],
             [f"T5,P1,Tools,-1,{most}", "bad,P1,Toys,x,1"]]
    for i, lines in enumerate(parts):
        _write_part(spark, source, file_rows(f"t/{i}.csv", lines), f"p{i}")
        path = os.path.join(source, "*")
        running.run_sales_by_category_stream(spark, path, store)
        assert incremental.transaction_upsert_run(spark, path, upserts)
    totals = running.running_totals(spark, store, "totals", ["category"], "category string, total_sales bigint")
    assert sorted(map(tuple, totals.collect())) == [("Tools", 1), ("Toys", 15)]
    table = incremental.stored_table(spark, upserts, incremental.latest_per_transaction, incremental.TXN_TABLE)
    assert {r.transaction_id: (r.product_id, r.amount) for r in table.collect()}["T2"] == ("P9", 7)


def test_files_without_a_load_time_are_counted(spark, scratch):
    rows = (file_rows("a.txt", ["one two"], loaded=None) + file_rows("b.txt", ["two"], loaded=None)
            + file_rows("c.txt", ["two three"]))
    write_table(spark, scratch, "text_lines", rows)
    for files in (1, 2, None):
        store = f"{scratch}/store-{files}"
        while incremental.word_count_run(spark, f"{scratch}/text_lines.parquet", store, max_files=files):
            pass
        got = incremental.stored_table(spark, store, incremental.sum_fold("word", "cnt"), incremental.WORD_TABLE)
        assert {row["word"]: row["cnt"] for row in got.collect()} == {"one": 1, "two": 3, "three": 1}


def test_matrix_rows_are_joined_only_after_one_was_replaced(spark):
    from tally.streaming.matrix import _newest_rows

    schema = "row int, col int, v double, version bigint"
    rows = [(1, None, None, 0), (1, 2, 3.0, 0), (4, None, None, 0), (4, 0, 1.0, 0)]
    first = _newest_rows(spark.createDataFrame(rows, schema))
    assert "Join" not in first._jdf.queryExecution().executedPlan().toString() and first.count() == 4
    later = _newest_rows(spark.createDataFrame([*rows, (1, None, None, 1), (1, 7, 5.0, 1)], schema))
    assert {tuple(row) for row in later.where("v is not null").select("row", "col", "v", "version").collect()} == {(1, 7, 5.0, 1), (4, 0, 1.0, 0)}
