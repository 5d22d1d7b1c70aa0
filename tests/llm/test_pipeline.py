"""Stages of the corpus pipeline on rows with null and repeated ids; the texts are made up for the tests."""

import corpus_pipeline

LONG = " ".join(f"w{i}" for i in range(40))


def kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, digest string")
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    return sorted(((row["doc_id"], row["text"]) for row in left.collect()), key=repr)


def test_exact_copies_are_found_by_text(spark):
    rows = [(7, "a"), (7, "b"), (9, "a"), (None, "c"), (None, "d"), (None, "d"), (None, "b"), (5, "e"), (5, "e"), (None, None)]
    assert kept(corpus_pipeline.remove_copies, spark, rows) == sorted(
        [(9, "a"), (7, "b"), (None, "c"), (None, "d"), (5, "e"), (None, None)], key=repr)


def test_near_copies_are_found_by_text(spark):
    rows = [(7, LONG), (7, "other"), (None, LONG + " end"), (None, "alone"), (None, None), (8, LONG + " x"), (8, "more")]
    assert kept(corpus_pipeline.remove_near_copies, spark, rows) == sorted(
        [(7, LONG), (7, "other"), (None, "alone"), (None, None), (8, "more")], key=repr)


def test_only_rows_with_test_items_are_dropped(spark, scratch):
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"so {LONG} end"), (None, "clean"), (None, None), (7, LONG), (7, "also clean")]
    assert kept(corpus_pipeline.remove_test_items, spark, rows, scratch) == sorted(
        [(None, "clean"), (None, None), (7, "also clean")], key=repr)
