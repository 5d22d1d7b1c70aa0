"""Exact deduplication against snapshots; the texts are made up for the tests."""

import numpy as np

from tally.llm import exact_dedup


def test_filter_finds_all_keys_and_few_others():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 20_000):
        keys = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64))
        fuse = exact_dedup.build_filter(keys)
        assert exact_dedup.may_contain(keys, *fuse).all()
        others = rng.integers(2 ** 63, 2 ** 64 - 1, 20_000, dtype=np.uint64)
        assert exact_dedup.may_contain(others, *fuse).mean() < 0.02


def test_groups_with_odd_rows(spark):
    rows = [(1, "Same Text", 0), (2, "same text", 1), (3, "sàme", 2), (4, "SÀME", 3), (5, None, 4), (6, "", 5),
            (7, "x" * 300_000, 6), (8, "X" * 300_000, 7), (9, "alone", 8), (9, "alone", 8), (None, "alone", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    found = exact_dedup.deduplicate(docs).collect()
    assert len(found) == len(rows)
    groups = {(row["id"], row["keep_id"], row["group_size"]) for row in found}
    assert groups == {(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 1), (5, 6, 2), (6, 6, 2), (7, 8, 2), (8, 8, 2),
                      (9, 9, 3), (None, 9, 3)}


def test_snapshot_holds_each_text_once_when_ids_are_missing(spark, scratch):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(50)], "doc_id long, text string")
    hashed = exact_dedup.with_digests(docs)
    exact_dedup.write_snapshot(hashed.select("id", "text"), hashed.select("id", "digest", "size"), scratch + "/snapshot")
    assert spark.read.parquet(scratch + "/snapshot/texts").count() == 50


def test_texts_are_hashed_once_to_find_them(spark, scratch):
    spark.createDataFrame([(i, f"text {i}") for i in range(9)], "id long, text string").write.parquet(f"{scratch}/texts")
    docs = spark.read.parquet(f"{scratch}/texts")
    rows = spark.createDataFrame([(1, b"a")], "id long, digest binary")
    plan = exact_dedup._texts_of(docs, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_empty_table(spark):
    assert exact_dedup.deduplicate(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_matches_sql(spark, sf001):
    from tests.conftest import assert_same_rows, duckdb_rows

    expected = duckdb_rows(sf001, exact_dedup.DUPLICATE_DOCUMENTS_SQL, ["documents"])
    assert_same_rows(exact_dedup.duplicate_documents(spark, sf001).collect(), expected)
