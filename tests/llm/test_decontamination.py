"""Benchmark search against a scan of all pairs; items and documents are made up for the tests."""

import gc
import random
import weakref

from tally.llm import decontamination


def made_up():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    common = ["the", "of", "and"]
    text = lambda size: " ".join(rng.choice([word(), rng.choice(common)]) for _ in range(size))
    items = [(number, text(rng.randint(6, 40)), text(8)) for number in range(60)] + [(60, None, None), (61, "", "")]
    docs = [(number, text(rng.randint(0, 400))) for number in range(40)] + [(40, None)]
    docs += [(100 + number, f"{text(rng.randint(0, 90))} {items[number][1].upper()}. {items[number][2]} {text(50)}")
             for number in range(30)]
    return docs, items


def test_search_returns_all_items_above_the_bound():
    docs, items = made_up()
    index = decontamination.ItemIndex(items)
    for _, text in docs:
        words = set((text or "").lower().split())
        expected = {}
        for word in words & index.postings.keys():
            for item, weight in zip(index.postings[word].items, index.postings[word].weights):
                expected[item] = expected.get(item, 0) + weight
        for least in (0.2, 0.6):
            found = dict(index.search(words, least))
            assert found.keys() == {item for item, share in expected.items() if share >= least}


def test_finds_planted_items_only(spark):
    docs, items = made_up()
    docs = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, item int")
    items = spark.createDataFrame(items, "item_id long, text string, answer string")
    for answer in (None, "answer"):
        found = {(row["doc"], row["item"]) for row in decontamination.find_leaks(docs, items, answer_col=answer).collect()}
        assert found == {(100 + number, number) for number in range(30)}


def test_one_index_at_a_time(spark, monkeypatch):
    living, most = weakref.WeakSet(), []

    class Counted(decontamination.ItemIndex):
        def __init__(self, items):
            gc.collect()
            most.append(len(living))
            super().__init__(items)
            living.add(self)

    monkeypatch.setattr(decontamination, "ItemIndex", Counted)
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 1500)
    docs, items = made_up()
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string, answer string"))
    assert {(row["doc"], row["item"]) for row in found.collect()} == {(100 + number, number) for number in range(30)}
    assert len(most) > 3 and max(most) == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, items).count() == 0
    assert decontamination.find_leaks(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
