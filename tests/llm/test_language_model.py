"""The language model against plain counts; the texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tally.llm import language_model


def test_counts_base_and_probability(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    rng = random.Random(2)
    texts = {number: " ".join(rng.choices(["Red", "green", "blue", "çyan", f"w{number}"], k=rng.randint(1, 40)))
             for number in range(200)} | {200: None, 201: "", 202: "never seen"}
    docs = spark.createDataFrame([(number, text, 1) for number, text in texts.items()], "doc_id long, text string, score int")
    scores, total = language_model.score_texts(docs, F.col("id") % 10 != 2)
    tokens = {number: [*(text or "").lower().split(), None] for number, text in texts.items()}
    counts = Counter(token for number, words in tokens.items() if number % 10 != 2 for token in words)
    assert total == sum(counts.values())
    rows = {row["id"]: row for row in scores.collect()}
    assert rows.keys() == texts.keys()
    for number, words in tokens.items():
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        assert (rows[number]["tokens"], rows[number]["known"]) == (len(words), sum(word in counts for word in words))
        assert math.isclose(rows[number]["base"], base, rel_tol=1e-9)
        assert rows[number]["score"] < 0


def test_mixture_finds_the_better_estimate():
    cells = np.array([[3, 80, 8, 100], [3, language_model.NEVER, 8, 5], [5, language_model.NEVER, 40, 50]], float)
    mixture = language_model.learn_mixture(cells)
    assert np.allclose(mixture.sum(axis=1), 1)
    assert mixture[3].argmax() == 0 and mixture[5].argmax() == 1


def test_packed_keys_round_trip():
    keys = np.unique(np.random.default_rng(0).integers(0, 2 ** 64 - 1, 1000, dtype=np.uint64))
    assert (language_model.unpack(language_model.pack(keys)) == keys).all()


def test_empty_table(spark):
    scores, total = language_model.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True))
    assert (scores.count(), total) == (0, 0)


def test_rows_without_ids_are_dealt_over_the_blocks(spark):
    docs = spark.createDataFrame([(None, f"text {i}", i % 2 == 0) for i in range(400)], "id long, text string, training boolean")
    sizes = [row["count"] for row in docs.groupBy(language_model.block_number(20).alias("block")).count().collect()]
    assert len(sizes) > 15 and max(sizes) < 60
