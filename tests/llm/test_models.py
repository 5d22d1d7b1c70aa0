"""Quality and toxicity models on made-up texts; the insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tally.llm import quality, toxicity
from tally.llm.frames import kept_model, labelled_sample


def made_up(spark, marker, classes):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    rows = []
    for number in range(400):
        words = [word() for _ in range(rng.randint(5, 60))]
        if number % 2:
            words = marker(rng, words)
        rows.append((number, " ".join(words), classes[number % 2], None))
    rows += [(400, None, None, None), (401, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, mark int, label string")
    return table.drop("mark"), table.selectExpr("doc_id", "mark as quality", "mark as toxic")


def accuracy(scored, labels, name, threshold):
    rows = scored.join(labels, "doc_id").where(f"{name} IS NOT NULL AND doc_id % 5 = 0").collect()
    return np.mean([(row["score"] >= threshold) == (row[name] == 1) for row in rows])


def test_quality_on_held_out_texts(spark):
    docs, labels = made_up(spark, lambda rng, words: [word + "$$$" for word in words], (1, 0))
    network = quality.train(docs, labels, F.col("id") % 5 != 0)
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), network).alias("score"))
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert accuracy(scored, labels, "quality", 0.5) > 0.95


def test_chunks_cover_the_whole_text():
    for size in (0, 1, 255, 256, 257, 480, 481, 5000):
        text = bytes(1 + i % 250 for i in range(size))
        chunks = quality.chunks_of(text)
        joined = b"".join(chunk[:quality.STEP].tobytes() for chunk in chunks[:-1]) + chunks[-1].tobytes()
        assert joined.rstrip(b"\0") == text


def test_toxicity_on_held_out_texts(spark):
    insult = lambda rng, words: [*words, rng.choice(["zorgling", "Kwumpet!", "zorgl1ng", "blorfy"]), *words[:3]]
    docs, labels = made_up(spark, insult, (0, 1))
    model = toxicity.train(docs, labels, F.col("id") % 5 != 0)
    scored = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert accuracy(scored, labels, "toxic", 0.7) > 0.9


def test_texts_of_the_same_words_are_not_near_copies(spark):
    words = [f"word{i}" for i in range(100)]
    texts = [" ".join(random.Random(number).sample(words, 100)) for number in range(50)]
    docs = spark.createDataFrame([(text,) for text in [*texts, texts[0] + " "]], "text string")
    assert docs.select(toxicity.text_sketch("text")).distinct().count() == 50


def test_without_labels_scores_are_constant(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.train(docs, labels, F.lit(True)) is None
    assert toxicity.train(docs, labels, F.lit(True)) is None


def test_a_worker_keeps_one_model_only():
    import weakref

    class Model:
        def __init__(self, size):
            self.size, self.itself = size, self

    first = weakref.ref(kept_model(Model, 1))
    assert kept_model(Model, 1) is first()
    assert kept_model(Model, 2).size == 2 and first() is None
    second = weakref.ref(kept_model(Model, 2))
    toxicity.text_sketch.func(pa.array(["some text", None]))
    assert second() is None


def test_isotonic_is_monotone():
    places, chances = toxicity.isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert (np.diff(chances) >= 0).all()
    assert np.interp([0, 2.5, 6], places, chances).tolist() == [0, 0.5, 1]


def test_sampling_labelled_texts_does_not_shuffle_them(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    sample = labelled_sample(spark.read.parquet(f"{scratch}/documents"), labels, "doc_id", "text", "quality", F.col("id") != 3, 1000)
    assert {(row.id, row.label) for row in sample.collect()} == {(i, i % 2) for i in range(40) if i != 3}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only the hint counts
    try:
        plan = sample.select("id", "text", "label")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
