"""The similarity join against all pairs; the texts are made up for the tests."""

import random
import re

from tally.llm import similar


def brute_force(texts, width, percent):
    """Smallest connected id and set size of each text, by comparing all pairs."""
    sets = {}
    for number, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[number] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {number: number for number in texts}
    for a in texts:
        for b in texts:
            union = len(sets[a] | sets[b])
            if a < b and union and 100 * len(sets[a] & sets[b]) >= percent * union:
                low, high = sorted((group[a], group[b]))
                group = {number: low if value == high else value for number, value in group.items()}
    return {number: (len(sets[number]), group[number]) for number in texts}


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcde") for _ in range(5))
    common = [word() for _ in range(30)]
    texts = {0: None, 1: "", 2: " \n ", 3: "one", 4: "one", 5: "one two", 6: "two one", 7: "a b c"}
    for family in range(12):
        base = [word() for _ in range(rng.randint(8, 150))] + common * (family % 2)
        for _ in range(rng.randint(2, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy)
    return texts


def test_same_groups_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "TEXT_BYTES", 4000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(number, text, 0) for number, text in texts.items()], "doc_id long, text string, block int")
    for width, percent in ((3, 90), (5, 80)):
        found = similar.similar_groups(docs, width, percent).collect()
        assert {row["id"]: (row["shingles"], row["component"]) for row in found} == brute_force(texts, width, percent)


def test_large_blocks_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 200)
    texts = {number: " ".join(["w%d" % i for i in range(60)] + [f"end{number}"]) for number in range(20)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row["component"] for row in similar.similar_groups(docs, 3, 90).collect()} == {0}


def test_empty_table(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_and_repeated_ids(spark):
    words = [f"w{i}" for i in range(40)]
    long, near, other = " ".join(words), " ".join(words[:-1] + ["end"]), " ".join(reversed(words))
    rows = [(7, long), (7, None), (7, ""), (7, other), (9, near), (9, near), (None, near + " x"), (None, other + " x"),
            (None, "alone"), (None, "lone a"), (None, "a b c d e f g h i j k l m n o p q r s t"),
            (None, "a b c d e f g h i j k l m n o p q r s t u")]
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert len(found) == len(rows)
    # Of the last two, which have no ids, the one with the smaller digest stays.
    assert sorted((row["id"] or 0, row["shingles"], row["component"] or 0, row["kept"]) for row in found) == sorted([
        (7, 38, 7, True), (7, 0, 7, True), (7, 0, 7, True), (7, 38, 7, True), (9, 38, 7, False), (9, 38, 7, False),
        (0, 39, 7, False), (0, 39, 7, False), (0, 1, 0, True), (0, 1, 0, True), (0, 18, 0, False), (0, 19, 0, True)])


def test_texts_outside_all_blocks_are_dropped_before_the_join(spark):
    from pyspark.sql import functions as F

    texts = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("id"),
                                       F.col("id").cast("string").alias("text")).withColumn("key", similar.text_key("text"))
    rows = texts.where("cast(text as int) % 100 < 2").select(F.col("id").alias("keep_id"), F.col("key").alias("keep_key"))
    found = {row["text"] for row in similar.likely_members(texts, rows).collect()}
    wanted = {str(i) for i in range(20_000) if i % 100 < 2}
    assert wanted <= found and len(found) < len(wanted) + 20
