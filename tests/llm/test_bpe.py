"""The merge automaton against the tokenizers library; the texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_tokens_as_the_library(path):
    library, own, rng = Tokenizer.from_file(path), bpe.load(path), random.Random(3)
    texts = ["", "aaaaaaaaa", "ΑΣ ΟΔΟΣ", "I'M we'll", "a<|endoftext|>b", "x\x1cy", "é", "12 345", "日本語", "😀!?",
             "ha" * 500, *("".join(rng.choices("abcdeinrsth'éß 19!?.\n", k=25)) for _ in range(2000))]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        found = np.frombuffer(own.encode(text), "<i4").tolist()
        assert found == expected, text
        assert own.decode(found) == library.decode(expected, skip_special_tokens=False)


def test_columns(spark, path):
    docs = spark.createDataFrame([(1, "hello world"), (2, None), (3, "")], "doc_id long, text string")
    rows = docs.select("doc_id", bpe.encode(F.col("text"), path).alias("ids")).withColumn("back", bpe.decode(F.col("ids"), path))
    assert {row["doc_id"]: row["back"] for row in rows.collect()} == {1: "hello</w> world</w>", 2: "", 3: ""}


def test_same_tokens_after_forgetting_compiled_states(path, monkeypatch):
    words = ["".join(random.Random(i).choices("abcdeinrsth'é!", k=i % 30 + 1)) for i in range(300)]
    own = bpe.WordBpe(path)
    expected = [own.encode(word) for word in words]
    monkeypatch.setattr(bpe, "KEPT_STATES", 20)
    own.known.clear()
    own.known_words.clear()
    assert [own.encode(word) for word in words] == expected


def test_repeated_rows_and_an_empty_table(spark, path):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words")], "doc_id long, text string")
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    assert len({tuple(row["ids"]) for row in encoded.collect()}) == 1 and encoded.count() == 2
    assert encoded.where("doc_id = 2").count() == 0
    assert docs.limit(0).select(bpe.encode(F.col("text"), path)).count() == 0


def test_documents_are_encoded_once(spark, path, scratch):
    spark.createDataFrame([(1, "hello world"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = bpe.encoded_documents(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"pythonUDF\d+", plan))) == 1
    ids = Tokenizer.from_file(path).encode("hello world", add_special_tokens=False).ids
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, found.collect())) == [
        (1, len(ids), digest(" ".join(map(str, ids))), digest("hello</w> world</w>")), (2, 0, digest(""), digest(""))]
