"""Prepare a document corpus for language-model training, one written stage after another.

Documents that are toxic, copies, near copies or contain benchmark items are removed; the rest are
tokenized. Every stage reads what its predecessor kept and returns the columns it was given; the last one adds
``token_ids``. Each row is judged by its own text, so rows whose ids are null or repeated are handled
like any others, and so are null texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import bpe, decontamination, exact_dedup, similar, toxicity
from tally.llm.frames import stored, text_key
from tally.sources.tables import read_table

TOXIC_FROM = 0.7


def _named(docs: DataFrame, key: Column, rows: DataFrame, how: str) -> DataFrame:
    """Documents whose id and text key are among ``rows`` (``left_semi``) or not (``left_anti``); adds ``row_key``."""
    named = rows.toDF("named_id", "named_key")
    same = F.col("doc_id").eqNullSafe(F.col("named_id")) & F.col("row_key").eqNullSafe(F.col("named_key"))
    return docs.withColumn("row_key", key).join(named, same, how)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < TOXIC_FROM)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    found = exact_dedup.deduplicate(docs)
    kept = found.where(F.col("id").eqNullSafe(F.col("keep_id"))).select("id", "digest")
    # Rows that repeat both id and text are all named; one of them stays.
    named = _named(docs, exact_dedup.text_digest("text")["digest"], kept, "left_semi")
    return named.dropDuplicates(["row_key"]).drop("row_key")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its shingles."""
    found = similar.similar_groups(docs, width=5, percent=80)
    return _named(docs, text_key("text"), found.where("kept").select("id", "key"), "left_semi").drop("row_key")


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = decontamination.search_rows(docs, read_table(spark, sf_dir, "benchmark"))
    return _named(docs, text_key("text"), leaks.select("doc", "key"), "left_anti").drop("row_key")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.withColumn("token_ids", bpe.encode(F.col("text"), path))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark items", remove_test_items),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
