"""Exact deduplication of incoming texts against immutable snapshots.

A snapshot stores every distinct text once, in buckets by digest, with a static binary-fuse
filter per bucket. A filter takes about nine bits a text, so most new texts are recognised as
new without reading a stored text. Only digests that a filter reports are joined with the exact
buckets, where the texts are compared byte by byte. Copies inside the new batch are grouped on
their own, by SHA-256 and length.

Texts are equal when they are identical after lower-casing A-Z. A null text counts as empty, and
empty texts are equal. Of equal texts the row with the largest id stays; a null id is smaller than
any other. Rows that share both id and text count as copies but have the same ``keep_id``.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.frames import byte_values, forget_model, narrow, stored
from tally.sources.tables import read_table
from tally.streaming.store import new_store

BUCKET_TEXTS = 500_000


@F.arrow_udf(T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("size", T.LongType())]))
def text_digest(text: pa.Array) -> pa.Array:
    """SHA-256 and byte length of each text with A-Z lower-cased."""
    forget_model()
    values = byte_values(text)
    return pa.StructArray.from_arrays(
        [pa.array([hashlib.sha256(value.lower()).digest() for value in values], pa.binary()),
         pa.array([len(value) for value in values], pa.int64())], ["digest", "size"])


@F.arrow_udf(T.BooleanType())
def same_text(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts are identical after lower-casing A-Z."""
    return pa.array([a.lower() == b.lower() for a, b in zip(byte_values(left), byte_values(right))], pa.bool_())


def _positions(keys: np.ndarray, seed: int, segment: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments, and an 8-bit fingerprint, for each 64-bit key."""
    mixed = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    mixed ^= mixed >> np.uint64(33)
    first = ((mixed >> np.uint64(32)) * np.uint64(segment * count)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((mixed >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (mixed & mask)
    return np.stack([first, second, third]).astype(np.int64), (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """A binary-fuse filter over distinct 64-bit keys: seed, segment length, segments, fingerprints.

    Slots used by one remaining key are peeled round by round; fingerprints are then set in the
    reverse order, so that the three slots of every key xor to its fingerprint.
    """
    n = max(len(keys), 2)
    segment = 2 ** min(18, int(math.log(n) / math.log(3.33) + 2.25))
    capacity = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 32
    count = max(1, math.ceil(capacity / segment))
    for seed in range(1, 1000):
        slots, prints = _positions(keys, seed, segment, count)
        size = segment * (count + 2)
        degree = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(len(keys)))
        left, order = len(keys), []
        single = np.flatnonzero(degree == 1)
        while len(single):
            peeled, at = np.unique(owner[single], return_index=True)
            order.append((peeled, single[at]))
            left -= len(peeled)
            touched = slots[:, peeled]
            np.subtract.at(degree, touched.ravel(), 1)
            for row in touched:
                np.bitwise_xor.at(owner, row, peeled)
            near = np.unique(touched)
            single = near[degree[near] == 1]
        if not left:
            table = np.zeros(size, np.uint8)
            for peeled, slot in reversed(order):
                own = slots[:, peeled]
                table[slot] = prints[peeled] ^ table[own[0]] ^ table[own[1]] ^ table[own[2]] ^ table[slot]
            return seed, segment, count, table
    raise ValueError("no filter found; the keys are not distinct")


def may_contain(keys: np.ndarray, seed: int, segment: int, count: int, table: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one in 256 others."""
    slots, prints = _positions(keys, seed, segment, count)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == prints


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(value[8:16] for value in digests.to_pylist()), np.uint64)


def _bucket_filter(bucket: pa.Table) -> pa.Table:
    seed, segment, count, table = build_filter(np.unique(_keys(bucket["digest"])))
    return pa.table({"bucket": bucket["bucket"][:1], "seed": pa.array([seed], pa.int64()),
                     "segment": pa.array([segment], pa.int64()), "segments": pa.array([count], pa.int64()),
                     "prints": pa.array([table.tobytes()], pa.binary())})


def _screen_bucket(batch: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows or not batch.num_rows:
        return batch.select(["digest"]).slice(0, 0)
    row = filters.to_pylist()[0]
    hit = may_contain(_keys(batch["digest"]), row["seed"], row["segment"], row["segments"],
                      np.frombuffer(row["prints"], np.uint8))
    return batch.select(["digest"]).filter(pa.array(hit))


def with_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, digest, size`` of each document."""
    rows = narrow(docs, id=id_col, text=text_col).withColumn("hashed", text_digest("text"))
    return rows.select("id", "text", "hashed.digest", "hashed.size")


def copies(digests: DataFrame) -> DataFrame:
    """One row per distinct text: its digest, the largest id and the number of rows."""
    return digests.groupBy("digest", "size").agg(F.max("id").alias("keep"), F.count("*").alias("copies"))


def _bucket(buckets: int):
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint"), F.lit(buckets))


def _texts_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with their texts, found by id and digest: many texts may share an id or have none."""
    hashed = docs.select(F.col("id").alias("text_id"), "text", text_digest("text")["digest"].alias("own_digest"))
    # No digest is null. A plain = would make Spark check that first, which hashes every text twice, in two Python workers.
    return hashed.join(rows, F.col("text_id").eqNullSafe(F.col("id")) & F.col("own_digest").eqNullSafe(F.col("digest")))


def write_snapshot(docs: DataFrame, digests: DataFrame, path: str) -> int:
    """Store the distinct texts of ``docs`` with their filters; returns the number of buckets.

    ``docs`` has ``id, text``; ``digests`` has ``id, digest, size`` of the same rows. The number
    of buckets follows the number of texts, so a bucket's filter always fits one task.
    """
    spark = docs.sparkSession
    copies(digests).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    buckets = max(1, math.ceil(groups.count() / BUCKET_TEXTS))
    keepers = groups.select("digest", F.col("keep").alias("id"))
    _texts_of(docs, keepers).select("digest", "text").write.parquet(f"{path}/texts")
    (groups.select("digest", _bucket(buckets).alias("bucket")).groupBy("bucket")
        .applyInArrow(_bucket_filter, "bucket bigint, seed bigint, segment bigint, segments bigint, prints binary")
        .write.parquet(f"{path}/filters"))
    return buckets


def seen_before(batch: DataFrame, groups: DataFrame, path: str, buckets: int) -> DataFrame:
    """Digests of a batch's texts that the snapshot at ``path`` holds, byte for byte.

    ``batch`` has ``id, text``; ``groups`` is the result of ``copies`` for the same rows.
    """
    spark = batch.sparkSession
    filters = spark.read.parquet(f"{path}/filters")
    hits = (groups.select("digest", _bucket(buckets).alias("bucket")).groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInArrow(_screen_bucket, "digest binary"))
    stored_texts = spark.read.parquet(f"{path}/texts").withColumnRenamed("text", "stored_text")
    candidates = stored_texts.join(hits, "digest").join(groups.select("digest", F.col("keep").alias("id")), "digest")
    return _texts_of(batch, candidates).where(same_text("text", "stored_text")).select("digest").distinct()


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts of a whole table: ``id, digest, keep_id, group_size``, a row per document.

    Half of the ids become the snapshot, and the others arrive as the batch that is screened
    against it, so a table larger than one load is handled as a sequence of loads would be.
    """
    spark = docs.sparkSession
    hashed = with_digests(docs, id_col, text_col).withColumn("late", F.pmod(F.xxhash64("id"), F.lit(2)) == 1)
    digests = stored(hashed.select("id", "digest", "size", "late"), "digests")
    texts = narrow(docs, id=id_col, text=text_col).withColumn("late", F.pmod(F.xxhash64("id"), F.lit(2)) == 1)
    path = new_store(spark, "snapshot")
    buckets = write_snapshot(texts.where(~F.col("late")), digests.where(~F.col("late")), path)
    batch = stored(copies(digests.where("late")), "batch-groups")
    seen = seen_before(texts.where("late"), batch, path, buckets).withColumn("seen", F.lit(True))
    old = spark.read.parquet(f"{path}/groups").select(
        "digest", F.col("keep").alias("old_keep"), F.col("copies").alias("old_copies"))
    new = batch.join(seen, "digest", "left").select(
        "digest", "seen", F.col("keep").alias("new_keep"), F.col("copies").alias("new_copies"))
    classes = old.join(new, "digest", "full")
    own = lambda name: F.when(F.col("late"), F.col(f"new_{name}")).otherwise(F.col(f"old_{name}"))
    return digests.join(classes, "digest").select(
        "id", "digest",
        F.when(F.col("seen"), F.greatest("old_keep", "new_keep")).otherwise(own("keep")).alias("keep_id"),
        F.when(F.col("seen"), F.col("old_copies") + F.col("new_copies")).otherwise(own("copies")).alias("group_size"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    found = deduplicate(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", F.col("group_size").cast("bigint").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


DUPLICATE_DOCUMENTS_SQL = r"""
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM folded WINDOW w AS (PARTITION BY t)
"""
