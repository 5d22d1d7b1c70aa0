"""Groups of documents whose word shingles have a Jaccard similarity of at least a threshold.

The join is exact. It runs in three steps:

1. Documents with equal shingle sets are reduced to one.
2. All shingles are put in one order, rare ones first. Similar sets then share at least one of the
   few shingles with which each begins. Documents connected by such shingles form a block.
3. Within a block, each document searches an inverted index for documents that share enough of
   its shingles (T-occurrence search). As in DivideSkip, its short lists are merged and counted,
   its long lists are only probed, by binary search, for what the short ones brought up. Documents
   already known to be connected are passed over.

Blocks too large for a task are searched in pairs of parts. The result is one row per document
with the smallest document id it is connected to.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with fewer
words than a shingle has all of them as its one shingle. Null texts and texts without words have no
shingles and are connected to nothing. Ids may be null or repeated: texts are compared, not ids. A
null id is a group's id only if no member has another.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.components import components
from tally.llm.frames import byte_values, forget_model, narrow, pack, stored, text_key, unpack
from tally.sources.tables import read_table

BLOCK_SHINGLES = 3_000_000
TEXT_BYTES = 5_000_000
MEMBER_BITS = 2 ** 26


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The distinct hashes of a text's runs of ``width`` words, in ascending order."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for offset in range(width):
        runs = _mixed(runs + hashes[offset:offset + len(runs)])
    return np.unique(runs)


def overlap_needed(size: int, percent: int) -> int:
    """The least number of shingles that a set of this size shares with any similar set."""
    return -(-percent * size // 100)


def _ask(width: int, shift: np.uint64, cells_per_part: np.uint64):
    """How many documents of a batch have a shingle in each cell of hashes, a row for each range of cells."""
    def run(texts: pa.Table) -> pa.Table:
        forget_model()
        sets = [shingle_set(text, width) for text in byte_values(texts["text"].combine_chunks())]
        cells, counts = np.unique(np.concatenate(sets) >> shift, return_counts=True)
        parts, first = np.unique(cells // cells_per_part, return_index=True)
        ends = np.append(first, len(cells))
        return pa.table({
            "batch": pa.array(np.full(len(parts), texts["batch"][0].as_py()), pa.int64()),
            "part": pa.array(parts.astype(np.int64)),
            "cells": pa.array([pack(cells[low:high]) for low, high in zip(ends, ends[1:])], pa.binary()),
            "counts": pa.array([counts[low:high].astype(np.int32).tobytes() for low, high in zip(ends, ends[1:])], pa.binary())})

    return run


def _answer(part: pa.Table) -> pa.Table:
    """How common each cell is in all documents, as a logarithm in a byte; 0 means a single document."""
    asked = [unpack(packed) for packed in part["cells"].to_pylist()]
    cells, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(place, np.frombuffer(b"".join(part["counts"].to_pylist()), np.int32), len(cells))
    levels = (np.log2(totals) * 6).astype(np.uint8)[place]
    ends = np.cumsum([len(cells) for cells in asked])
    return pa.table({"batch": part["batch"], "part": part["part"],
                     "levels": pa.array([levels.tobytes() for levels in np.split(levels, ends[:-1])], pa.binary())})


def first_shingles(shingles: np.ndarray, percent: int, levels: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, so many that any similar set begins with one of them too.

    Those that no other document has are left out, as they lead nowhere.
    """
    order = np.argsort(levels, kind="stable")[:len(shingles) - overlap_needed(len(shingles), percent) + 1]
    return shingles[order[levels[order] > 0]]


def _describe(width: int, percent: int, shift: np.uint64):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        sets = [shingle_set(text, width) for text in byte_values(texts["text"].combine_chunks())]
        cells = np.unique(np.concatenate(sets) >> shift)
        levels = np.frombuffer(b"".join(answers.sort_by("part")["levels"].to_pylist()), np.uint8)
        first = [first_shingles(found, percent, levels[np.searchsorted(cells, found >> shift)]).view(np.int64)
                 if len(found) else [] for found in sets]
        return pa.table({
            "id": texts["id"], "key": texts["key"], "shingles": pa.array([len(found) for found in sets], pa.int64()),
            "content": pa.array([hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets], pa.binary()),
            "first": pa.array(first, pa.list_(pa.int64()))})

    return run


def describe_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, key, shingles, content, first``: size, digest and rarest shared shingles of each document's set.

    Shingles are counted in cells of hashes, of which there are many more than bytes of text, so
    that hardly two shingles share one. Documents are handled in batches. Each batch sends its
    cells to one task per range of cells and gets back how common they are. Both steps on the
    texts read the same shuffle.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, bits = 1 + size // TEXT_BYTES, min(63, 6 + size.bit_length())
    shift, cells_per_part = np.uint64(64 - bits), np.uint64(2 ** bits // batches + 1)
    dealt = texts.withColumn("batch", F.pmod(F.xxhash64("id", "text"), F.lit(batches)))
    answers = (dealt.groupBy("batch").applyInArrow(_ask(width, shift, cells_per_part),
                                                   "batch bigint, part bigint, cells binary, counts binary")
               .groupBy("part").applyInArrow(_answer, "batch bigint, part bigint, levels binary"))
    return (dealt.groupBy("batch").cogroup(answers.groupBy("batch"))
            .applyInArrow(_describe(width, percent, shift), "id bigint, key binary, shingles bigint, content binary, first array<bigint>"))


class Groups:
    """Which documents of a block are connected, with a label for each that can be compared at once."""

    def __init__(self, size: int) -> None:
        self.label = np.arange(size)
        self.members = [[i] for i in range(size)]

    def join(self, a: int, b: int) -> None:
        keep, drop = sorted((self.label[a], self.label[b]), key=lambda label: -len(self.members[label]))
        self.label[self.members[drop]] = keep
        self.members[keep] += self.members[drop]
        self.members[drop] = []


def connect(sets: list[np.ndarray], percent: int, parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets; with ``parts``, only sets of different parts are compared."""
    sizes = np.array([len(found) for found in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    _, first, place = np.unique(shingles[order], return_index=True, return_inverse=True)
    lists, ends = owner[order], np.append(first, len(order))
    list_of = np.empty(len(order), np.int64)
    list_of[order] = place
    offsets, groups, links = np.concatenate([[0], np.cumsum(sizes)]), Groups(len(sets)), []
    for query, found in enumerate(sets):
        own = list_of[offsets[query]:offsets[query + 1]]
        lengths = ends[own + 1] - ends[own]
        needed = overlap_needed(len(found), percent)
        probed = min(needed - 1, int(needed / (0.0085 * math.log2(lengths.max() + 1) + 1)))
        by_length = np.argsort(lengths, kind="stable")
        short, long = by_length[:len(found) - probed], by_length[len(found) - probed:]
        short = short[lengths[short] > 1]
        if not len(short):
            continue
        merged = np.concatenate([lists[ends[number]:ends[number + 1]] for number in own[short]])
        counts = np.bincount(merged, minlength=query)[:query]
        candidates = np.flatnonzero(counts >= needed - probed)
        if parts is not None:
            candidates = candidates[parts[candidates] != parts[query]]
        counts = counts[candidates]
        while len(candidates):
            best = counts.argmax()
            other, shared = candidates[best], counts[best]
            at = np.searchsorted(sets[other], found[long])
            shared += np.count_nonzero(sets[other][np.minimum(at, sizes[other] - 1)] == found[long])
            if 100 * shared >= percent * (sizes[query] + sizes[other] - shared):
                groups.join(query, other)
                links.append((query, int(other)))
                left = groups.label[candidates] != groups.label[query]
            else:
                left = np.arange(len(candidates)) != best
            candidates, counts = candidates[left], counts[left]
    return links


def likely_members(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Texts whose ``id`` and ``key`` are among ``keep_id`` and ``keep_key`` of ``rows``, and hardly any others.

    Each row sets a bit at the hash of its id and key. The bits, 8 MB at most, are sent to every task, so that
    texts which belong to no row are dropped where they are read.
    """
    def place(*names: str) -> Column:
        return F.pmod(F.xxhash64(*names), F.lit(MEMBER_BITS)) + 1

    member, bit = place("keep_id", "keep_key"), F.bitmap_bit_position(place("id", "key"))
    bits = rows.groupBy(F.bitmap_bucket_number(member).alias("range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(member)).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("range", F.bitmap_bucket_number(place("id", "key"))).join(F.broadcast(bits), "range")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*texts.columns))


def _search_block(width: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        # Rows that repeat both id and text are one node.
        block = block.take(np.unique(block["node"].to_numpy(), return_index=True)[1])
        ids = block["node"].to_pylist()
        sets = [shingle_set(text, width) for text in byte_values(block["text"].combine_chunks())]
        parts = block["part"].to_numpy()
        links = connect(sets, percent, parts if len(set(parts.tolist())) > 1 else None)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return run


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, key, shingles, component, kept`` for every document.

    Documents are linked when their sets of ``width``-word shingles share at least ``percent`` in a
    hundred of their union; ``component`` is the smallest id that links lead to. ``kept`` marks the
    document with that id, and documents without shingles; ``key`` is the text's ``text_key``.
    """
    texts = narrow(docs, id=id_col, text=text_col).withColumn("key", text_key("text"))
    sets = stored(describe_sets(texts, width, percent), "shingles")
    # Each distinct set is a node. Nodes are numbered in the order of their smallest ids, null last.
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    classes = stored(sets.where("shingles > 0").groupBy("content").agg(F.min(row).alias("keep"), F.max("shingles").alias("shingles"))
                     .orderBy("keep").withColumn("node", F.monotonically_increasing_id()), "classes")
    keepers = classes.select("node", F.col("keep.id").alias("keep_id"), F.col("keep.key").alias("keep_key"))
    is_keeper = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("key") == F.col("keep_key"))
    # Dealt out once: counting the shingles and looking them up again read the same shuffle.
    first = sets.join(keepers, is_keeper).select("node", F.explode("first").alias("shingle")).repartition("shingle")
    shared = first.groupBy("shingle").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    near = first.join(shared.select("shingle", "b"), "shingle").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    blocks = components(near)
    members = blocks.select("node", F.col("component").alias("block")).union(
        blocks.select("component", "component").distinct())
    sized = stored(members.join(classes.select("node", "shingles"), "node"), "blocks")
    parts = (F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).cast("int")
    large = sized.groupBy("block").agg(parts.alias("parts"))
    # A document of part p meets every other part once, and the documents of its own part.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    # Stored, so that its size is known when the texts are joined to it.
    routed = stored(sized.join(large, "block").withColumn("part", part).join(keepers, "node")
                    .select("node", "keep_id", "keep_key", "block", "part", F.explode(pairs).alias("pair")), "routes")
    links = (likely_members(texts, routed).join(routed, is_keeper).select("node", "text", "block", "part", "pair").groupBy("block", "pair")
             .applyInArrow(_search_block(width, percent), "a bigint, b bigint"))
    leaders = components(links).join(classes.select(F.col("node").alias("component"), F.col("keep").alias("leader")), "component")
    reached = classes.join(leaders.select("node", "leader"), "node", "left").select(
        "content", F.coalesce("leader", "keep").alias("leader"))
    return sets.join(reached, "content", "left").select(
        "id", "key", "shingles", F.coalesce("leader.id", "id").alias("component"),
        (F.col("leader").isNull() | F.col("leader").eqNullSafe(row)).alias("kept"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    found = similar_groups(read_table(spark, tables_dir, "documents"), width=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("shingles").alias("n_shingles"),
                        F.col("component").alias("component_id"))
