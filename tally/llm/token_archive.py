"""Token ids of a corpus in ORC files, for training jobs that read them in parallel.

Documents are written in ascending id order. ORC stores the ids of a stripe with integer
run-length encoding, keeps minima and maxima per row group in its row indexes, and a Bloom
filter on the document id per row group. Stripes are read in parallel, and a read of some
documents opens only the stripes whose metadata can hold them.

A null text counts as empty. Every document ends with the end id, so an empty one has one id. A
null document id sorts first. Rows without an id or with a repeated one are all kept, in the order of a
digest of their texts, which is stored with them.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.frames import kept_model, narrow, text_key
from tally.sources.tables import read_table
from tally.streaming.store import new_store

CACHED_PIECES = 1_000_000
TEXTS_AT_ONCE = 1000
STRIPE_BYTES = 16 * 1024 * 1024
ROWS_PER_INDEX_ENTRY = 1000
# Pieces end before a space, between a Latin letter or digit and punctuation, and before a line feed between words.
LETTERS = "0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PIECE_END = "\0"
PIECE_ENDS = [(f"([{LETTERS}])([.,;:!?])", r"\1" + PIECE_END + r"\2"), (f"([{LETTERS}.,;:!?])(\n[{LETTERS}])", r"\1" + PIECE_END + r"\2")]


class PieceEncoder:
    """Encode texts with a byte-level tokenizer, looking repeated pieces up.

    Such a tokenizer never joins characters across a single space that stands between two other
    characters; the space opens the next piece. Nor does it join a word and the punctuation or line
    feed after it, so texts are cut there too. The distinct new pieces of many texts are encoded in
    one call and kept. Once there are ``CACHED_PIECES``, all are forgotten; common ones soon return.
    Texts in which white space meets white space, or that hold a special token, are encoded whole.
    """

    def __init__(self, tokenizer_path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(letters) for letters in vocabulary]
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def together(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that each begin with white space, encoded in one call.

        Each letter of a byte-level token stands for one byte, which tells where a piece's tokens end.
        """
        joined = "".join(pieces)
        if any(token in joined for token in self.special):
            return [self.whole(piece) for piece in pieces]
        ids = self.whole(joined)
        ends = np.cumsum([len(piece.encode()) for piece in pieces])
        cuts = (4 * (np.searchsorted(np.cumsum(self.sizes[np.frombuffer(ids, "<u4")]), ends) + 1)).tolist()
        return [ids[low:high] for low, high in zip([0, *cuts], cuts)]

    def learn(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of those new pieces that stand alone, which are also kept."""
        alone = list(filter(_stands_alone, pieces))
        opened = [piece for piece in alone if piece[:1] in (" ", "\n")]
        found = dict(zip(opened, self.together(opened))) if opened else {}
        found.update((piece, self.whole(piece)) for piece in alone if piece not in found)
        if len(self.known) >= CACHED_PIECES:
            self.known.clear()
        self.known.update(found)
        return found

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = pc.fill_null(texts, "")
        cut = pc.replace_substring(texts, " ", PIECE_END + " ")
        for pattern, replacement in PIECE_ENDS:
            cut = pc.replace_substring_regex(cut, pattern, replacement)
        cut = pc.split_pattern(cut, PIECE_END)
        coded = cut.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, unknown = list(map(self.known.get, pieces)), np.zeros(len(pieces), bool)
        new = [i for i, found in enumerate(ids) if found is None]
        learned = self.learn([pieces[i] for i in new])
        for i in new:
            ids[i] = learned.get(pieces[i], b"")
            unknown[i] = pieces[i] not in learned
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        offsets = np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))
        distinct = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        place = coded.indices.to_numpy()
        stream = distinct.take(coded.indices).flatten().to_numpy()
        ends = np.append(0, np.cumsum(sizes[place], dtype=np.int64))
        bounds = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        whole = np.diff(np.append(0, np.cumsum(unknown[place]))[bounds]) > 0
        for mark in [PIECE_END, *self.special]:
            whole |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        return [self.whole(texts[i].as_py()) if whole[i] else stream[low:high].tobytes()
                for i, (low, high) in enumerate(zip(ends[bounds], ends[bounds[1:]]))]

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[0]


def _stands_alone(piece: str) -> bool:
    """Whether white space at the piece's edges is at most the one character that opens it."""
    return not piece[-1:].isspace() and not (piece[:1] == " " and piece[1].isspace())


def _encoder(tokenizer_path: str) -> PieceEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return kept_model(PieceEncoder, tokenizer_path)


def token_ids(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """The ids of each text, with the end id appended, as an array of integers."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        encoder, end = _encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        ids = [found + end for start in range(0, len(texts), TEXTS_AT_ONCE)
               for found in encoder.encode_all(texts.slice(start, TEXTS_AT_ONCE))]
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(value) // 4 for value in ids], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of each array's ids as little-endian unsigned 32-bit integers."""
    values, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])], pa.int64())


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``doc_id, key, ids`` in ascending order of id and text key; files are numbered in the same order."""
    ordered = (narrow(docs, doc_id=id_col, text=text_col).withColumn("key", text_key("text"))
               .repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key"))
    (ordered.select("doc_id", "key", token_ids(F.col("text"), tokenizer_path, end_id).alias("ids"))
        .write.format("orc").option("compression", "zstd")
        .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
        .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
        .save(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids`` of a written folder. Filters on ``doc_id`` reach the stripes' metadata."""
    return spark.read.schema("doc_id bigint, ids array<int>").orc(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document stands in the stream of all ids: ``doc_id, start, n_tokens, ids_crc32``.

    Sums run within each file; only one total per file is summed over the whole folder.
    """
    rows = spark.read.schema("doc_id bigint, key binary, ids array<int>").orc(path).select(
        "doc_id", "key", F.size("ids").cast("bigint").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"),
        F.col("_metadata.file_name").alias("file"))
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    written = Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("int"), "file")
    before = totals.select("file", (F.sum("total").over(written) - F.col("total")).alias("before"))
    in_file = Window.partitionBy("file").orderBy("doc_id", "key").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("until", F.sum("n_tokens").over(in_file)).join(before, "file")
            .select("doc_id", (F.col("before") + F.col("until") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as ORC files and locate every document in them."""
    path = new_store(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_positions(spark, path)
