"""Text and binary file readers.

``read_lines`` is the plain-text reader: one row per line of every file
under a path (LF, CR and CRLF end a line, a UTF-8 byte-order mark is
skipped, ``.gz`` files are decompressed, names starting with ``_`` or ``.``
are ignored), with invalid UTF-8 replaced by U+FFFD.

``split_file_lines`` does the same for files already loaded as binary
rows (``path``, ``content``), such as the output of Spark's ``binaryFile``
source: each file row becomes its lines, keeping the 1-based line number.
Only gzip decompression runs in Python (an Arrow-batched pandas UDF);
decoding, byte-order-mark removal and line splitting are JVM expressions.

``read_line_files`` reads text files of any size in parallel blocks and
gives each line its byte offset, on which headers and overwritten matrix
cells depend. Python only adds up the lengths of the lines there.
"""

from __future__ import annotations

import functools
import gzip
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"
LINE_BREAK = "\r\n|\r|\n"


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``line`` rows of the text files at a path, directory (searched recursively) or glob."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("recursiveFileLookup", "true").text(paths)
    return raw.select(F.make_valid_utf8(F.col("value")).alias("line"))


def read_inputs(
    spark: SparkSession,
    inputs: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
) -> DataFrame:
    """Read several paths, each through its own transform, into one DataFrame.

    Adds ``source`` (0-based position of the input in the list). Every
    transform must produce the same columns. Inputs stay independent: the
    same path listed twice is read twice.
    """
    parts = [
        read_lines(spark, path).transform(fn).withColumn("source", F.lit(i))
        for i, (path, fn) in enumerate(inputs)
    ]
    return functools.reduce(lambda a, b: a.unionByName(b), parts)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files under ``path`` as ``path, modified_at, length, content``.

    The ``binaryFile`` source skips names starting with ``_`` or ``.``.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def _gunzip_one(data: bytes | None) -> bytes | None:
    if data is None:
        return None
    # Concatenated gzip members decode like gzip's command line tool does.
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        raise ValueError("not a valid gzip stream") from None


@F.pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip bytes (Arrow-batched; one file per row)."""
    return content.map(_gunzip_one)


def is_hidden(path: Column) -> Column:
    """True when the base name (after the last '/') starts with '_' or '.'."""
    return F.regexp_extract(path, r"([^/]*)$", 1).rlike(r"^[_.]")


def is_gzip(path: Column) -> Column:
    return path.endswith(".gz")


def decoded_bytes(path: Column, content: Column) -> Column:
    """File bytes after gzip decompression of ``.gz`` paths (hidden files give NULL).

    Python UDFs are evaluated for every row whatever the surrounding
    condition, so only visible ``.gz`` rows hand their bytes to Python; the
    others pass NULL and keep their content on the JVM side.
    """
    visible = ~is_hidden(path)
    gz = visible & is_gzip(path)
    return F.when(gz, gunzip(F.when(gz, content))).when(visible, content)


def decode_text(data: Column) -> Column:
    """UTF-8 text with each maximal invalid subsequence replaced by U+FFFD and a leading BOM removed."""
    text = F.make_valid_utf8(data.cast("string"))
    return F.when(text.startswith(BOM), F.substring(text, 2, 2_147_483_647)).otherwise(text)


def text_lines(text: Column) -> Column:
    """Array of lines: split at LF, CRLF or CR; a final break adds no line; empty text has none."""
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def decoded_files(files: DataFrame) -> DataFrame:
    """Add ``skipped``, ``data`` (decompressed bytes) and ``text`` to file rows."""
    skipped = is_hidden(F.col("path"))
    data = decoded_bytes(F.col("path"), F.col("content"))
    return (
        files.withColumn("skipped", skipped)
        .withColumn("data", data)
        .withColumn("text", decode_text(F.col("data")))
    )


# Up to this many starts of blocks are sent to every task: some 12 TB of text in blocks of 128 MB.
BROADCAST_BLOCKS = 100_000


@F.arrow_udf(T.LongType())
def bytes_before(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """For rows in scan order: the sum of the sizes before each row, within its run of equal block keys."""
    block, total = None, 0
    for blocks, sizes in batches:
        keys, sizes = blocks.to_numpy(), sizes.to_numpy()
        if not len(keys):
            yield pa.array([], pa.int64())
            continue
        before = np.cumsum(sizes) - sizes
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        start = before[first]
        if keys[0] == block:
            start[0] = -total
        before -= np.repeat(start, np.diff(np.append(first, len(keys))))
        block, total = keys[-1], before[-1] + sizes[-1]
        yield pa.array(before)


def _line_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their carriage return, in scan order, and the file and block that each one begins in.

    The reader cuts at LF, so that every line is followed by one more byte whatever ended it. A CR
    inside such a stretch ends a line as well. There the text passes through a one-byte encoding,
    which keeps the length of invalid UTF-8.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    text = F.col("value")
    inner = F.split(F.decode(text.cast("binary"), "ISO-8859-1"), "\r(?!\\z)", -1)
    pieces = F.when(text.contains("\r"), F.transform(inner, lambda piece: F.encode(piece, "ISO-8859-1").cast("string")))
    return raw.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.explode(F.coalesce(pieces, F.array(text))).alias("piece"))


def _block_starts(pieces: DataFrame) -> DataFrame:
    """``file, block, first``: where the first line of a block begins in its file, if not at 0.

    The reader leaves out a byte-order mark; the file is then longer than its lines.
    """
    blocks = pieces.groupBy("file", "block").agg(
        F.sum(F.octet_length("piece") + 1).alias("bytes"), F.max("file_size").alias("file_size"))
    file = Window.partitionBy("file")
    compressed = F.col("file").rlike(r"\.(gz|bz2|deflate|zst|lz4|snappy)$")
    mark = F.when(~compressed & (F.col("file_size") - F.sum("bytes").over(file) >= 2), 3).otherwise(0)
    earlier = F.sum("bytes").over(file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return blocks.select("file", "block", (mark + F.coalesce(earlier, F.lit(0))).alias("first")).where("first > 0")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as a line table, ready for the record parsers.

    ``path, offset, line, loaded_at, dt``: ``offset`` is the position of the line's first byte in
    its file, and 0 for the first line even after a byte-order mark, so ``(path, offset)`` identifies
    a line. ``loaded_at`` is the file's modification time, ``dt`` the business day named by a
    ``dt=YYYY-MM-DD`` folder (NULL when there is none). In compressed files, offsets count the text
    without the mark.

    Lines end at LF, CRLF or CR. A large file is read in blocks by many tasks, and the result does
    not depend on how it is divided. Only the text between two LFs has to fit a task. The files are
    read once when this is called, to learn where the blocks' first lines begin, and again
    when the result is used.
    """
    pieces = _line_pieces(spark, path)
    starts = _block_starts(pieces).checkpoint()
    if starts.count() <= BROADCAST_BLOCKS:
        starts = F.broadcast(starts)
    key, size = F.xxhash64("file", "block"), F.octet_length("piece").cast("bigint") + 1
    # Non-deterministic to the planner, so that no filter removes rows before their sizes are summed.
    placed = pieces.withColumn("before", bytes_before.asNondeterministic()(key, size)).join(starts, ["file", "block"], "left")
    begins = (F.when((F.col("block") == 0) & (F.col("before") == 0), F.lit(0))
              .when((F.col("block") > 0) & F.col("first").isNull(), F.raise_error(F.lit("the files were divided anew while being read")))
              .otherwise(F.coalesce("first", F.lit(0)) + F.col("before")))
    day = F.regexp_extract("path", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return placed.select(
        F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("path"), begins.cast("bigint").alias("offset"),
        F.rtrim(F.make_valid_utf8("piece"), F.lit("\r")).alias("line"), "loaded_at",
    ).withColumn("dt", F.when(day != "", F.to_date(day)))


def load_lines(spark: SparkSession, location: str, text_files: bool = False) -> DataFrame:
    """A line table from a stored Parquet line table, or from a folder of text files."""
    return read_line_files(spark, location) if text_files else spark.read.parquet(location)


def split_file_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, line``: one row per line of every non-hidden file."""
    decoded = decoded_files(files).where(~F.col("skipped"))
    return decoded.select(
        "path", F.posexplode(text_lines(F.col("text"))).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
