"""Helpers shared by the training-data operators.

Operators take any DataFrame and the names of the columns they need. They copy those
columns under private names first, so further columns of the input, whatever they are
called, never clash with an operator's own.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.streaming.store import new_store


_kept_model: dict[tuple, Any] = {}


def kept_model(load: Callable, *args: Any) -> Any:
    """``load(*args)``, kept by a Python worker between its tasks.

    A worker keeps one model only. It would otherwise hold those of all operators that ran in it before.
    """
    if (load, args) not in _kept_model:
        forget_model()
        _kept_model[load, args] = load(*args)
    return _kept_model[load, args]


def forget_model() -> None:
    """Free the model that an earlier operator left in this Python worker, for steps that need the memory themselves."""
    if _kept_model:
        _kept_model.clear()
        gc.collect()  # models may refer to themselves
        pa.default_memory_pool().release_unused()


def narrow(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, renamed: ``narrow(docs, id="doc_id", text="text")``."""
    return df.select(*(F.col(f"`{source}`").alias(name) for name, source in columns.items()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps then read files every executor can see; losing an executor repeats only
    the step that ran on it, and steps with ids made up on the way stay consistent.
    """
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(id_col: Column, divisor: int) -> Column:
    """crc32 of an id's decimal text, modulo ``divisor``: a split that every run repeats."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def text_key(text_col: str) -> Column:
    """Half of a text's SHA-256. With an id it names a row, also where ids are null or repeated."""
    return F.substring(F.unhex(F.sha2(F.col(f"`{text_col}`"), 256)), 1, 16)


def byte_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as one byte array, with the offsets at which each begins."""
    values = byte_values(column)
    starts = np.zeros(len(values) + 1, np.int64)
    np.cumsum([len(value) for value in values], out=starts[1:])
    return np.frombuffer(b"".join(values), np.uint8), starts


def pack(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, stored byte position by byte position so that they compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The keys that ``pack`` was given."""
    steps = np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    training: Column, rows_per_class: int) -> DataFrame:
    """``id, text, label`` of about ``rows_per_class`` training documents of each class, at most.

    ``training`` is a condition on the column ``id``. Which rows are taken depends on hashes of
    their ids. Labels other than 0 and 1 are skipped; of repeated labels the larger one counts. The
    chosen ids are sent to every task, which their bounded number allows, so texts are not shuffled.
    """
    marks = (narrow(labels, id=id_col, label=label_col).where(F.col("label").isin(0, 1) & training)
             .groupBy("id").agg(F.max("label").cast("int").alias("label")))
    counts = {row["label"]: row["count"] for row in marks.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, F.lit(min(1.0, rows_per_class / count))).otherwise(share)
    chosen = marks.where(F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5 <= share)
    return narrow(docs, id=id_col, text=text_col).join(F.broadcast(chosen), "id")
