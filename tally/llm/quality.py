"""Text quality by a small convolutional network over raw bytes.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned filters slide
over each chunk and their strongest responses are kept. The mean and the maximum of these over
all chunks go through one hidden layer and give the probability that the text is good.

The network is trained here in numpy, on at most ``TRAINING_TEXTS`` labelled texts of each class,
and scores texts inside Spark tasks, a bounded number of chunks at a time. Null and empty texts
are one chunk of padding and get a score like any other. Without labels of both classes every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.frames import byte_values, labelled_sample, narrow, remainder
from tally.sources.tables import read_table

TRAINING_TEXTS = 1500
CHUNK, STEP, WIDTH, FILTERS, HIDDEN = 256, 224, 6, 24, 16
CHUNKS_AT_ONCE = 256


def chunks_of(text: bytes) -> np.ndarray:
    """The text as rows of ``CHUNK`` bytes that overlap, the last one padded with zeros."""
    count = max(1, -(-(len(text) - (CHUNK - STEP)) // STEP))
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteNetwork:
    """Filters, one hidden layer and a logistic output; ``fit`` minimises the log loss with Adam."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "inner": rng.normal(0, 0.2, (2 * FILTERS, HIDDEN)).astype(np.float32),
            "inner_bias": np.zeros(HIDDEN, np.float32),
            "outer": rng.normal(0, 0.2, HIDDEN).astype(np.float32),
            "outer_bias": np.zeros(1, np.float32),
        }

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk, and where it is."""
        best = np.empty((len(chunks), FILTERS), np.float32)
        place = np.empty((len(chunks), FILTERS), np.int64)
        length = CHUNK - WIDTH + 1
        for low in range(0, len(chunks), CHUNKS_AT_ONCE):
            part = chunks[low:low + CHUNKS_AT_ONCE]
            total = np.take(self.weights["filters"][0], part[:, :length], axis=0)
            for offset in range(1, WIDTH):
                total += np.take(self.weights["filters"][offset], part[:, offset:offset + length], axis=0)
            place[low:low + CHUNKS_AT_ONCE] = at = total.argmax(axis=1)
            best[low:low + CHUNKS_AT_ONCE] = np.take_along_axis(total, at[:, None, :], axis=1)[:, 0]
        return np.tanh(best / WIDTH), place

    def _combine(self, pooled: np.ndarray, starts: np.ndarray, counts: np.ndarray):
        means = np.add.reduceat(pooled, starts) / counts[:, None]
        peaks = np.maximum.reduceat(pooled, starts)
        features = np.hstack([means, peaks])
        hidden = np.tanh(features @ self.weights["inner"] + self.weights["inner_bias"])
        logit = hidden @ self.weights["outer"] + self.weights["outer_bias"][0]
        return peaks, features, hidden, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of the good class for each text."""
        if not texts:
            return np.zeros(0)
        parts = [chunks_of(text) for text in texts]
        counts = np.array([len(part) for part in parts])
        pooled, _ = self.responses(np.concatenate(parts))
        return self._combine(pooled, np.cumsum(counts) - counts, counts)[3].astype(np.float64)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32,
            rate: float = 0.01, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        parts = [chunks_of(text) for text in texts]
        share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for low in range(0, len(order), batch):
                chosen = order[low:low + batch]
                gradients = self._gradients([parts[i] for i in chosen], labels[chosen], importance[chosen])
                step += 1
                for name, gradient in gradients.items():
                    first[name] += 0.1 * (gradient - first[name])
                    second[name] += 0.001 * (gradient ** 2 - second[name])
                    moved = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
                    self.weights[name] -= rate * (1 - epoch / epochs) * moved
        return self

    def _gradients(self, parts: list[np.ndarray], labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        counts = np.array([len(part) for part in parts])
        chunks, starts = np.concatenate(parts), np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(parts)), counts)
        pooled, place = self.responses(chunks)
        peaks, features, hidden, probability = self._combine(pooled, starts, counts)
        error = ((probability - labels) * importance / len(parts)).astype(np.float32)
        to_hidden = np.outer(error, self.weights["outer"]) * (1 - hidden ** 2)
        to_features = to_hidden @ self.weights["inner"].T
        to_pooled = (to_features[:, :FILTERS] / counts[:, None])[owner]
        to_pooled += np.where(pooled == peaks[owner], to_features[owner, FILTERS:], 0)
        to_filters = to_pooled * (1 - pooled ** 2) / WIDTH
        filters = np.empty_like(self.weights["filters"])
        rows, columns = np.arange(len(chunks))[:, None], np.arange(FILTERS)
        for offset in range(WIDTH):
            cell = chunks[rows, place + offset].astype(np.int64) * FILTERS + columns
            filters[offset] = np.bincount(cell.ravel(), to_filters.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        return {"filters": filters, "inner": features.T @ to_hidden, "inner_bias": to_hidden.sum(axis=0),
                "outer": hidden.T @ error, "outer_bias": error.sum(keepdims=True)}


def train(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> ByteNetwork | None:
    """A network fitted to a sample of the labelled rows that meet ``training``; None without two classes."""
    rows = labelled_sample(docs, labels, id_col, text_col, label_col, training, TRAINING_TEXTS).toArrow().sort_by("id")
    marks = rows["label"].to_numpy().astype(np.float32)
    if len(set(marks.tolist())) < 2:
        return None
    return ByteNetwork().fit(byte_values(rows["text"]), marks)


def quality_score(text: Column, network: ByteNetwork | None) -> Column:
    """The network's probability for each text."""
    if network is None:
        return F.lit(0.5)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        values = byte_values(texts)
        return pa.array(np.concatenate([network.score(values[low:low + 64]) for low in range(0, len(values), 64)]
                                       or [np.zeros(0)]), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids are held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    network = train(docs, read_table(spark, tables_dir, "labels"), remainder(F.col("id"), 5) != 0)
    scored = narrow(docs, doc_id="doc_id", text="text").select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
