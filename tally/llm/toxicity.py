"""Toxicity by gradient-boosted trees over dense features, calibrated by isotonic regression.

Features of a text are densities of abusive words, how near they stand to second-person words, and
rates of capitals, exclamation marks and disguised words such as ``l0ser`` or ``l*ser``. Abusive
words and word stems are learned from one part of the labelled rows, the trees from a second and
the calibration from a third, so no part judges itself. Near copies of a labelled text count once.

Null, empty and white-space texts have no words, so all their features are 0. Without labels of
both classes every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.frames import forget_model, kept_model, labelled_sample, narrow, remainder, stored
from tally.llm.similar import shingle_set
from tally.sources.tables import read_table

TRAINING_TEXTS = 12_000
LEXICON_ENTRIES = 4000
CACHED_WORDS = 300_000
STEM_LENGTHS = (4, 5, 6)
NEAR = 3
TEXTS_AT_ONCE = 500
SKETCH_FACTORS = np.array([1, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = {"you", "your", "yours", "you're", "u", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "te", "ton", "ta", "vous", "votre", "tú", "ti", "vosotros", "usted", "ustedes"}
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi", "*._-'")

ABUSIVE, ADDRESS, DISGUISED, CAPITALS, SHOUT, SYMBOLS, SUSPECT = 1, 2, 4, 8, 16, 32, 64
FEATURES = 12


def plain_form(word: str) -> tuple[str, bool]:
    """A word in lower case without outer punctuation, and whether letters had to be restored."""
    core = re.sub(r"^\W+|\W+$", "", word.lower())
    if core.isalpha() or not any(map(str.isalpha, core)):
        return core, False
    return core.translate(DISGUISES), True


def entries(word: str) -> Iterator[str]:
    """What a lexicon may hold of a word: the word itself, and its stems marked by ``*``."""
    yield word
    for length in STEM_LENGTHS:
        if len(word) > length:
            yield word[:length] + "*"


def _sketch(text: str) -> int:
    """A hash of three min-hashes of a text's five-word shingles: near copies mostly share it, other texts do not."""
    found = shingle_set(text.encode("utf-8", "replace"), 5)
    if not len(found):
        return 0
    smallest = np.array([(found * factor).min() for factor in SKETCH_FACTORS])
    return int.from_bytes(xxhash.xxh3_64_digest(smallest.tobytes()), "big", signed=True)


@F.arrow_udf(T.LongType())
def text_sketch(texts: pa.Array) -> pa.Array:
    forget_model()
    return pa.array([_sketch(text.as_py() or "") for text in texts], pa.int64())


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, how many texts of each class hold each lexicon entry."""
    for batch in batches:
        found = (Counter(), Counter())
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = {plain_form(word)[0] for word in (text or "").split()}
            found[label].update({entry for word in words if len(word) > 2 for entry in entries(word)})
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({
            "entry": pa.array(names, pa.string()), "clean": pa.array([found[0][name] for name in names], pa.int64()),
            "toxic": pa.array([found[1][name] for name in names], pa.int64())})


def learn_lexicon(sample: DataFrame) -> dict[str, bool]:
    """The ``LEXICON_ENTRIES`` entries that tell toxic texts (``text, label``) apart best.

    An entry is abusive (True) when it stands in at least two in a hundred toxic texts and almost
    no others; entries that are rarer or less telling are merely suspect (False).
    """
    texts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    clean, toxic = texts.get(0, 0), texts.get(1, 0)
    odds = F.log(((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
    often = F.col("toxic") >= max(3, 0.02 * toxic)
    best = (sample.select("text", "label").mapInArrow(_entry_counts, "entry string, clean bigint, toxic bigint")
            .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .withColumn("odds", odds).withColumn("abusive", often & (F.col("odds") > 3))
            .where(F.col("abusive") | (F.col("odds") > 2) & (F.col("toxic") >= max(3, toxic // 200)))
            .orderBy(F.desc("abusive"), F.desc("odds"), "entry").limit(LEXICON_ENTRIES))
    return {row["entry"]: row["abusive"] for row in best.collect()}


class WordMarks(dict):
    """Marks of each written word, worked out once and kept.

    Once there are ``CACHED_WORDS``, all are forgotten; common words soon return.
    """

    def __init__(self, lexicon: dict[str, bool]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        plain, restored = plain_form(word)
        found = [self.lexicon[entry] for entry in entries(plain) if entry in self.lexicon]
        abusive = any(found)
        marks = (ABUSIVE * abusive | ADDRESS * (plain in SECOND_PERSON) | DISGUISED * (restored and abusive)
                 | CAPITALS * (len(word) > 1 and word.isupper()) | SHOUT * (word[-1] in "!?")
                 | SYMBOLS * (restored or not word.isalpha()) | SUSPECT * (bool(found) and not abusive))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = marks
        return marks


def word_marks(*lexicon: tuple[str, bool]) -> WordMarks:
    return WordMarks(dict(lexicon))


def text_features(texts: pa.Array, marks: WordMarks) -> np.ndarray:
    """One row of dense features for each text; few texts are handled at once, to save memory."""
    if len(texts) > TEXTS_AT_ONCE:
        return np.concatenate([text_features(texts.slice(start, TEXTS_AT_ONCE), marks)
                               for start in range(0, len(texts), TEXTS_AT_ONCE)])
    gap = [0] * NEAR
    codes, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        words = (text or "").split()
        counts[i] = len(words)
        codes.extend(map(marks.__getitem__, words))
        codes.extend(gap)
    codes = np.array(codes, np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts + NEAR)
    total = lambda flags: np.bincount(owner, flags, len(texts))
    abusive, address = (codes & ABUSIVE) > 0, (codes & ADDRESS) > 0
    beside = address.copy()
    for shift in range(1, NEAR + 1):
        beside[shift:] |= address[:-shift]
        beside[:-shift] |= address[shift:]
    hits, suspects, size = total(abusive), total((codes & SUSPECT) > 0), np.maximum(counts, 1)
    return np.column_stack([
        hits / size, np.log1p(hits), total(abusive & beside) / size, total(address) / size,
        total((codes & DISGUISED) > 0) / size, total((codes & CAPITALS) > 0) / size, total((codes & SHOUT) > 0) / size,
        total((codes & SYMBOLS) > 0) / size, np.log1p(counts), hits / np.sqrt(size),
        suspects / size, np.log1p(suspects)])


def features(text: Column, lexicon: dict[str, bool]) -> Column:
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def compute(texts: pa.Array) -> pa.Array:
        values = text_features(texts, kept_model(word_marks, *lexicon.items()))
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * FEATURES, pa.array(values.ravel()))

    return compute(text)


class BoostedTrees:
    """Trees of depth three fitted one after another to the log loss, on binned features."""

    DEPTH, ROUNDS, RATE, BINS = 3, 40, 0.2, 32

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.BINS)[1:-1])) for column in rows.T]
        binned = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)])
        share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        total = np.full(len(rows), self.start)
        for _ in range(self.ROUNDS):
            chance = 1 / (1 + np.exp(-total))
            slope, curve = chance - labels, chance * (1 - chance) + 1e-9
            node, splits = np.zeros(len(rows), np.int64), []
            for level in range(self.DEPTH):
                column, cut = self._best_splits(binned, node, 2 ** level, slope, curve)
                splits.append((column, np.array([edges[c][min(k, len(edges[c]) - 1)] for c, k in zip(column, cut)])))
                node = 2 * node + (binned[np.arange(len(rows)), column[node]] > cut[node])
            leaves = 2 ** self.DEPTH
            values = -self.RATE * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + 1)
            total += values[node]
            self.trees.append((splits, values))
        return self

    def _best_splits(self, binned, node, nodes, slope, curve) -> tuple[np.ndarray, np.ndarray]:
        best, column, cut = np.full(nodes, -np.inf), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        for c in range(binned.shape[1]):
            key = node * self.BINS + binned[:, c]
            left_slope, left_curve = (np.bincount(key, value, nodes * self.BINS).reshape(nodes, -1).cumsum(axis=1)
                                      for value in (slope, curve))
            right_slope, right_curve = left_slope[:, -1:] - left_slope, left_curve[:, -1:] - left_curve
            gain = left_slope ** 2 / (left_curve + 1) + right_slope ** 2 / (right_curve + 1)
            at = gain.argmax(axis=1)
            better = gain[np.arange(nodes), at] > best
            best[better], column[better], cut[better] = gain[np.arange(nodes), at][better], c, at[better]
        return column, cut

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """The sum of all trees: the log odds before calibration."""
        total = np.full(len(rows), self.start)
        for splits, values in self.trees:
            node = np.zeros(len(rows), np.int64)
            for column, cut in splits:
                node = 2 * node + (rows[np.arange(len(rows)), column[node]] > cut[node])
            total += values[node]
        return total


def isotonic(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing map from margins to probabilities, as points to interpolate."""
    places, place = np.unique(margins, return_inverse=True)
    blocks: list[list[float]] = []
    for low, wins, size in zip(places, np.bincount(place, labels), np.bincount(place)):
        blocks.append([wins, size, low, low])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            wins, size, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + wins, blocks[-1][1] + size, blocks[-1][2], high]
    return (np.array([edge for block in blocks for edge in block[2:]]),
            np.array([block[0] / block[1] for block in blocks for _ in range(2)]))


class ToxicityModel:
    """A lexicon, trees over its features, and the calibration of their sum."""

    def __init__(self, lexicon: dict[str, bool], trees: BoostedTrees, points: tuple[np.ndarray, np.ndarray]) -> None:
        self.lexicon, self.trees, self.points = lexicon, trees, points

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margin(rows), *self.points) if len(rows) else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel | None:
    """A model fitted to the labelled rows that meet ``training``; None without two classes."""
    rows = labelled_sample(docs, labels, id_col, text_col, label_col, training, TRAINING_TEXTS)
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(10))
    sample = stored(rows.withColumn("sketch", text_sketch("text")).dropDuplicates(["sketch", "label"])
                    .select("id", "text", "label", part.alias("part")), "toxicity-sample")
    lexicon = learn_lexicon(sample.where("part < 4"))
    known = sample.where("part >= 4").select("id", "part", "label", features(F.col("text"), lexicon).alias("row"))
    known = known.toArrow().sort_by("id")
    marks, part = known["label"].to_numpy().astype(float), known["part"].to_numpy()
    table = np.array(known["row"].to_pylist(), float).reshape(len(marks), FEATURES)
    fitted, held = part < 8, part >= 8
    if len(set(marks[fitted].tolist())) < 2:
        return None
    trees = BoostedTrees().fit(table[fitted], marks[fitted])
    judged = held if len(set(marks[held].tolist())) == 2 else fitted
    return ToxicityModel(lexicon, trees, isotonic(trees.margin(table[judged]), marks[judged]))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """The probability that each text is toxic."""
    if model is None:
        return F.lit(0.0)
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts, kept_model(word_marks, *model.lexicon.items()))))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the ids are held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"), remainder(F.col("id"), 3) != 1)
    scored = narrow(docs, doc_id="doc_id", text="text").select(
        "doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
