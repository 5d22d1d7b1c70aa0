"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair occurred, how
often the word occurred, and a uniform one. The shares of the mixture depend on how often the
preceding word occurred, in buckets of powers of two. Expectation-maximisation learns them on a
tenth of the training documents, whose own occurrences are taken out of the counts.

All training documents are counted. Documents are handled in blocks: each block asks for the counts of
the distinct words and pairs it holds, one task per range of hashes adds them up over all blocks,
and every block gets back just what it asked for. A frequent word is therefore one number per
block, not a row per occurrence.

Words are runs of characters other than ASCII white space, with A-Z lower-cased, and each text ends
with an end token. A null or empty text is one end token. Null ids are scored like others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.frames import byte_values, narrow, pack, remainder, stored, unpack
from tally.llm.similar import word_hashes
from tally.sources.tables import read_table

BLOCK_BYTES = 6_000_000
END = np.uint64(0x51ED270B7F4A7C15)
BUCKETS, BINS_PER_DOUBLING, NEVER = 48, 8, -10_000
SCORE_SCHEMA = "id bigint, tokens bigint, known bigint, base double, score double"


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, end tokens included, and where each text begins."""
    parts, starts = [], np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words = word_hashes(text)
        parts += [words, END[None]]
        starts[i + 1] = starts[i] + len(words) + 1
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), starts


def gram_keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token, of the token before it, and of the pair; keys of single tokens are odd.

    The token before a text's first one is the end token of another, which means the same.
    """
    before = np.concatenate([END[None], tokens[:-1]])
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) ^ (tokens + (before >> np.uint64(29)))) * np.uint64(0xD6E8FEB86659FD93)
    pairs ^= pairs >> np.uint64(32)
    return tokens | np.uint64(1), before | np.uint64(1), pairs & ~np.uint64(1)


def _ask(parts: int):
    """The distinct keys of a block with their training counts, a row for each range of keys."""
    def run(block: pa.Table) -> pa.Table:
        tokens, starts = token_hashes(byte_values(block["text"].combine_chunks()))
        words, _, pairs = gram_keys(tokens)
        training = np.repeat(block["training"].to_numpy(zero_copy_only=False).astype(np.int64), np.diff(starts))
        keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([training, training]), len(keys)).astype(np.int32)
        part = np.minimum(keys // np.uint64((2 ** 64 - 1) // parts), parts - 1).astype(np.int64)
        ends = np.searchsorted(part, np.arange(parts + 1))
        asked = np.flatnonzero(np.diff(ends))
        return pa.table({
            "block": pa.array(np.full(len(asked), block["block"][0].as_py()), pa.int64()),
            "part": pa.array(asked, pa.int64()),
            "keys": pa.array([pack(keys[ends[p]:ends[p + 1]]) for p in asked], pa.binary()),
            "counts": pa.array([counts[ends[p]:ends[p + 1]].tobytes() for p in asked], pa.binary())})

    return run


def _answer(part: pa.Table) -> pa.Table:
    """Total counts for every key that some block asked for, in the order in which it asked."""
    asked = [unpack(packed) for packed in part["keys"].to_pylist()]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(place, np.frombuffer(b"".join(part["counts"].to_pylist()), np.int32), len(keys)).astype(np.int64)
    words = totals[(keys & np.uint64(1)) == 1]
    ends = np.cumsum([len(block) for block in asked])
    size = part.num_rows
    return pa.table({
        "block": part["block"], "part": part["part"],
        "totals": pa.array([block.tobytes() for block in np.split(totals[place], ends[:-1])], pa.binary()),
        "tokens": pa.array(np.full(size, words.sum()), pa.int64()),
        "types": pa.array(np.full(size, np.count_nonzero(words)), pa.int64())})


class BlockCounts:
    """Counts of each token of a block, of the token before it, and of the pair."""

    def __init__(self, block: pa.Table, answers: pa.Table) -> None:
        tokens, self.starts = token_hashes(byte_values(block["text"].combine_chunks()))
        words, before, pairs = gram_keys(tokens)
        keys = np.unique(np.concatenate([words, pairs]))
        totals = np.frombuffer(b"".join(answers.sort_by("part")["totals"].to_pylist()), np.int64)
        look_up = lambda asked: totals[np.minimum(np.searchsorted(keys, asked), len(keys) - 1)]
        self.word, self.pair = look_up(words), look_up(pairs)
        self.before = look_up(before)


def estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """Rows of the pair's, the word's and the uniform estimate."""
    return np.stack([pair / np.maximum(before, 1), word / max(tokens, 1), np.full(len(word), 1 / (types + 1))])


def bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(np.int64), BUCKETS - 1)


def _held_out_cells(tokens: int, types: int):
    """How often each combination of estimates occurs in a block, without the occurrence itself."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("bucket", "pair", "word", "times")})
        counts = BlockCounts(block, answers)
        less = lambda values: np.maximum(values - 1, 0)
        pair, word, uniform = estimates(less(counts.word), less(counts.before), less(counts.pair), tokens - 1, types)
        with np.errstate(divide="ignore"):
            bins = [np.where(share > 0, np.round(np.log2(share / uniform) * BINS_PER_DOUBLING), NEVER).astype(np.int64)
                    for share in (pair, word)]
        cells, times = np.unique(np.stack([bucket(less(counts.before)), *bins]), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "pair": cells[1], "word": cells[2], "times": times.astype(np.int64)})

    return run


def learn_mixture(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Shares of the three estimates for each bucket, by expectation-maximisation.

    ``cells`` has rows of bucket, binned pair and word estimate (relative to the uniform one) and
    count. A bucket without cells keeps the shares learned over all of them.
    """
    ratio = lambda bins: np.where(bins == NEVER, 0.0, 2.0 ** (bins / BINS_PER_DOUBLING))

    def fit(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
        shares = start
        likely = np.stack([ratio(rows[:, 1]), ratio(rows[:, 2]), np.ones(len(rows))])
        for _ in range(rounds):
            parts = shares[:, None] * likely
            shares = (parts / parts.sum(axis=0) * rows[:, 3]).sum(axis=1) + 1e-3
            shares = shares / shares.sum()
        return shares

    whole = fit(cells, np.full(3, 1 / 3)) if len(cells) else np.full(3, 1 / 3)
    return np.stack([fit(cells[cells[:, 0] == number], whole) if (cells[:, 0] == number).any() else whole
                     for number in range(BUCKETS)])


def _score(mixture: np.ndarray, tokens: int, types: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "tokens": pa.array([], pa.int64()), "known": pa.array([], pa.int64()),
                             "base": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})
        counts = BlockCounts(block, answers)
        shares = mixture[bucket(counts.before)].T
        mixed = (shares * estimates(counts.word, counts.before, counts.pair, tokens, types)).sum(axis=0)
        base = np.log10((counts.word + 0.1) / (tokens + 0.1 * (types + 1)))
        by_text = lambda values: np.add.reduceat(values, counts.starts[:-1])
        return pa.table({"id": block["id"], "tokens": pa.array(np.diff(counts.starts), pa.int64()),
                         "known": pa.array(by_text((counts.word > 0).astype(np.int64)), pa.int64()),
                         "base": by_text(base), "score": by_text(np.log10(mixed))})

    return run


def block_number(blocks: int) -> Column:
    """The block of each row of ``id, text, training``.

    Documents that teach the mixture have blocks of their own, with negative numbers. Texts count
    besides ids, so that rows without an id are dealt out too.
    """
    tenth = F.col("training") & (F.pmod(F.xxhash64("id", "text", F.lit("mixture")), F.lit(10)) == 0)
    number = F.pmod(F.xxhash64("id", "text", F.lit("block")), F.lit(blocks))
    return F.when(tenth, -1 - F.floor(number / 10)).otherwise(number)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """``id, tokens, known, base, score`` for every document, and the number of training tokens.

    ``training`` is a condition on the column ``id``. ``score`` is the model's log10 probability of the
    text. ``base`` is that of single words with 0.1 added to each count, and ``known`` counts
    the tokens that occur in the training documents.
    """
    texts = narrow(docs, id=id_col, text=text_col).withColumn("training", F.coalesce(training, F.lit(False)))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = texts.withColumn("block", block_number(blocks))
    answers = stored(texts.groupBy("block").applyInArrow(_ask(blocks), "block bigint, part bigint, keys binary, counts binary")
                     .groupBy("part").applyInArrow(_answer, "block bigint, part bigint, totals binary, tokens bigint, types bigint"),
                     "counts")
    ranges = answers.groupBy("part").agg(F.max("tokens").alias("tokens"), F.max("types").alias("types"))
    tokens, types = (value or 0 for value in ranges.agg(F.sum("tokens"), F.sum("types")).first())
    cells = (texts.where("block < 0").groupBy("block").cogroup(answers.where("block < 0").groupBy("block"))
             .applyInArrow(_held_out_cells(tokens, types), "bucket bigint, pair bigint, word bigint, times bigint")
             .groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times")).toArrow())
    mixture = learn_mixture(np.stack([column.to_numpy() for column in cells.columns], axis=1).astype(float))
    scores = (texts.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(_score(mixture, tokens, types), SCORE_SCHEMA))
    return scores, tokens


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the ids are held out from the counts."""
    scores, tokens = score_texts(read_table(spark, tables_dir, "documents"), remainder(F.col("id"), 10) != 0)
    return scores.select(F.col("id").alias("doc_id"), (remainder(F.col("id"), 10) == 0).alias("held_out"),
                         F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
                         F.lit(tokens).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score")
