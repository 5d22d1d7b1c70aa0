"""Alignment of two tokenizers' tokens over the same texts, to carry what one model learned over to another.

Tokenizer A is a byte-level one, B a sentence-piece one that puts a space before each text; A is given
that space too. Tokens are linked when their byte ranges overlap. Where tokens of both end at the same byte,
the text is cut, which leaves small groups of tokens that stand for each other. Each pair of token ids
is counted by the documents of the whole corpus that link it.

All documents of a batch are merged in lockstep: one NumPy state vector holds each document's next A
and B token. Every step links these, cuts where both end together, and moves on the one that ends
first, or both; finished documents leave the vector. A long document takes part as several stretches,
cut at spaces, so it does not keep the others waiting. Words are tokenized once per worker while they
fit its memory.

Special tokens written in a text are plain text. Texts that are null or empty, or that tokenizer B
does not give back byte for byte, have no tokens. Very long texts form a batch of their own. Ids may be
null or repeated, as every row is judged by itself; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.bpe import byte_letters
from tally.llm.frames import narrow, stored
from tally.sources.tables import read_table

BATCH_CHARACTERS = 4_000_000
CACHED_WORDS = 600_000
STRETCH_WORDS = 64
PAIRS_PER_ROW = 4096
# Neither tokenizer joins characters across a space that follows something other than white space. A
# last single space stays with its word, as it would be an empty text to tokenizer B.
WORD_STARTS = re.compile("(?<=[^\t-\r \x85\xa0  -     　])(?= (?s:.))")

TOKENS = ("batch bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
          "entries binary, times binary, start int, pairs array<bigint>, holders array<int>")
TOKENS_ARROW = pa.schema(
    [("batch", pa.int64()), ("id", pa.int64()), *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")],
     ("groups_sha256", pa.string()), ("entries", pa.binary()), ("times", pa.binary()), ("start", pa.int32()),
     ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32()))])


class WordTokens:
    """Token ids of words by both tokenizers, and the bytes of each token."""

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=path_b)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        special = {token.content for token in self.a.get_added_tokens_decoder().values()}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.bytes_a[number] = token.encode() if token in special else bytes(map(byte_of.__getitem__, token))
        self.bytes_b = [self._piece_bytes(number) for number in range(self.b.get_piece_size())]
        self.sizes = [np.array([len(value) for value in values]) for values in (self.bytes_a, self.bytes_b)]
        # Written forms of each id: followed by another of its side, and closing its side of a group.
        self.written = [[np.array([f"{number}{mark}" for number in range(len(values))], object) for mark in marks]
                        for values, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))]
        # Words are numbered; each number has a run of ids on both sides, or is marked as not given back.
        self.known: dict[str, int] = {}
        self.ids = [np.empty(0, np.int32), np.empty(0, np.int32)]
        self.lengths = [np.empty(0, np.int32), np.empty(0, np.int32)]
        self.broken = np.empty(0, bool)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()

    def _learn(self, new: list[str]) -> None:
        """Number and tokenize words that begin with a space."""
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        coded = ([word.ids for word in self.a.encode_batch(new, add_special_tokens=False)],
                 self.b.encode([word[1:] for word in new], num_threads=1))
        broken = np.zeros(len(new), bool)
        data = "".join(new).encode()
        for side, (own, token_bytes) in enumerate(zip(coded, (self.bytes_a, self.bytes_b))):
            lengths = np.fromiter(map(len, own), np.int32, len(own))
            ids = np.fromiter(chain.from_iterable(own), np.int32, lengths.sum())
            if b"".join(map(token_bytes.__getitem__, ids.tolist())) != data:
                broken |= [b"".join(map(token_bytes.__getitem__, word_ids)) != word.encode() for word, word_ids in zip(new, own)]
            self.ids[side] = np.concatenate([self.ids[side], ids])
            self.lengths[side] = np.concatenate([self.lengths[side], lengths])
        self.broken = np.concatenate([self.broken, broken])

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Words that count in each text; then, for both sides, the ids of all words and how many each has.

        A text with a word that is not given back has no words.
        """
        before = len(self.known)
        new = set(chain.from_iterable(texts))
        new.difference_update(self.known)
        new = sorted(new)
        if new:
            self._learn(new)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        text_of = np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(text_of, self.broken[numbers], len(texts)) == 0
        numbers = numbers[whole[text_of]]
        ids, lengths = [], []
        for own, counts in zip(self.ids, self.lengths):
            length = counts[numbers].astype(np.int64)
            first = (np.cumsum(counts, dtype=np.int64) - counts)[numbers]
            ids.append(own[np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())].astype(np.int64))
            lengths.append(length)
        if len(self.known) > CACHED_WORDS:
            self._forget(new, before)
        return np.where(whole, sizes, 0), ids, lengths

    def _forget(self, new: list[str], before: int) -> None:
        for word in new:
            del self.known[word]
        self.ids = [own[:counts[:before].sum()] for own, counts in zip(self.ids, self.lengths)]
        self.lengths = [counts[:before] for counts in self.lengths]
        self.broken = self.broken[:before]


@functools.lru_cache(maxsize=1)
def word_tokens(path_a: str, path_b: str) -> WordTokens:
    return WordTokens(path_a, path_b)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of all stretches, as token positions: ``links_a, links_b, cuts_a, cuts_b``.

    ``ends`` are the byte positions at which tokens end, ``a`` and ``b`` the first tokens of each stretch,
    and ``stop`` the A token after it.
    """
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts.append((a[both], b[both]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return (*map(np.concatenate, zip(*links)), *map(np.concatenate, zip(*cuts)))


def written_groups(tokens: WordTokens, ids: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    """The tokens of all groups in order, as text: A's ids, a bar, B's ids, a semicolon."""
    out = np.empty(len(ids[0]) + len(ids[1]), object)
    closing, group = [], []
    for own, cut in zip(ids, cuts):
        closes = np.zeros(len(own), bool)
        closes[cut] = True
        closing.append(closes)
        group.append(np.cumsum(closes) - closes)
    # A token comes after the other side's tokens of all earlier groups, and B's after A's of their own.
    first_b = np.append(0, cuts[1] + 1)
    places = np.arange(len(ids[0])) + first_b[group[0]], np.arange(len(ids[1])) + cuts[0][group[1]] + 1
    for own, closes, place, (more, last) in zip(ids, closing, places, tokens.written):
        out[place] = np.where(closes, last[own], more[own])
    return out


def align(tokens: WordTokens, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Per text its counts, digest and linked pairs; then all distinct pairs and how many texts hold each."""
    counts, ids, lengths = tokens.encode([WORD_STARTS.split(" " + text) if text else [] for text in texts])
    # First token of every word, and of every text, on both sides.
    starts = [np.append(0, np.cumsum(own)) for own in lengths]
    words_before = np.append(0, np.cumsum(counts))
    text_a, text_b = starts[0][words_before], starts[1][words_before]
    stretches = np.concatenate([np.arange(low, high, STRETCH_WORDS) for low, high in zip(words_before, words_before[1:])])
    after = np.minimum(stretches + STRETCH_WORDS, words_before[np.searchsorted(words_before, stretches, "right")])
    ends = [np.cumsum(sizes[own]) for sizes, own in zip(tokens.sizes, ids)]
    links_a, links_b, *cuts = merge(*ends, starts[0][stretches], starts[1][stretches], starts[0][after])
    cuts = [np.sort(cut) for cut in cuts]

    text_of = np.repeat(np.arange(len(texts)), np.diff(text_a))
    pairs, place = np.unique(ids[0][links_a] << 32 | ids[1][links_b], return_inverse=True)
    held, times = np.unique(text_of[links_a] * len(pairs) + place, return_counts=True)
    entries = held % max(len(pairs), 1)
    bounds = np.searchsorted(held, np.arange(len(texts) + 1) * len(pairs))
    groups = np.searchsorted(cuts[0], text_a)
    written = written_groups(tokens, ids, cuts)
    rows = []
    for i in range(len(texts)):
        own = slice(bounds[i], bounds[i + 1])
        text = "".join(written[text_a[i] + text_b[i]:text_a[i + 1] + text_b[i + 1]].tolist())[:-1]
        rows.append((int(text_a[i + 1] - text_a[i]), int(text_b[i + 1] - text_b[i]), int(groups[i + 1] - groups[i]), int(times[own].sum()),
                     hashlib.sha256(text.encode()).hexdigest() if text else "",
                     entries[own].astype("<u4").tobytes(), times[own].astype("<u4").tobytes()))
    return rows, pairs, np.bincount(entries, minlength=len(pairs))


def _align_batches(path_a: str, path_b: str):
    """A row per document, and rows with the pairs of its batch."""
    def emit(ids: list, texts: list) -> pa.RecordBatch:
        rows, pairs, holders = align(word_tokens(path_a, path_b), texts)
        # Any number no other batch has; the rows are stored, so it is drawn once.
        batch = int.from_bytes(os.urandom(8), "little", signed=True)
        documents = [dict(zip(TOKENS_ARROW.names, (batch, own_id, *row))) for own_id, row in zip(ids, rows)]
        chunks = [{"batch": batch, "start": start, "pairs": pairs[start:start + PAIRS_PER_ROW], "holders": holders[start:start + PAIRS_PER_ROW]}
                  for start in range(0, len(pairs), PAIRS_PER_ROW)]
        return pa.RecordBatch.from_pylist(documents + chunks, TOKENS_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for own_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                text = text.as_py()
                ids.append(own_id)
                texts.append(text)
                size += len(text or "")
                if size > BATCH_CHARACTERS:
                    yield emit(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield emit(ids, texts)

    return run


def _score(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of each document's links."""
    order = np.argsort(answers["place"].to_numpy())
    counts, best = answers["count"].to_numpy()[order], answers["best"].to_numpy()[order]
    sums, bests = [], []
    for entries, times in zip(documents["entries"].to_pylist(), documents["times"].to_pylist()):
        entries, times = np.frombuffer(entries, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
        sums.append(int(counts[entries] @ times))
        bests.append(int(times[best[entries]].sum()))
    kept = documents.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return kept.append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Alignments of all documents, and the corpus-wide table of linked token ids.

    The first has ``id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum``: numbers of tokens,
    groups and links; a digest of the groups; the links to the B token most often linked with their A
    token; and the sum of all links' counts. The second has ``pair, a, b, count, best``.
    """
    found = stored(narrow(docs, id=id_col, text=text_col).mapInArrow(_align_batches(path_a, path_b), TOKENS), "alignments")
    asked = found.where("pairs is not null").select("batch", "start", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "own")).select(
        "batch", (F.col("start") + F.col("at")).alias("place"), F.col("own.pairs").alias("pair"), F.col("own.holders").alias("holders"))
    totals = stored(asked.groupBy("pair").agg(F.sum("holders").alias("count")), "token-pairs")
    totals = totals.withColumn("a", F.shiftright("pair", 32))
    # One row per token of A's vocabulary, which bounds what every task is sent.
    highest = totals.groupBy("a").agg(F.max("count").alias("highest"))
    table = totals.join(F.broadcast(highest), "a").select(
        "pair", "a", F.col("pair").bitwiseAND(2 ** 32 - 1).alias("b"), "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.join(table, "pair").select(F.col("batch").alias("asked_by"), "place", "count", "best")
    documents = found.where("entries is not null").drop("start", "pairs", "holders")
    scored = documents.groupBy("batch").cogroup(answers.groupBy("asked_by")).applyInArrow(
        _score, "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint")
    return scored, table


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found, _ = aligned_tokens(read_table(spark, tables_dir, "documents"),
                              os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
