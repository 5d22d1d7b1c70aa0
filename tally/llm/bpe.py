"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton reads tokens. Its states are the tokens read last, at some point of the merge list,
and its arcs say which token may follow. It starts with one state that lets any character follow
any other. Merge number ``m`` of ``u`` and ``v`` adds one gadget: an arc for ``uv`` from every
state that had an arc for ``u``, ending where ``v`` ended, and a state after ``u`` that no longer
has an arc for ``v``. What remains are exactly the sequences that merging would produce, so each
word has one path. States differ from an earlier one by one arc, so they are stored as that
difference: whether a state has an arc is worked out from the gadgets the first time it is asked.

Words are encoded by a second automaton over their bytes, compiled from the first. Its states hold the
arcs whose labels have begun, and the one whose label ends there; as each prefix has one path,
there is exactly one. Transitions are tables that fill up as words need them, so that encoding a word
is a look-up per byte. Tokens are decoded by emitting the labels of the arcs. This serves
tokenizers that normalise by NFC and lower-casing, drop white space and mark word ends. A null text
counts as empty and has no tokens; special tokens written in a text are encoded as themselves.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.frames import kept_model, narrow
from tally.sources.tables import read_table

CACHED_CHUNKS = 200_000
CACHED_WORDS = 250_000
TEXTS_AT_ONCE = 500
KEPT_ARCS = 1_000_000
KEPT_STATES = 150_000
WORD_END = 256
NO_TOKEN = 2 ** 32 - 1
# White space as the tokenizers see it; str.split() also cuts at \x1c-\x1f.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class MergeAutomaton:
    """States and arcs built from ``merges``, a list of token pairs in order of priority."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.born = dict.fromkeys(vocabulary.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        self.usable = set(vocabulary.values())
        for time, (left, right) in enumerate(merges):
            self._add_gadget(time, vocabulary[left], vocabulary[right], vocabulary[left + right])

    def _add_gadget(self, time: int, left: int, right: int, merged: int) -> None:
        if not (left in self.usable and right in self.usable and self._has_arc(left, time, right)):
            self.usable.discard(merged)  # an earlier merge always takes one of the parts
        self.parts[merged], self.born[merged] = (left, right), time
        self.removed[left, right] = time

    def _has_arc(self, last: int, time: int, following: int) -> bool:
        """Whether the state after ``last``, as it was before merge ``time``, has the arc."""
        while True:
            if self.removed.get((last, following), time) < time:
                return False
            if self.born[last] > self.born[following]:
                # The younger state copied the one after the right part.
                last, time = self.parts[last][1], self.born[last]
            elif self.born[following] >= 0:
                # The younger arc was added beside the one for its left part.
                following, time = self.parts[following][0], self.born[following] + 1
            else:
                return True

    def follows(self, last: int, following: int) -> bool:
        """Whether the finished automaton has an arc for ``following`` after ``last``."""
        arc = last << 32 | following
        known = self.arcs.get(arc)
        if known is None:
            known = self._has_arc(last, len(self.removed), following)
            if len(self.arcs) < KEPT_ARCS:
                self.arcs[arc] = known
        return known


class State(dict):
    """Where each next byte leads; ``token`` is the arc that ends here and ``size`` its label's length."""

    __slots__ = ("automaton", "begun", "token", "size")

    def __missing__(self, symbol: int) -> State:
        self[symbol] = following = self.automaton.compile_transition(self, symbol)
        return following


class ByteAutomaton:
    """The merge automaton over bytes, with ``WORD_END`` for the mark at a word's end.

    ``labels`` gives the bytes of each token that a path can hold. They form a tree. A begun label
    is a place in that tree with the token before it, packed into one number.
    """

    def __init__(self, merges: MergeAutomaton, labels: dict[tuple[int, ...], int]) -> None:
        self.merges = merges
        self.tree: dict[int, int] = {}
        self.ends: list[tuple[int, int] | None] = [None]
        for label, token in labels.items():
            place = 0
            for symbol in label:
                place = self.tree.setdefault(place << 9 | symbol, len(self.ends))
                if place == len(self.ends):
                    self.ends.append(None)
            self.ends[place] = token, len(label)
        self.inner = {move >> 9 for move in self.tree}
        self.restart()

    def restart(self) -> None:
        """Forget all compiled states."""
        self.states: dict[tuple[int, ...], State] = {}
        self.start = self._state((NO_TOKEN,), NO_TOKEN, 0)

    def _state(self, begun: tuple[int, ...], token: int, size: int) -> State:
        state = self.states.get(begun)
        if state is None:
            state = self.states[begun] = State()
            state.automaton, state.begun, state.token, state.size = self, begun, token, size
        return state

    def compile_transition(self, state: State, symbol: int) -> State:
        begun, token, size = [], NO_TOKEN, 0
        for label in state.begun:
            place, last = label >> 32, label & NO_TOKEN
            place = self.tree.get(place << 9 | symbol)
            if place is None:
                continue
            end = self.ends[place]
            if end and token == NO_TOKEN and (last == NO_TOKEN or self.merges.follows(last, end[0])):
                token, size = end
            if place in self.inner:
                begun.append(place << 32 | last)
        return self._state((*begun, token), token, size)

    def path(self, word: bytes) -> list[int]:
        """The tokens of one word."""
        if len(self.states) > KEPT_STATES:
            self.restart()
        state = self.start
        passed = [state := state[byte] for byte in word]
        state = state[WORD_END]
        tokens, place = [state.token], len(word) + 1 - state.size
        while place:
            state = passed[place - 1]
            tokens.append(state.token)
            place -= state.size
        return tokens[::-1]


class WordBpe:
    """Encoder and decoder of one tokenizer file with word-end marks."""

    def __init__(self, tokenizer_path: str) -> None:
        with open(tokenizer_path, encoding="utf-8") as file:
            definition = json.load(file)
        model = definition["model"]
        self.end = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.labels = {number: text for text, number in (vocabulary | self.special).items()}
        self.automaton = MergeAutomaton(vocabulary, [tuple(pair) for pair in model["merges"]])
        self.bytes = ByteAutomaton(self.automaton, self._arc_labels(vocabulary))
        pattern = next(step["pattern"]["Regex"] for step in definition["pre_tokenizer"]["pretokenizers"]
                       if step["type"] == "Split")
        self.words = regex.compile(pattern)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Chunks as written, and the lower-case words in them, which many chunks share.
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _arc_labels(self, vocabulary: dict[str, int]) -> dict[tuple[int, ...], int]:
        """The bytes of each token that the automaton can reach; special tokens are not among them."""
        values = {letter: byte for byte, letter in byte_letters().items()}
        labels = {}
        for text, token in vocabulary.items():
            letters = text.removesuffix(self.end)
            if token in self.automaton.usable and (self.automaton.born[token] >= 0 or len(letters) == 1):
                labels[(*map(values.__getitem__, letters), *([WORD_END] if letters != text else []))] = token
        return labels

    def encode_word(self, word: str) -> list[int]:
        """The automaton's path for one pre-split word."""
        return self.bytes.path(word.encode("utf-8", "replace"))

    def _encode_chunk(self, chunk: str) -> bytes:
        found = []
        for part in self.specials.split(chunk) if self.specials else [chunk]:
            if part in self.special:
                found.append(struct.pack("<i", self.special[part]))
                continue
            if part.isascii():
                plain = part.lower()
            else:
                # Each character is lower-cased on its own, so a final sigma stays an ordinary one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(plain):
                ids = self.known_words.get(word)
                if ids is None:
                    tokens = self.encode_word(word)
                    ids = struct.pack(f"<{len(tokens)}i", *tokens)
                    if len(self.known_words) < CACHED_WORDS:
                        self.known_words[word] = ids
                found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers; no token crosses white space."""
        chunks = SPACES.split(text) if any(mark in text for mark in "\x1c\x1d\x1e\x1f") else text.split()
        found = list(map(self.known.get, chunks))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = ids = self._encode_chunk(chunks[i])
                if len(self.known) < CACHED_CHUNKS:
                    self.known[chunks[i]] = ids
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs with these ids, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def load(tokenizer_path: str) -> WordBpe:
    """The compiled tokenizer, kept by each Python worker between its tasks."""
    return kept_model(WordBpe, tokenizer_path)


def _encode_all(texts: pa.Array, tokenizer: WordBpe) -> pa.Array:
    """An array of ids for each text; few texts are handled at once, to save memory."""
    if len(texts) > TEXTS_AT_ONCE:
        return pa.concat_arrays([_encode_all(texts.slice(start, TEXTS_AT_ONCE), tokenizer)
                                 for start in range(0, len(texts), TEXTS_AT_ONCE)])
    ids = [tokenizer.encode(value or "") for value in texts.to_pylist()]
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(value) // 4 for value in ids], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _decode_all(arrays: pa.Array, tokenizer: WordBpe) -> pa.Array:
    """The text of each array of ids; null counts as empty."""
    values, offsets = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
    return pa.array([tokenizer.decode(values[low:high].tolist()) for low, high in zip(offsets, offsets[1:])], pa.string())


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids of each text as an array of integers."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def run(texts: pa.Array) -> pa.Array:
        return _encode_all(texts, load(tokenizer_path))

    return run(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of each array of token ids."""

    @F.arrow_udf(T.StringType())
    def run(arrays: pa.Array) -> pa.Array:
        return _decode_all(arrays, load(tokenizer_path))

    return run(ids)


def encode_and_decode(text: Column, tokenizer_path: str) -> Column:
    """``ids`` of each text and ``text``, what they decode to.

    Spark would encode a text anew for ``encode`` and for each ``decode`` of its result; here it is encoded once.
    """

    @F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType())]))
    def run(texts: pa.Array) -> pa.Array:
        tokenizer = load(tokenizer_path)
        ids = _encode_all(texts, tokenizer)
        return pa.StructArray.from_arrays([ids, _decode_all(ids, tokenizer)], ["ids", "text"])

    return run(text)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both results."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = narrow(read_table(spark, tables_dir, "documents"), doc_id="doc_id", text="text").select(
        "doc_id", encode_and_decode(F.col("text"), path).alias("coded"))
    decimals = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
                        F.sha2(decimals.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))
