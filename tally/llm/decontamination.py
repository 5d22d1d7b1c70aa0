"""Find training documents that contain test items of a benchmark.

The test items are indexed for BM25: for each word the items that hold it, with the word's share of
the item's total weight. Every document is cut into passages that overlap by the longest item, so
each copied item lies whole in one of them, and every passage is a query. Block-max WAND
returns all items of which a passage covers at least ``MIN_SHARE`` of the weight, and skips items and
blocks of items whose upper bounds stay below it. An item counts as leaked when the passage also
holds at least ``MIN_OVERLAP`` of its five-word shingles, and of its answer's if there is one.

Words are compared in lower case and without punctuation. Items without words never match, and
neither do null or empty documents. Items with a null id are reported under it; repeated items or
documents give a row for each distinct pair of ids.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.frames import narrow, stored, text_key
from tally.sources.tables import read_table
from tally.streaming.store import new_store

MIN_SHARE, MIN_OVERLAP, SHINGLE = 0.6, 0.8, 5
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
BLOCK_ITEMS, GROUPS = 16, 64
INDEX_BYTES = 4_000_000
WORD = re.compile(r"\w+")
LEAK_SCHEMA = "doc bigint, key binary, item bigint, share double, overlap double"


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words, or all words as one run when there are fewer."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class Postings:
    """The items that hold one word, in ascending order, with bounds for all and for each block."""

    def __init__(self, items: list[int], weights: list[float]) -> None:
        self.items, self.weights, self.bound = items, weights, max(weights)
        self.bounds: dict[int, float] = defaultdict(float)
        for item, weight in zip(items, weights):
            self.bounds[item // BLOCK_ITEMS] = max(self.bounds[item // BLOCK_ITEMS], weight)


class ItemIndex:
    """An inverted index of test items given as ``(id, question, answer)``."""

    def __init__(self, items: list[tuple[int | None, str | None, str | None]]) -> None:
        self.ids = [item[0] for item in items]
        words = [WORD.findall(f"{question or ''} {answer or ''}".lower()) for _, question, answer in items]
        self.questions = [shingles(WORD.findall((question or "").lower())) for _, question, _ in items]
        self.answers = [shingles(WORD.findall((answer or "").lower())) for _, _, answer in items]
        self.longest = max(map(len, words), default=0)
        holders = Counter(word for item in words for word in set(item))
        mean = sum(map(len, words)) / max(1, len(words)) or 1
        lists: dict[str, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for number, item in enumerate(words):
            norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(item) / mean)
            weights = {word: math.log(1 + (len(items) - holders[word] + 0.5) / (holders[word] + 0.5))
                       * times * (SATURATION + 1) / (times + norm) for word, times in Counter(item).items()}
            total = sum(weights.values())
            for word, weight in weights.items():
                lists[word][0].append(number)
                lists[word][1].append(weight / total)
        self.postings = {word: Postings(*columns) for word, columns in lists.items()}
        # Row 0 is for words of no item; the others bound a word's weight in each group of items.
        self.rows = {word: row for row, word in enumerate(self.postings, 1)}
        self.group_bounds = np.zeros((len(self.rows) + 1, GROUPS), np.float32)
        for word, row in self.rows.items():
            for item, weight in zip(self.postings[word].items, self.postings[word].weights):
                group = item * GROUPS // len(items)
                self.group_bounds[row, group] = max(self.group_bounds[row, group], weight)

    def search(self, words: set[str], least: float = MIN_SHARE) -> list[tuple[int, float]]:
        """All items of whose weight ``words`` cover at least ``least``, by block-max WAND."""
        found = []
        lists = [[postings.items[0], 0, postings] for word in words if (postings := self.postings.get(word))]
        while lists:
            lists.sort(key=lambda entry: entry[0])
            bound, pivot = 0.0, None
            for place, (item, _, postings) in enumerate(lists):
                bound += postings.bound
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                break
            while place + 1 < len(lists) and lists[place + 1][0] == pivot:
                place += 1
            block = pivot // BLOCK_ITEMS
            if sum(entry[2].bounds.get(block, 0.0) for entry in lists[:place + 1]) < least:
                # Nothing in this block can reach the bound before another list joins in.
                target = (block + 1) * BLOCK_ITEMS
                if place + 1 < len(lists):
                    target = min(target, lists[place + 1][0])
            elif lists[0][0] == pivot:
                share = sum(postings.weights[at] for _, at, postings in lists[:place + 1])
                if share >= least:
                    found.append((pivot, share))
                target = pivot + 1
            else:
                target = pivot
            for entry in lists[:place + 1]:
                if entry[0] < target:
                    items = entry[2].items
                    entry[1] = bisect_left(items, target, entry[1])
                    entry[0] = items[entry[1]] if entry[1] < len(items) else -1
            lists = [entry for entry in lists if entry[0] >= 0]
        return found

    def leaks(self, text: str) -> dict[int, tuple[float, float]]:
        """Items found in a text, with the share of weight and of shingles its best passage holds."""
        words = WORD.findall(text.lower())
        if not self.longest or not words:
            return {}
        rows = np.fromiter((self.rows.get(word, 0) for word in words), np.int64, len(words))
        best: dict[int, tuple[float, float]] = {}
        for start in range(0, max(1, len(words) - self.longest), self.longest):
            stop = min(len(words), start + 2 * self.longest)
            # Most passages are done here: their words' bounds add up to too little in every group.
            if self.group_bounds[np.unique(rows[start:stop])].sum(axis=0).max() < MIN_SHARE - 1e-4:
                continue
            passage = words[start:stop]
            runs = None
            for item, share in self.search(set(passage)):
                runs = runs or {tuple(passage[i:i + size]) for size in range(1, SHINGLE + 1)
                                for i in range(len(passage) - size + 1)}
                overlap = min(len(part & runs) / len(part) for part in (self.questions[item], self.answers[item]) if part)
                if overlap >= MIN_OVERLAP and (overlap, share) > best.get(item, (0.0, 0.0))[::-1]:
                    best[item] = (share, overlap)
        return best


def _search_documents(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, key, index.ids[item], share, overlap)
                    for doc, key, text in zip(*(batch[name].to_pylist() for name in ("id", "key", "text")))
                    for item, (share, overlap) in index.leaks(text or "").items()]
            docs, keys, items, shares, overlaps = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc": pa.array(docs, pa.int64()), "key": pa.array(keys, pa.binary()), "item": pa.array(items, pa.int64()),
                "share": pa.array(shares, pa.float64()), "overlap": pa.array(overlaps, pa.float64())})

    return run


def search_rows(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """``doc, key, item, share, overlap`` for every leaked item of every row; ``key`` is the text's ``text_key``.

    Tasks hold the index of one part of the items. Parts have about ``INDEX_BYTES`` of text, so a
    benchmark of any size is searched whole, one pass over the documents for each part. What a part
    finds is stored before the next one is read, so only one index is held at a time.
    """
    tests = narrow(items, id=item_id_col, question=question_col, **({"answer": answer_col} if answer_col else {}))
    tests = stored(tests if answer_col else tests.withColumn("answer", F.lit(None).cast("string")), "test-items")
    size = tests.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    parts = 1 + size // INDEX_BYTES
    rows = narrow(docs, id=id_col, text=text_col).withColumn("key", text_key("text"))
    folder = new_store(docs.sparkSession, "leaks")
    for part in range(parts):
        chosen = tests.where(F.pmod(F.xxhash64("id", "question"), F.lit(parts)) == part).collect()
        index = ItemIndex(sorted((tuple(row) for row in chosen), key=repr))
        rows.mapInArrow(_search_documents(index), LEAK_SCHEMA).write.mode("append").parquet(folder)
        del chosen, index
    return docs.sparkSession.read.schema(LEAK_SCHEMA).parquet(folder)


def find_leaks(docs: DataFrame, items: DataFrame, **columns: str | None) -> DataFrame:
    """``doc, item, share, overlap`` for every leaked item of every document id; ``columns`` as for ``search_rows``."""
    found = search_rows(docs, items, **columns)
    return found.groupBy("doc", "item").agg(F.max("share").alias("share"), F.max("overlap").alias("overlap"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "share", "overlap")
