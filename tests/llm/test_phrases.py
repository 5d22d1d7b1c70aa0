"""Set phrases against a plain count of all word runs."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tally.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, times int"


def plain_ranking(rows: list[tuple], longest: int, least: int) -> dict[str, list[tuple]]:
    """Every count by its definition, over lists of words."""
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    ranked = {}
    for lang, found in counts.items():
        often = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        rows = []
        for phrase, a in often.items():
            if any(len(other) > len(phrase) and 100 * b >= 50 * a and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
                   for other, b in often.items()):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                 for k in range(1, len(phrase)))
            rows.append((" ".join(phrase), a, l, r, totals[lang], score))
        ranked[lang] = sorted(rows, key=lambda row: (-row[5], -row[1], row[0].encode()))
    return {lang: rows for lang, rows in ranked.items() if rows}


def made_up_texts(seed: int) -> list[tuple]:
    # Made up for the test: few words, so that runs repeat; odd spaces, marks and letters on purpose.
    rng = random.Random(seed)
    words = ["New", "YORK", "new", "of", "the", "é", "É", "a b", "x", "..", "end.", "\n", "\x0b", "\t", "ha"]
    rows = [(i, rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, k=rng.randint(0, 40))), "clash", i) for i in range(60)]
    rows += [(1, "en", None, None, None), (None, "en", "", None, None), (2, "fr", ",,, ;", None, None)]
    rows += [(7, "en", "the same passage of nine words comes again here", None, None)] * 12
    return rows + [(8, "en", "ha " * 3000, None, None)]


@pytest.mark.parametrize("longest,least", [(3, 10), (2, 3), (4, 12)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, least):
    monkeypatch.setattr(phrases, "TEXT_BYTES", 900)  # many batches
    rows = made_up_texts(longest)
    found = phrases.phrase_scores(spark.createDataFrame(rows, SCHEMA), longest, least).collect()
    got = defaultdict(list)
    for row in found:
        got[row.lang].append((row.phrase, row.a, row.l, row.r, row.n, row.score))
    got = {lang: sorted(own, key=lambda row: (-row[5], -row[1], row[0].encode())) for lang, own in got.items()}
    assert got == plain_ranking(rows, longest, least)


def test_the_query_ranks_each_language(spark, scratch):
    rows = made_up_texts(1)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = defaultdict(list)
    for row in sorted(phrases.set_phrases(spark, scratch).collect(), key=lambda row: row.rank):
        got[row.lang].append(tuple(row)[1:])
    assert got == {lang: [(rank, *row) for rank, row in enumerate(own, 1)] for lang, own in plain_ranking(rows, 3, 10).items()}


def test_words_spelled_like_languages_are_counted_in_their_own_language(spark):
    rows = [(i, "de", "en gros en detail", None, None) for i in range(12)] + [(i, "en", "de gros de luxe en", None, None) for i in range(15)]
    found = phrases.phrase_scores(spark.createDataFrame(rows, SCHEMA), 3, 10).collect()
    want = {(lang, *row) for lang, own in plain_ranking(rows, 3, 10).items() for row in own}
    assert {(row.lang, row.phrase, row.a, row.l, row.r, row.n, row.score) for row in found} == want


def test_repeated_passages_are_joined(spark):
    texts = ["a b c d e f g h"] * 6 + ["x c d y"] * 5 + ["one two three"] * 4 + ["o p q o p q o p q o p q o p q"]
    found = phrases.passages(spark.createDataFrame([(i, "en", t, None, None) for i, t in enumerate(texts)], SCHEMA), 3, 4)
    # "c d" is shared, so the first passage is cut there. The last text goes round in a circle.
    assert {(row.passage, row.times) for row in found.collect()} == {
        ("a b c d", 6), ("c d e f g h", 6), ("x c d", 5), ("c d y", 5), ("one two three", 4), ("o p q", 5), ("p q o p", 4)}


def test_an_empty_table_has_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.phrase_scores(empty).collect() == [] and phrases.passages(empty).collect() == []
