"""Pair counts with busy baskets split into groups, and collocations, against a brute-force count."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from tally.operators.cooccurrence import pair_counts
from tally.plans.text import word_collocations
from tests.helpers import file_rows, write_table


@pytest.mark.parametrize("block", [2, 3, 512])
def test_pair_counts_match_brute_force(spark, block):
    baskets = {
        "busy": [f"p{i}" for i in range(23)],   # many blocks when block is small
        "c1": ["p1", "p2", "p3"],
        "c2": ["p2", "p3", "p3"],              # a repeated item counts once
        "c3": ["p9"],                          # no pair
        "": ["B", "a", "é"],                   # empty basket id, byte order of items
    }
    rows = [(b, i) for b, items in baskets.items() for i in items]
    df = spark.createDataFrame(rows, "basket string, item string")
    got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "basket", "item", block=block).collect()}
    want = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(set(items), key=lambda s: s.encode()), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_pairs_are_counted_where_they_are_formed_in_tasks_sized_by_their_number(spark):
    rows = [("busy", f"p{i}") for i in range(40)] + [("c1", "p1"), ("c1", "p2"), (None, "p1"), (None, "p2"), ("c1", None)]
    found = pair_counts(spark.createDataFrame(rows, "basket string, item string"), "basket", "item", block=4)
    # 781 pairs, about 16 in each task; only items are shuffled, so no exchange stands between forming and counting.
    assert found.rdd.getNumPartitions() >= 781 // 16
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode")]
    got = {(r.item_a, r.item_b): r.baskets for r in found.collect()}
    assert len(got) == 780 and got.pop(("p1", "p2")) == 2 and set(got.values()) == {1}


def test_no_pairs(spark):
    for rows in ([], [("c1", "p1"), ("c1", "p1"), ("c2", "p2")]):
        assert pair_counts(spark.createDataFrame(rows, "basket string, item string"), "basket", "item").collect() == []


def test_collocations_equal_a_plain_count_and_keep_their_lift_when_files_double(spark, scratch):
    rng = random.Random(9)
    words = ["New", "York", "the", "of", "é", "a"]
    files = {f"c/{i}.txt": [" ".join(rng.choices(words, weights=[3, 3, 9, 5, 1, 2], k=12)) + " New York" for _ in range(6)] for i in range(5)}
    counts = Counter(pair for lines in files.values() for line in lines for pair in zip(line.split(), line.split()[1:]))
    total = sum(counts.values())
    as_first, as_second = Counter(), Counter()
    for (first, second), count in counts.items():
        as_first[first] += count
        as_second[second] += count
    chance = {pair: Fraction(as_first[pair[0]] * as_second[pair[1]], total) for pair in counts}
    want = {pair: (count, float(count / chance[pair])) for pair, count in counts.items() if count >= 5 and count > chance[pair]}
    for copies in (1, 2):
        rows = [row for copy in range(copies) for path, lines in files.items() for row in file_rows(f"{copy}/{path}", lines)]
        write_table(spark, scratch, "text_lines", rows)
        got = {(r.first, r.second): (r.cnt, r.lift) for r in word_collocations(spark, scratch).collect()}
        assert {pair: got[pair] for pair in want} == {pair: (copies * count, pytest.approx(lift)) for pair, (count, lift) in want.items()}
        # Doubled files bring pairs above the least count; no others appear.
        assert all(2 * counts[pair] >= 5 and counts[pair] > chance[pair] for pair in got)
        assert copies == 2 or set(got) == set(want)
