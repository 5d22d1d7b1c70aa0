"""Property tests: tokenizers against a plain-Python statement of the rules, laws between
queries, and independence from the partition count."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.tokens import pieces, tokens
from tally.plans import text

ALPHABET = st.sampled_from(list("ab ,\t\n\r\f\x0b\xa0　é") + ["é"])


def java_tokens(line):
    return [t for t in re.split("[ \t\n\r\f]+", line) if t]


def java_split(line):
    if line == "":
        return [""]
    parts = re.split("[ \t\n\x0b\f\r]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=8))
def test_tokenizers_match_the_rules(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: (r.t, r.p) for r in df.select("i", tokens(F.col("line")).alias("t"),
                                               pieces(F.col("line")).alias("p")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == (java_tokens(line), java_split(line)), repr(line)


def test_two_input_count_is_the_sum_of_both_counts(spark, sf001):
    combined = {r.word: r.cnt for r in text.word_count_two_inputs(spark, sf001).collect()}
    by_source = {r.word: (r.cnt_text, r.cnt_notes, r.cnt) for r in text.word_count_by_source(spark, sf001).collect()}
    prose = {r.word: r.cnt for r in text.word_count(spark, sf001).collect()}
    assert set(combined) == set(by_source)
    for word, (t, n, c) in by_source.items():
        assert c == combined[word] == t + n and t == prose.get(word, 0)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, text.word_count(spark, sf001).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
