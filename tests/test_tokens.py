"""Tokenizer rules of the two word counts, on hand-made lines."""

from pyspark.sql import functions as F

from tally.functions.tokens import pieces, tokens
from tally.operators.text import folded_word_count

CASES = [
    ("", [], [""]),
    ("  ", [], []),
    (" a b", ["a", "b"], ["", "a", "b"]),
    ("a b ", ["a", "b"], ["a", "b"]),
    ("a\fb", ["a", "b"], ["a", "b"]),
    ("a\x0bb", ["a\x0bb"], ["a", "b"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("A a,", ["A", "a,"], ["A", "a,"]),
    ("\ta\r\nb", ["a", "b"], ["", "a", "b"]),
    ("x　y", ["x　y"], ["x　y"]),
]


def test_tokens_and_pieces(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    got = {r.line: (r.t, r.p) for r in df.select(
        "line", tokens(F.col("line")).alias("t"), pieces(F.col("line")).alias("p")).collect()}
    for line, want_tokens, want_pieces in CASES:
        assert got[line] == (want_tokens, want_pieces), repr(line)


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(F.explode(tokens(F.col("line")))).count() == 0


def test_folded_count_ignores_case_form_and_edge_punctuation(spark):
    lines = ["Straße STRASSE!", "«Bon» bon... BON", "Café café", "x-y ﬁne"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.word: r.cnt for r in folded_word_count(df).collect()}
    assert got == {"strasse": 2, "bon": 3, "café": 2, "x-y": 1, "fine": 1}
