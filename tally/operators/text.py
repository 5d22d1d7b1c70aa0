"""Word counting over line tables.

Tokenizing is a ``Generate`` (explode) over a JVM split, followed by an
aggregate with map-side partial counts. The most frequent word (about a
tenth of all tokens) therefore costs one partial row per task in the
shuffle, not one row per occurrence.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.tokens import folded_words, pieces, tokens
from tally.operators.keyed import count_by_key
from tally.operators.lines import distinct_lines


def explode_tokens(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the kept columns and ``word``."""
    return df.select(*keep, F.explode(tokens(F.col(col))).alias("word"))


def explode_pieces(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece of the whitespace split, empty pieces included."""
    return df.select(*keep, F.explode(pieces(F.col(col))).alias("word"))


def positioned_tokens(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("path", "offset")) -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the line."""
    return df.select(*keep, F.posexplode(tokens(F.col(col))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int"))


def positioned_pieces(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("path", "offset")) -> DataFrame:
    return df.select(*keep, F.posexplode(pieces(F.col(col))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``word, cnt`` over a DataFrame of lines (no dedupe; see ``count_line_tokens``)."""
    return count_by_key(explode_tokens(lines, col), "word")


def word_count_split(lines: DataFrame, col: str = "line") -> DataFrame:
    """``word, cnt`` of the whitespace-split pieces, counting the empty word."""
    return count_by_key(explode_pieces(lines, col), "word")


def count_line_tokens(lines: DataFrame) -> DataFrame:
    """Token counts of a line table, each ``(path, offset)`` counted once."""
    return word_count(distinct_lines(lines.select("path", "offset", "line")))


def tokens_by(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Deduplicated lines exploded to ``keys..., word``."""
    distinct = distinct_lines(lines.select("path", "offset", "line", *[k for k in keys if k not in ("path", "offset")]))
    return explode_tokens(distinct, keep=keys)


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).casefold()


@F.pandas_udf(T.StringType())
def nfkc_casefold(text: pd.Series) -> pd.Series:
    """NFKC normalization followed by Unicode full case folding.

    Spark has no Unicode normalization or full case folding (``lower``
    keeps 'ß'), so this one step runs in Python, Arrow-batched. Splitting
    and punctuation stripping stay in the JVM.
    """
    return text.map(_fold)


def fold_text(text: Column) -> Column:
    """NFKC + full case folding; pure-ASCII text takes the JVM path.

    For ASCII, NFKC changes nothing and case folding is ``lower``, so only
    text with other characters is handed to Python (the others pass NULL,
    which costs nothing to ship).
    """
    ascii_only = text.rlike(r"^[\x00-\x7F]*$")
    return F.when(ascii_only, F.lower(text)).otherwise(nfkc_casefold(F.when(~ascii_only, text)))


def folded_word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Counts of words compared without case, Unicode form or edge punctuation."""
    words = lines.select(F.explode(folded_words(fold_text(F.col(col)))).alias("word"))
    return count_by_key(words, "word")


def bigrams(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per pair of neighbouring tokens within a line: ``first, second``."""
    toks = lines.select(tokens(F.col(col)).alias("t"))
    pairs = F.arrays_zip(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))),
                         F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))))
    return toks.where(F.size("t") >= 2).select(F.explode(pairs).alias("p")).select(
        F.col("p.0").alias("first"), F.col("p.1").alias("second"))
