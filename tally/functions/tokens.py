"""Tokenizers of the word counts.

Two whitespace rules are in use and they differ on purpose:

- ``tokens``: maximal runs of characters other than space, tab, LF, CR and
  form feed (the ``StringTokenizer`` default delimiters). A vertical tab or a
  Unicode space stays inside a token; tokens are never empty.
- ``pieces``: a split at runs of ``[ \\t\\n\\x0B\\f\\r]`` (Java's ``\\s``) that keeps a
  leading empty piece and drops trailing ones, so an empty line yields one
  empty word and an indented line yields an empty word before its words.

Both are built from JVM regex functions, so tokenizing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_DELIMITERS = "[ \t\n\r\f]+"
PIECE_DELIMITERS = "[ \t\n\u000b\f\r]+"
# A line that starts with white space and holds something else.
INDENTED_LINE = "^[ \t\n\u000b\f\r]+[^ \t\n\u000b\f\r]"
# Unicode White_Space property and general category P (punctuation), Java regex.
UNICODE_SPACE_RUN = r"\p{IsWhite_Space}+"
EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+$"


def tokens(line: Column) -> Column:
    """Array of the line's tokens (never empty strings; NULL line gives NULL)."""
    return F.array_remove(F.split(line, TOKEN_DELIMITERS), "")


def pieces(line: Column) -> Column:
    """Array of the line's pieces, with the leading empty piece where Java's split keeps one."""
    words = F.array_remove(F.split(line, PIECE_DELIMITERS), "")
    leading_empty = (line == "") | line.rlike(INDENTED_LINE)
    return F.when(leading_empty, F.array_prepend(words, F.lit(""))).otherwise(words)


def folded_words(normalized_line: Column) -> Column:
    """Words of an already NFKC-normalized, case-folded line.

    Splits at runs of Unicode White_Space, strips leading and trailing
    punctuation from each piece and drops pieces left empty.
    """
    parts = F.split(normalized_line, UNICODE_SPACE_RUN)
    stripped = F.transform(parts, lambda p: F.regexp_replace(p, EDGE_PUNCTUATION, ""))
    return F.array_remove(stripped, "")
