"""String and number column expressions with the semantics of the line jobs.

The line formats are plain comma-separated text with no quoting, parsed the
way Java's ``String.split`` / ``String.trim`` / ``Integer.parseInt`` do:

- splitting at ',' drops trailing empty fields;
- trimming removes the code points U+0000 to U+0020 at both ends (Spark's
  ``trim`` only removes spaces);
- an integer is an optional sign followed by ASCII digits and must fit the
  target width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 code points U+0000..U+0020 that Java's String.trim removes.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Optional sign and ASCII digits, nothing else (\z: end of input, not of line).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Optional sign, digits with an optional '.' and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def java_trim(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends, as ``String.trim`` does."""
    return F.btrim(col, F.lit(JAVA_TRIM_CHARS))


def split_fields(line: Column) -> Column:
    """Split at commas with no quoting; trailing empty fields are dropped."""
    return F.split(F.rtrim(line, F.lit(",")), ",")


def field(fields: Column, index: int) -> Column:
    """0-based field, NULL when the array is shorter."""
    return F.get(fields, index)


def parse_int(text: Column) -> Column:
    """32-bit integer from sign and ASCII digits; NULL when malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """64-bit integer from sign and ASCII digits; NULL when malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_finite_double(text: Column) -> Column:
    """Finite double in plain or exponent notation; NULL for NaN, infinity or junk."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def java_double_text(value: Column) -> Column:
    """Java ``Double.toString`` form (``7.0``, ``1.0E7``); Spark's cast matches it."""
    return value.cast("string")
