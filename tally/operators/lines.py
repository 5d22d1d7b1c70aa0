"""Line tables: one row per line of a text file, as a file loader stored them.

A line table has ``path``, ``offset`` (byte offset of the line in its file),
``line`` and, for dated inputs, ``dt`` and ``loaded_at``. A loader retry can
store the same line twice; ``(path, offset)`` identifies a line, and copies
are identical in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["path", "offset"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per ``(path, offset)``.

    A loader retry stores a line again identical in every column, and
    every column callers derive from a line is a deterministic function of
    it, so a plain ``distinct`` over the projected columns equals a dedupe
    on ``(path, offset)``. It plans as a hash aggregate keyed on all
    columns (``dropDuplicates`` would keep string columns through a
    sort-based ``first``). The shuffle hashes the whole row, so neither a
    large file nor a hot value concentrates in one task, and copies inside
    a map task are dropped before the exchange.
    """
    return lines.distinct()


def day_start_micros(dt_col: str = "dt"):
    """Microseconds since the epoch of 00:00 UTC on the date, independent of the session time zone."""
    return F.unix_date(F.col(dt_col)).cast("bigint") * F.lit(86_400_000_000)


def loaded_at_micros(col: str = "loaded_at"):
    return F.unix_micros(F.col(col))
