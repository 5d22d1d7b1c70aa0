"""Uploaded files (``raw_files``: one row per file with its bytes) and load timing.

Decoding follows a plain-text file reader: names starting with ``_`` or ``.``
are skipped, ``.gz`` content is decompressed, a UTF-8 byte-order mark is
dropped, LF, CRLF and CR end lines, and invalid UTF-8 becomes U+FFFD (one
per maximal invalid subsequence). Folders of real files go through
Spark's text source, which applies the same rules and splits large
uncompressed files across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.keyed import union_all
from tally.operators.lines import day_start_micros, distinct_lines, loaded_at_micros
from tally.operators.text import word_count as count_tokens
from tally.sources.files import decoded_files, read_line_files, read_lines, split_file_lines as split_lines, text_lines
from tally.sources.sinks import require_absent, write_kv
from tally.sources.tables import read_table

REPLACEMENT = "�"
DATED_TABLES = ["text_lines", "note_lines", "sales_lines", "txn_lines"]


def _occurrences(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle``, counted on bytes (works on unvalidated text)."""
    width = len(needle.encode("utf-8"))
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(needle), F.lit("")))) / width).cast("bigint")


def split_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_lines(read_table(spark, tables_dir, "raw_files"))


def load_text_files(spark: SparkSession, inputs: dict[str, str]) -> DataFrame:
    """``source, path, offset, line`` of every line under the given locations, named by source."""
    return union_all([read_line_files(spark, location).select(F.lit(source).alias("source"), "path", "offset", "line")
                      for source, location in inputs.items()])


def load_text_files_job(spark: SparkSession, inputs: dict[str, str], output_path: str) -> None:
    """Write the lines of folders of text files, of any size, as one table; fails if it exists."""
    require_absent(spark, output_path)
    load_text_files(spark, inputs).write.parquet(output_path)


def file_decode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: skipped, gzip, byte-order mark, line-end style, U+FFFD substitutions, line count."""
    files = decoded_files(read_table(spark, tables_dir, "raw_files").select("path", "content"))
    raw_text = F.col("data").cast("string")
    decoded = F.make_valid_utf8(raw_text)
    crlf = _occurrences(F.col("text"), "\r\n")
    cr = _occurrences(F.col("text"), "\r") - crlf
    lf = _occurrences(F.col("text"), "\n") - crlf
    kinds = (F.when(lf > 0, 1).otherwise(0) + F.when(crlf > 0, 1).otherwise(0)
             + F.when(cr > 0, 1).otherwise(0))
    line_ends = (F.when(kinds == 0, "none").when(kinds > 1, "mixed")
                 .when(lf > 0, "LF").when(crlf > 0, "CRLF").otherwise("CR"))
    # Replacement characters made by decoding = those after decoding minus valid ones already stored.
    invalid = _occurrences(decoded, REPLACEMENT) - _occurrences(raw_text, REPLACEMENT)
    bom = F.hex(F.substring(F.col("data"), 1, 3)) == "EFBBBF"

    def unless_skipped(c: Column) -> Column:
        return F.when(~F.col("skipped"), c)

    return files.select(
        "path", "skipped",
        unless_skipped(F.col("path").endswith(".gz")).alias("gz"),
        unless_skipped(bom).alias("bom"),
        unless_skipped(line_ends).alias("line_ends"),
        unless_skipped(invalid).alias("invalid"),
        unless_skipped(F.size(text_lines(F.col("text"))).cast("bigint")).alias("lines"),
    )


def word_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over every line of every uploaded file (copies under two paths count twice)."""
    return count_tokens(split_lines(read_table(spark, tables_dir, "raw_files")))


def word_count_files_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Word count of a folder of text files (hidden names skipped, ``.gz`` decoded); sorted ``word<TAB>cnt``."""
    write_kv(count_tokens(read_lines(spark, input_path)), output_path, ["word"], "cnt")


def late_file_report(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Files loaded ``days`` or more days after 00:00 UTC of their business day, per dated table."""
    def per_file(name: str) -> DataFrame:
        lines = distinct_lines(read_table(spark, tables_dir, name).select("path", "offset", "dt", "loaded_at"))
        return lines.groupBy("path").agg(
            F.first("dt").alias("dt"), F.first("loaded_at").alias("loaded_at"),
            F.count(F.lit(1)).alias("lines")).withColumn("source", F.lit(name))

    files = union_all([per_file(name) for name in DATED_TABLES])
    delay_micros = loaded_at_micros() - day_start_micros()
    late = files.where(delay_micros >= F.lit(days * 86_400_000_000))
    return late.select("source", "path", "dt", "loaded_at", "lines",
                       (delay_micros / F.lit(3_600_000_000.0)).alias("delay_hours"))



LATE_FILE_REPORT_SQL = """
WITH l AS (SELECT 'text_lines' AS source, * FROM (SELECT DISTINCT path, "offset", dt, loaded_at FROM text_lines)
           UNION ALL SELECT 'note_lines', * FROM (SELECT DISTINCT path, "offset", dt, loaded_at FROM note_lines)
           UNION ALL SELECT 'sales_lines', * FROM (SELECT DISTINCT path, "offset", dt, loaded_at FROM sales_lines)
           UNION ALL SELECT 'txn_lines', * FROM (SELECT DISTINCT path, "offset", dt, loaded_at FROM txn_lines)),
f AS (SELECT source, path, any_value(dt) AS dt, any_value(loaded_at) AS loaded_at, count(*) AS lines
      FROM l GROUP BY source, path)
SELECT source, path, dt, loaded_at, lines,
       (epoch_us(loaded_at) - epoch_us(CAST(dt AS TIMESTAMP))) / 3600000000.0 AS delay_hours
FROM f WHERE epoch_us(loaded_at) - epoch_us(CAST(dt AS TIMESTAMP)) >= 3 * 86400000000
"""
