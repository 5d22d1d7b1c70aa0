"""Word counts and text statistics over the prose (``text_lines``) and note
(``note_lines``) line tables, and file-to-file word count jobs over text files.

Every query counts each ``(path, offset)`` line once and tokenizes with the
rules of ``tally.functions.tokens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.keyed import count_by_key, top_k, top_k_per_group, union_all
from tally.operators.lines import distinct_lines
from tally.operators.scalar import with_scalars
from tally.operators.text import (
    bigrams,
    count_line_tokens,
    explode_tokens,
    folded_word_count,
    positioned_pieces,
    positioned_tokens,
    tokens_by,
    word_count_split as split_count,
)
from tally.sources.files import read_inputs, read_lines
from tally.sources.sinks import write_kv
from tally.sources.tables import read_table


def _prose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "note_lines")


def _unique(lines: DataFrame, *extra: str) -> DataFrame:
    return distinct_lines(lines.select("path", "offset", "line", *extra))


# --- the three word counts: tokens, whitespace pieces, two inputs combined ---------

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every whitespace-delimited token of the prose lines."""
    return count_line_tokens(_prose(spark, tables_dir))


def word_count_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of a whitespace split, counting the empty word of empty and indented lines."""
    return split_count(_unique(_prose(spark, tables_dir)))


def word_count_two_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One combined token count over prose and notes; each input is deduplicated on its own."""
    words = union_all([explode_tokens(_unique(_prose(spark, tables_dir))),
                       explode_tokens(_unique(_notes(spark, tables_dir)))])
    return count_by_key(words, "word")


# --- token streams -----------------------------------------------------------

def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, offset, pos, word`` for every token occurrence."""
    return positioned_tokens(_unique(_prose(spark, tables_dir)))


def line_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, offset, pos, word`` for every piece of the second word count's split."""
    return positioned_pieces(_unique(_prose(spark, tables_dir)))


# --- breakdowns and rankings -------------------------------------------------

def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = tokens_by(_prose(spark, tables_dir), ("path",))
    return count_by_key(words, ["path", "word"])


def _tagged_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = explode_tokens(_unique(_prose(spark, tables_dir))).withColumn("side", F.lit("text"))
    notes = explode_tokens(_unique(_notes(spark, tables_dir))).withColumn("side", F.lit("notes"))
    return union_all([text, notes])


def _per_side_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One aggregate with a counter per input instead of joining two counts.
    words = _tagged_words(spark, tables_dir)
    return words.groupBy("word").agg(
        F.count(F.when(F.col("side") == "text", 1)).alias("cnt_text"),
        F.count(F.when(F.col("side") == "notes", 1)).alias("cnt_notes"),
    )


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _per_side_counts(spark, tables_dir)
    return counts.withColumn("cnt", F.col("cnt_text") + F.col("cnt_notes"))


def vocabulary_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens found in exactly one of prose and notes, with their count there."""
    counts = _per_side_counts(spark, tables_dir)
    only_one = counts.where((F.col("cnt_text") == 0) | (F.col("cnt_notes") == 0))
    return only_one.select(
        "word",
        F.when(F.col("cnt_notes") == 0, F.lit("text")).otherwise(F.lit("notes")).alias("side"),
        (F.col("cnt_text") + F.col("cnt_notes")).alias("cnt"),
    )


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per business day of the prose files; summing over days gives ``word_count``."""
    return count_by_key(tokens_by(_prose(spark, tables_dir), ("dt",)), ["dt", "word"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    counts = word_count(spark, tables_dir)
    ranked = top_k(counts, k, [F.col("cnt").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "cnt")


def top_words_by_day(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    counts = word_count_by_day(spark, tables_dir)
    ranked = top_k_per_group(counts, ["dt"], k, [F.col("cnt").desc(), F.col("word").asc()])
    return ranked.select("dt", "rank", "word", "cnt")


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_file = word_count_by_file(spark, tables_dir)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt"))


def word_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf = share of the file's tokens; idf = ln(files with tokens / files with the word)."""
    # The three branches below must see identical per-file counts so that Spark
    # computes them once and reuses the shuffle: each branch reads ``cnt`` (so it is
    # not pruned away) and the path filter the joins would infer is stated up front.
    per_file = word_count_by_file(spark, tables_dir).where(F.col("path").isNotNull())
    file_totals = per_file.groupBy("path").agg(F.sum("cnt").alias("file_tokens"))
    doc_freq = per_file.groupBy("word").agg(F.sum(F.when(F.col("cnt") > 0, 1)).alias("df"))
    n_files = file_totals.agg(F.count(F.when(F.col("file_tokens") > 0, 1)).alias("n_files"))
    joined = with_scalars(per_file.join(file_totals, "path").join(doc_freq, "word"), n_files)
    tf = F.col("cnt") / F.col("file_tokens")
    return joined.select(
        "path", "word", tf.alias("tf"),
        (tf * F.log(F.col("n_files") / F.col("df"))).alias("tfidf"),
    )


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_key(bigrams(_unique(_prose(spark, tables_dir))), ["first", "second"])


def collocations(pairs: DataFrame, least: int = 5) -> DataFrame:
    """``first, second, cnt, lift`` of the pairs found at least ``least`` times and more often than chance.

    ``pairs`` has a row per occurrence. ``lift`` compares a pair's count with the one that its words
    would have if they met at random; whether it is above 1 is decided in whole numbers.
    """
    # Nulls never occur; saying so lets all branches share one count of the pairs.
    counts = count_by_key(pairs, ["first", "second"]).where(F.col("first").isNotNull() & F.col("second").isNotNull())
    as_first = counts.groupBy("first").agg(F.sum("cnt").alias("f"))
    as_second = counts.groupBy("second").agg(F.sum("cnt").alias("s"))
    often = counts.where(F.col("cnt") >= least).join(as_first, "first").join(as_second, "second")
    rows = with_scalars(often, counts.agg(F.sum("cnt").alias("n")))
    found, chance = (F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)") for a, b in (("cnt", "n"), ("f", "s")))
    return rows.where(found > chance).select("first", "second", "cnt", (found.cast("double") / chance.cast("double")).alias("lift"))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words that stand together more often than chance: names and set phrases."""
    return collocations(bigrams(_unique(_prose(spark, tables_dir))))


def word_count_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that ignore case, Unicode form and surrounding punctuation (NFKC + case folding)."""
    return folded_word_count(_unique(_prose(spark, tables_dir)))


def duplicate_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts found on two or more distinct lines, with how many lines and files hold them."""
    lines = _unique(_prose(spark, tables_dir))
    stats = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("path").alias("files"))
    return stats.where(F.col("occurrences") >= 2)


# --- sketches ------------------------------------------------------------------

def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (1% relative standard deviation).

    Only fixed-size sketches are shuffled, never the vocabulary.
    """
    words = explode_tokens(_unique(_prose(spark, tables_dir)))
    return words.agg(F.approx_count_distinct("word", rsd=0.01).alias("distinct_words"))


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens.

    Counts are exact (partial aggregation keeps the shuffle at one row per
    word and task), which satisfies any error bound; the total is a
    one-row aggregate over the same counts, so their shuffle is reused.
    """
    counts = word_count(spark, tables_dir)
    total = counts.agg(F.sum("cnt").alias("n_tokens"))
    heavy = with_scalars(counts, total).where(F.col("cnt") >= F.col("n_tokens") * F.lit(support))
    return heavy.select("word", "cnt")


# --- file-to-file jobs -----------------------------------------------------------

def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count tokens of the text files at ``input_path``; write sorted ``word<TAB>cnt``."""
    from tally.operators.text import word_count as count_tokens
    write_kv(count_tokens(read_lines(spark, input_path)), output_path, ["word"], "cnt")


def word_count_split_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_kv(split_count(read_lines(spark, input_path)), output_path, ["word"], "cnt")


def word_count_two_inputs_job(spark: SparkSession, first: str, second: str, output_path: str) -> None:
    """Combined count of two inputs, each read through its own reader."""
    def to_words(df: DataFrame) -> DataFrame:
        return explode_tokens(df)

    words = read_inputs(spark, [(first, to_words), (second, to_words)])
    write_kv(count_by_key(words, "word"), output_path, ["word"], "cnt")


def word_count_table_job(spark: SparkSession, lines_path: str, output_path: str) -> None:
    """``word_count`` over a stored line table (Parquet with ``path, offset, line``)."""
    write_kv(count_line_tokens(spark.read.parquet(lines_path)), output_path, ["word"], "cnt")


# --- reference SQL (DuckDB) over the same tables ---------------------------------
# Used by the tests as an independent statement of each result.

PROSE_LINES_SQL = "SELECT DISTINCT path, \"offset\", line, dt FROM text_lines"
NOTE_LINES_SQL = "SELECT DISTINCT path, \"offset\", line, dt FROM note_lines"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM ({PROSE_LINES_SQL}))
GROUP BY word
"""

WORD_COUNT_SPLIT_SQL = f"""
WITH l AS ({PROSE_LINES_SQL}),
t AS (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+')) AS word FROM l
      UNION ALL
      SELECT '' FROM l WHERE line = '' OR regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]+[^ \\t\\n\\x0B\\f\\r]'))
SELECT word, count(*) AS cnt FROM t GROUP BY word
"""

WORD_COUNT_TWO_INPUTS_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM ({PROSE_LINES_SQL})
      UNION ALL
      SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM ({NOTE_LINES_SQL}))
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT path, word, count(*) AS cnt
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM ({PROSE_LINES_SQL}))
GROUP BY path, word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank, word, cnt
FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word ASC LIMIT 100
"""

WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, count(*) AS files, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({WORD_COUNT_BY_FILE_SQL}) GROUP BY word
"""

DUPLICATE_TEXT_LINES_SQL = f"""
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files
FROM ({PROSE_LINES_SQL}) GROUP BY line HAVING count(*) >= 2
"""

BIGRAM_COUNT_SQL = f"""
WITH t AS (SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS w FROM ({PROSE_LINES_SQL})),
p AS (SELECT w[i] AS first, w[i + 1] AS second FROM t, range(1, len(w)) r(i))
SELECT first, second, count(*) AS cnt FROM p GROUP BY first, second
"""

WORD_COLLOCATIONS_SQL = f"""
WITH c AS ({BIGRAM_COUNT_SQL}),
t AS (SELECT *, CAST(sum(cnt) OVER (PARTITION BY first) AS HUGEINT) AS f, CAST(sum(cnt) OVER (PARTITION BY second) AS HUGEINT) AS s,
             CAST(sum(cnt) OVER () AS HUGEINT) AS n FROM c)
SELECT first, second, cnt, CAST(cnt * n AS DOUBLE) / CAST(f * s AS DOUBLE) AS lift FROM t WHERE cnt >= 5 AND cnt * n > f * s
"""

LINE_TOKENS_SQL = f"""
SELECT path, "offset", CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT path, "offset", regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM ({PROSE_LINES_SQL}))
"""

LINE_PIECES_SQL = f"""
WITH p AS (SELECT path, "offset",
                  CASE WHEN line = '' OR regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]+[^ \\t\\n\\x0B\\f\\r]')
                       THEN list_prepend('', regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+'))
                       ELSE regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+') END AS t
           FROM ({PROSE_LINES_SQL}))
SELECT path, "offset", CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word FROM p
"""

_SIDE_COUNTS_SQL = f"""
SELECT word, count(*) FILTER (WHERE side = 'text') AS cnt_text, count(*) FILTER (WHERE side = 'notes') AS cnt_notes
FROM (SELECT 'text' AS side, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM ({PROSE_LINES_SQL})
      UNION ALL
      SELECT 'notes' AS side, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM ({NOTE_LINES_SQL}))
GROUP BY word
"""

WORD_COUNT_BY_SOURCE_SQL = f"SELECT word, cnt_text, cnt_notes, cnt_text + cnt_notes AS cnt FROM ({_SIDE_COUNTS_SQL})"

VOCABULARY_DIFFERENCE_SQL = f"""
SELECT word, CASE WHEN cnt_notes = 0 THEN 'text' ELSE 'notes' END AS side, cnt_text + cnt_notes AS cnt
FROM ({_SIDE_COUNTS_SQL}) WHERE cnt_text = 0 OR cnt_notes = 0
"""

TOP_WORDS_BY_DAY_SQL = f"""
SELECT dt, rank, word, cnt FROM (
  SELECT dt, word, cnt, CAST(row_number() OVER (PARTITION BY dt ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank
  FROM (SELECT dt, word, count(*) AS cnt
        FROM (SELECT dt, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM ({PROSE_LINES_SQL}))
        GROUP BY dt, word))
WHERE rank <= 20
"""

WORD_TFIDF_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
f AS (SELECT path, sum(cnt) AS total FROM c GROUP BY path),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
n AS (SELECT count(*) AS n FROM f)
SELECT c.path, c.word, c.cnt / f.total AS tf, (c.cnt / f.total) * ln(n.n / d.df) AS tfidf
FROM c JOIN f USING (path) JOIN d USING (word), n
"""

WORD_COUNT_BY_DAY_SQL = f"""
SELECT dt, word, count(*) AS cnt
FROM (SELECT dt, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM ({PROSE_LINES_SQL}))
GROUP BY dt, word
"""
