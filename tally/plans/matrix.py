"""Sparse matrix jobs over ``mat_a_lines`` (left operand A, rows unbounded,
columns 0..999) and ``mat_b_lines`` (right operand B, 1000 x 1000).

Lines are ``row,col,value``. Cells come from ``clean_cells``: valid lines
only, clipped to the shape, and one value per coordinate taken from the
line with the greatest ``(path, offset)``. B is clipped to 1000 x 1000, so
it has at most 10^6 cells and every job broadcasts it (``right_is_bounded``); A is hash-partitioned
by row so that sums per result cell stay inside the task that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.lines import distinct_lines
from tally.operators.matrix import (
    by_row,
    clean_cells,
    gram,
    latest_cells,
    multiply,
    norms,
    product_tasks,
    product_row_sums as row_sums_of_product,
    row_sums,
    top_singular_value,
)
from tally.operators.blocks import multiply_blocks
from tally.operators.records import ACCEPTED, MATRIX_SIZE, fail_on, parse_matrix_lines
from tally.sources.sinks import require_absent, write_kv
from tally.sources.files import load_lines
from tally.sources.tables import read_table

MALFORMED = ["field_count", "bad_index", "bad_value"]


def parsed_a(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    return parse_matrix_lines(read_table(spark, tables_dir, "mat_a_lines"), max_rows=max_rows)


def parsed_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_matrix_lines(read_table(spark, tables_dir, "mat_b_lines"), max_rows=MATRIX_SIZE)


def cells_a(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """A's cells, partitioned by row."""
    return by_row(clean_cells(parsed_a(spark, tables_dir, max_rows)))


def rows_a(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """A's cells as the left operand of a product, in partitions whose sums fit in memory."""
    lines = read_table(spark, tables_dir, "mat_a_lines").count()
    return by_row(clean_cells(parsed_a(spark, tables_dir, max_rows)), product_tasks(lines))


def cells_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_cells(parsed_b(spark, tables_dir))


def _ij(product: DataFrame) -> DataFrame:
    return product.select(F.col("row").alias("i"), F.col("col").alias("j"), "v")


def _strict_cells(parsed: DataFrame) -> DataFrame:
    """Clean cells, or a job failure on the first malformed line."""
    rows = parsed.where(F.col("status").isin(ACCEPTED, *MALFORMED)).select(
        "row", "col", "path", "offset",
        fail_on(F.col("status"), MALFORMED, "malformed matrix line", F.col("v")).alias("v"))
    return latest_cells(rows)


def matrix_multiply(spark: SparkSession, tables_dir: str, right_is_bounded=True) -> DataFrame:
    """A x B without zero cells; fails on any blank, short or non-numeric line."""
    lines = read_table(spark, tables_dir, "mat_a_lines").count()
    a = by_row(_strict_cells(parsed_a(spark, tables_dir)), product_tasks(lines))
    b = _strict_cells(parsed_b(spark, tables_dir))
    return _ij(multiply(a, b, right_is_bounded=True))


def matrix_multiply_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A x B over valid lines only; malformed lines go to the quarantine instead."""
    return _ij(multiply(rows_a(spark, tables_dir), cells_b(spark, tables_dir), right_is_bounded=True))


def matrix_multiply_reference_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A x B with A also clipped to rows 0..999: the fixed 1000 x 1000 x 1000 shape."""
    a = rows_a(spark, tables_dir, MATRIX_SIZE)
    return _ij(multiply(a, cells_b(spark, tables_dir), right_is_bounded=True))


def matrix_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of both matrices: ``matrix, path, offset, line, reason``."""
    return matrix_line_rejects(spark, tables_dir).where(F.col("reason").isin(*MALFORMED))


def matrix_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that yields no cell, with the first failing check."""
    def rejects(parsed: DataFrame, name: str) -> DataFrame:
        bad = parsed.where(F.col("status") != ACCEPTED)
        return bad.select(F.lit(name).alias("matrix"), "path", "offset", "line",
                          F.col("status").alias("reason"))

    both = rejects(parsed_a(spark, tables_dir), "A").unionByName(rejects(parsed_b(spark, tables_dir), "B"))
    return distinct_lines(both)


def _labelled_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = clean_cells(parsed_a(spark, tables_dir)).withColumn("matrix", F.lit("A"))
    b = cells_b(spark, tables_dir).withColumn("matrix", F.lit("B"))
    return a.unionByName(b)


def matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled_cells(spark, tables_dir).select("matrix", "row", "col", "v")


def matrix_duplicate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates stored on two or more distinct lines, how many values they had and which won."""
    def accepted(parsed: DataFrame, name: str) -> DataFrame:
        return parsed.where(F.col("status") == ACCEPTED).select(
            F.lit(name).alias("matrix"), "path", "offset", "row", "col", "v")

    lines = distinct_lines(accepted(parsed_a(spark, tables_dir), "A").unionByName(
        accepted(parsed_b(spark, tables_dir), "B")))
    # -0.0 and 0.0 are one value.
    value = F.when(F.col("v") == 0.0, F.lit(0.0)).otherwise(F.col("v"))
    stats = lines.groupBy("matrix", "row", "col").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(value).alias("distinct_values"),
        F.max_by("v", F.struct("path", "offset")).alias("kept"),
    )
    return stats.where(F.col("lines") >= 2)


def matrix_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_sums(_labelled_cells(spark, tables_dir), "matrix", "row")


def matrix_column_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_sums(_labelled_cells(spark, tables_dir), "matrix", "col")


def matrix_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norms(_labelled_cells(spark, tables_dir), ("matrix",))


def matrix_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = cells_b(spark, tables_dir)
    return _ij(multiply(by_row(b), b, right_is_bounded=True))


def matrix_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B^4 as (B^2)^2; B^2 is again a 1000 x 1000 matrix, so it is broadcast too."""
    b = cells_b(spark, tables_dir)
    square = multiply(by_row(b), b, right_is_bounded=True)
    return _ij(multiply(square, square, right_is_bounded=True))


def matrix_chain_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A x B x B as A x (B x B).

    B x B has at most 10^6 cells, while A x B has up to 1000 for every row of A, far more than A itself.
    It is made in tasks of about 100 rows, as its few input cells alone would end up in a single task.
    """
    b = cells_b(spark, tables_dir)
    square = multiply(by_row(b, MATRIX_SIZE // 100), b, right_is_bounded=True)
    return _ij(multiply(rows_a(spark, tables_dir), square, right_is_bounded=True, right_is_dense=True))


def matrix_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gram(cells_a(spark, tables_dir))


def product_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_sums_of_product(cells_a(spark, tables_dir), cells_b(spark, tables_dir))


def matrix_top_singular_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    sigma, used = top_singular_value(cells_b(spark, tables_dir))
    return spark.createDataFrame([(float(sigma), int(used))], "sigma double, iterations int")


# --- file-to-file jobs -----------------------------------------------------------

def matrix_multiply_job(spark: SparkSession, a_path: str, b_path: str, output_path: str,
                        text_files: bool = False) -> None:
    """Strict product of two stored matrix line tables, written as ``i,j<TAB>v`` in row-major order."""
    a_lines = load_lines(spark, a_path, text_files)
    a = by_row(_strict_cells(parse_matrix_lines(a_lines)), product_tasks(a_lines.count()))
    b = _strict_cells(parse_matrix_lines(load_lines(spark, b_path, text_files), max_rows=MATRIX_SIZE))
    write_kv(_ij(multiply(a, b, right_is_bounded=True)), output_path, ["i", "j"], "v", validate=True)


def matrix_multiply_any_size_job(spark: SparkSession, a_path: str, b_path: str, output_path: str,
                                 text_files: bool = False) -> None:
    """Strict product of matrices of any shape, which are multiplied block by block."""
    require_absent(spark, output_path)
    a, b = (_strict_cells(parse_matrix_lines(load_lines(spark, path, text_files), max_cols=None)
                          .where(F.col("status") != "out_of_range")) for path in (a_path, b_path))
    write_kv(_ij(multiply_blocks(a, b)), output_path, ["i", "j"], "v")


def matrix_multiply_checked_job(spark: SparkSession, a_path: str, b_path: str, output_path: str,
                                quarantine_path: str, text_files: bool = False) -> None:
    """Product over valid lines; malformed lines of both inputs are written to ``quarantine_path``."""
    def rejects(parsed: DataFrame, name: str) -> DataFrame:
        return parsed.where(F.col("status").isin(*MALFORMED)).select(
            F.lit(name).alias("matrix"), "path", "offset", "line", F.col("status").alias("reason"))

    require_absent(spark, output_path, quarantine_path)
    a_lines = load_lines(spark, a_path, text_files)
    pa = parse_matrix_lines(a_lines)
    pb = parse_matrix_lines(load_lines(spark, b_path, text_files), max_rows=MATRIX_SIZE)
    distinct_lines(rejects(pa, "A").unionByName(rejects(pb, "B"))).write.mode("errorifexists").parquet(
        quarantine_path)
    product = multiply(by_row(clean_cells(pa), product_tasks(a_lines.count())), clean_cells(pb), right_is_bounded=True)
    write_kv(_ij(product), output_path, ["i", "j"], "v")


# --- reference SQL (DuckDB) over the same tables ---------------------------------
# Indices: untrimmed optional sign and ASCII digits in 32-bit range; value: the
# trimmed third field, a finite decimal; the last line by (path, offset) wins.

JAVA_TRIM_RE = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"


def _parsed_matrix_sql(table: str, name: str, max_rows: str) -> str:
    return f"""
SELECT '{name}' AS matrix, path, "offset", line, r AS "row", c AS col, v,
       CASE WHEN len(f) < 3 THEN 'field_count'
            WHEN r IS NULL OR c IS NULL THEN 'bad_index'
            WHEN v IS NULL THEN 'bad_value'
            WHEN r < 0 OR r >= {max_rows} OR c < 0 OR c > 999 THEN 'out_of_range'
            ELSE 'accepted' END AS status
FROM (SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS r,
                CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS c,
                CASE WHEN regexp_full_match(vt, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(vt AS DOUBLE)) THEN TRY_CAST(vt AS DOUBLE) END AS v
      FROM (SELECT *, regexp_replace(f[3], '{JAVA_TRIM_RE}', '', 'g') AS vt
            FROM (SELECT DISTINCT path, "offset", line, string_split(rtrim(line, ','), ',') AS f FROM {table})))
"""


PARSED_A_SQL = _parsed_matrix_sql("mat_a_lines", "A", "2147483647")
PARSED_A_SHAPE_SQL = _parsed_matrix_sql("mat_a_lines", "A", "1000")
PARSED_B_SQL = _parsed_matrix_sql("mat_b_lines", "B", "1000")


def _cells_sql(parsed: str) -> str:
    return f"""
SELECT matrix, "row", col, v FROM (
  SELECT *, row_number() OVER (PARTITION BY "row", col ORDER BY path DESC, "offset" DESC) AS rn
  FROM ({parsed}) WHERE status = 'accepted') WHERE rn = 1
"""


def _product_sql(a_parsed: str) -> str:
    return f"""
SELECT a."row" AS i, b.col AS j, sum(a.v * b.v) AS v
FROM ({_cells_sql(a_parsed)}) a JOIN ({_cells_sql(PARSED_B_SQL)}) b ON a.col = b."row"
GROUP BY 1, 2 HAVING sum(a.v * b.v) <> 0
"""


MATRIX_MULTIPLY_CHECKED_SQL = _product_sql(PARSED_A_SQL)
MATRIX_MULTIPLY_REFERENCE_SHAPE_SQL = _product_sql(PARSED_A_SHAPE_SQL)
MATRIX_CELLS_SQL = f"{_cells_sql(PARSED_A_SQL)} UNION ALL {_cells_sql(PARSED_B_SQL)}"

MATRIX_LINE_REJECTS_SQL = f"""
SELECT matrix, path, "offset", line, status AS reason
FROM ({PARSED_A_SQL} UNION ALL {PARSED_B_SQL}) WHERE status <> 'accepted'
"""

MATRIX_ROW_SUMS_SQL = f"""
SELECT matrix, "row", sum(v) AS total, count(*) AS cells FROM ({MATRIX_CELLS_SQL}) GROUP BY 1, 2
"""

MATRIX_COLUMN_SUMS_SQL = f"""
SELECT matrix, col, sum(v) AS total, count(*) AS cells FROM ({MATRIX_CELLS_SQL}) GROUP BY 1, 2
"""

MATRIX_NORMS_SQL = f"""
SELECT matrix, count(*) AS cells, count(*) FILTER (WHERE v <> 0) AS nonzero, count(DISTINCT "row") AS "rows",
       max(abs(v)) AS max_abs, sqrt(sum(v * v)) AS frobenius
FROM ({MATRIX_CELLS_SQL}) GROUP BY matrix
"""

MATRIX_SQUARE_SQL = f"""
SELECT x."row" AS i, y.col AS j, sum(x.v * y.v) AS v
FROM ({_cells_sql(PARSED_B_SQL)}) x JOIN ({_cells_sql(PARSED_B_SQL)}) y ON x.col = y."row"
GROUP BY 1, 2 HAVING sum(x.v * y.v) <> 0
"""

MATRIX_GRAM_SQL = f"""
SELECT x.col AS k, y.col AS l, sum(x.v * y.v) AS g
FROM ({_cells_sql(PARSED_A_SQL)}) x JOIN ({_cells_sql(PARSED_A_SQL)}) y ON x."row" = y."row"
GROUP BY 1, 2 HAVING sum(x.v * y.v) <> 0
"""

PRODUCT_ROW_SUMS_SQL = f"""
SELECT a."row" AS i, coalesce(sum(a.v * b.s), 0.0) AS s
FROM ({_cells_sql(PARSED_A_SQL)}) a
LEFT JOIN (SELECT "row", sum(v) AS s FROM ({_cells_sql(PARSED_B_SQL)}) GROUP BY 1) b ON a.col = b."row"
GROUP BY 1
"""

MATRIX_DUPLICATE_CELLS_SQL = f"""
SELECT matrix, "row", col, count(*) AS lines,
       count(DISTINCT CASE WHEN v = 0 THEN 0.0 ELSE v END) AS distinct_values,
       arg_max(v, path || chr(0) || lpad(CAST("offset" AS VARCHAR), 20, '0')) AS kept
FROM ({PARSED_A_SQL} UNION ALL {PARSED_B_SQL}) WHERE status = 'accepted'
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

_B_CELLS_SQL = _cells_sql(PARSED_B_SQL)
_B_SQUARE_SQL = f"""
SELECT x."row" AS "row", y.col AS col, sum(x.v * y.v) AS v
FROM ({_B_CELLS_SQL}) x JOIN ({_B_CELLS_SQL}) y ON x.col = y."row" GROUP BY 1, 2
"""

MATRIX_POWER_SQL = f"""
SELECT x."row" AS i, y.col AS j, sum(x.v * y.v) AS v
FROM ({_B_SQUARE_SQL}) x JOIN ({_B_SQUARE_SQL}) y ON x.col = y."row"
GROUP BY 1, 2 HAVING sum(x.v * y.v) <> 0
"""

MATRIX_CHAIN_PRODUCT_SQL = f"""
WITH ab AS (SELECT a."row" AS "row", b.col AS col, sum(a.v * b.v) AS v
            FROM ({_cells_sql(PARSED_A_SQL)}) a JOIN ({_B_CELLS_SQL}) b ON a.col = b."row" GROUP BY 1, 2)
SELECT ab."row" AS i, b.col AS j, sum(ab.v * b.v) AS v
FROM ab JOIN ({_B_CELLS_SQL}) b ON ab.col = b."row"
GROUP BY 1, 2 HAVING sum(ab.v * b.v) <> 0
"""
