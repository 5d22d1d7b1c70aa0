"""Parsing of the sales, transaction and matrix line formats.

Each parser adds typed columns and a ``status`` column to a line table:

- sales lines ``CustomerID,ProductID,Quantity``: ``header``, ``accepted``,
  ``field_count`` or ``bad_quantity``;
- transaction lines ``TransactionID,ProductID,Category,Quantity,Price``:
  ``header``, ``accepted``, ``field_count``, ``bad_quantity``, ``bad_price``
  or ``amount_overflow``;
- matrix lines ``row,col,value``: ``accepted``, ``field_count``,
  ``bad_index``, ``bad_value`` or ``out_of_range``.

Records, reject reports, per-file audits, quarantines and the strict jobs
that fail on a bad number all derive from the same status, so they agree
line for line. Everything is a narrow projection with built-in
expressions; Catalyst prunes what a caller does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.strings import (
    field,
    java_trim,
    parse_finite_double,
    parse_int,
    parse_long,
    split_fields,
)

# Header lines of the two record layouts, matched as substrings of a file's first line.
SALES_HEADER = "CustomerID,ProductID,Quantity"
TXN_HEADER = "TransactionID,ProductID,Category,Quantity,Price"

ACCEPTED = "accepted"
HEADER = "header"

SALES_REJECT_REASONS = ["field_count", "bad_quantity"]
TXN_REJECT_REASONS = ["field_count", "bad_quantity", "bad_price", "amount_overflow"]
MATRIX_REJECT_REASONS = ["field_count", "bad_index", "bad_value", "out_of_range"]

# The fixed matrix shape: indices 0..999 on every axis.
MATRIX_SIZE = 1000


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add computed columns that later filters cannot inline.

    Filters are pushed below projections with every alias substituted, so a
    ``where(status == ...)`` over a projected parse would run the split and
    number checks again inside the filter, once per reference. Emitting the
    columns through a one-element ``inline`` (a Generate node, which
    predicates on its output are not pushed through) evaluates them exactly
    once per row and stays inside whole-stage code generation.
    """
    struct = F.struct(*[c.alias(name) for name, c in columns.items()])
    keep = [c for c in df.columns if not c.startswith("_")]
    return df.select(*keep, F.inline(F.array(struct)))


def _is_header(header: str) -> Column:
    return (F.col("offset") == 0) & F.col("line").contains(header)


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Add ``customer_id``, ``product_id``, ``quantity`` (INT) and ``status``."""
    fields = split_fields(F.col("line"))
    parsed = lines.withColumn("_f", fields)
    parsed = parsed.withColumn("_q", parse_int(java_trim(field(F.col("_f"), 2))))
    quantity = F.col("_q")
    n = F.size("_f")
    status = (
        F.when(_is_header(SALES_HEADER), F.lit(HEADER))
        .when(n != 3, F.lit("field_count"))
        .when(quantity.isNull(), F.lit("bad_quantity"))
        .otherwise(F.lit(ACCEPTED))
    )
    return evaluate_once(parsed, {
        "customer_id": java_trim(field(F.col("_f"), 0)),
        "product_id": java_trim(field(F.col("_f"), 1)),
        "quantity": quantity,
        "status": status,
    })


def parse_txn_lines(lines: DataFrame) -> DataFrame:
    """Add ``transaction_id``, ``product_id``, ``category``, ``quantity``,
    ``price``, ``amount`` (BIGINT, NULL on overflow) and ``status``."""
    parsed = lines.withColumn("_f", split_fields(F.col("line")))
    quantity = parse_long(java_trim(field(F.col("_f"), 3)))
    price = parse_long(java_trim(field(F.col("_f"), 4)))
    parsed = parsed.withColumn("_q", quantity).withColumn("_p", price)
    amount = F.try_multiply(F.col("_q"), F.col("_p"))
    n = F.size("_f")
    status = (
        F.when(_is_header(TXN_HEADER), F.lit(HEADER))
        .when(n != 5, F.lit("field_count"))
        .when(F.col("_q").isNull(), F.lit("bad_quantity"))
        .when(F.col("_p").isNull(), F.lit("bad_price"))
        .when(amount.isNull(), F.lit("amount_overflow"))
        .otherwise(F.lit(ACCEPTED))
    )
    return evaluate_once(parsed, {
        "transaction_id": java_trim(field(F.col("_f"), 0)),
        "product_id": java_trim(field(F.col("_f"), 1)),
        "category": java_trim(field(F.col("_f"), 2)),
        "quantity": F.col("_q"),
        "price": F.col("_p"),
        "amount": amount,
        "status": status,
    })


def parse_matrix_lines(lines: DataFrame, max_rows: int | None = None, max_cols: int | None = MATRIX_SIZE) -> DataFrame:
    """Add ``row``, ``col`` (INT), ``v`` (DOUBLE) and ``status``.

    Indices are the first two fields untrimmed; the value is the trimmed
    third field and must be a finite number. Fields past the third are
    ignored. Columns must lie in 0..999, or only be non-negative when ``max_cols``
    is None; rows must be non-negative and below ``max_rows`` when given (1000
    for the right operand, which is square).
    """
    parsed = lines.withColumn("_f", split_fields(F.col("line")))
    row = parse_int(field(F.col("_f"), 0))
    col = parse_int(field(F.col("_f"), 1))
    value = parse_finite_double(java_trim(field(F.col("_f"), 2)))
    parsed = parsed.withColumn("_r", row).withColumn("_c", col).withColumn("_v", value)
    row_ok = F.col("_r") >= 0
    if max_rows is not None:
        row_ok = row_ok & (F.col("_r") < max_rows)
    col_ok = F.col("_c") >= 0
    if max_cols is not None:
        col_ok = col_ok & (F.col("_c") < max_cols)
    in_range = row_ok & col_ok
    status = (
        F.when(F.size("_f") < 3, F.lit("field_count"))
        .when(F.col("_r").isNull() | F.col("_c").isNull(), F.lit("bad_index"))
        .when(F.col("_v").isNull(), F.lit("bad_value"))
        .when(~in_range, F.lit("out_of_range"))
        .otherwise(F.lit(ACCEPTED))
    )
    return evaluate_once(parsed, {
        "row": F.col("_r"),
        "col": F.col("_c"),
        "v": F.col("_v"),
        "status": status,
    })


def fail_on(status: Column, bad: list[str], message: str, value: Column) -> Column:
    """``value``, or a runtime error naming the offending line when ``status`` is in ``bad``.

    Used by the strict jobs, which must fail rather than skip a bad number.
    The error expression sits in the aggregated value, so the optimizer
    cannot prune it away while the aggregate is computed.
    """
    return F.when(
        status.isin(bad),
        F.raise_error(F.concat(F.lit(message + ": "), F.col("path"), F.lit(" @ "),
                               F.col("offset").cast("string"), F.lit(": "), F.col("line"))),
    ).otherwise(value)
