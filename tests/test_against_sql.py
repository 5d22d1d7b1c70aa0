"""Each query against its DuckDB statement over the sf0.01 tables."""

import pytest

from tally.plans import files, matrix, reconciliation, sales, text, transactions
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (text.word_count, text.WORD_COUNT_SQL, ["text_lines"]),
    (text.word_count_split, text.WORD_COUNT_SPLIT_SQL, ["text_lines"]),
    (text.word_count_two_inputs, text.WORD_COUNT_TWO_INPUTS_SQL, ["text_lines", "note_lines"]),
    (text.word_count_by_file, text.WORD_COUNT_BY_FILE_SQL, ["text_lines"]),
    (text.top_words, text.TOP_WORDS_SQL, ["text_lines"]),
    (text.word_count_by_day, text.WORD_COUNT_BY_DAY_SQL, ["text_lines"]),
    (text.top_words_by_day, text.TOP_WORDS_BY_DAY_SQL, ["text_lines"]),
    (text.word_tfidf, text.WORD_TFIDF_SQL, ["text_lines"]),
    (text.line_tokens, text.LINE_TOKENS_SQL, ["text_lines"]),
    (text.line_pieces, text.LINE_PIECES_SQL, ["text_lines"]),
    (text.word_count_by_source, text.WORD_COUNT_BY_SOURCE_SQL, ["text_lines", "note_lines"]),
    (text.vocabulary_difference, text.VOCABULARY_DIFFERENCE_SQL, ["text_lines", "note_lines"]),
    (text.word_file_frequency, text.WORD_FILE_FREQUENCY_SQL, ["text_lines"]),
    (text.duplicate_text_lines, text.DUPLICATE_TEXT_LINES_SQL, ["text_lines"]),
    (text.bigram_count, text.BIGRAM_COUNT_SQL, ["text_lines"]),
    (text.word_collocations, text.WORD_COLLOCATIONS_SQL, ["text_lines"]),
    (sales.sales_records, sales.SALES_RECORDS_SQL, ["sales_lines"]),
    (sales.quantity_by_product_checked, sales.QUANTITY_BY_PRODUCT_CHECKED_SQL, ["sales_lines"]),
    (sales.sales_line_rejects, sales.SALES_LINE_REJECTS_SQL, ["sales_lines"]),
    (sales.sales_file_summary, sales.SALES_FILE_SUMMARY_SQL, ["sales_lines"]),
    (sales.quantity_by_customer, sales.QUANTITY_BY_CUSTOMER_SQL, ["sales_lines"]),
    (sales.quantity_by_customer_product, sales.QUANTITY_BY_CUSTOMER_PRODUCT_SQL, ["sales_lines"]),
    (sales.top_products_by_quantity, sales.TOP_PRODUCTS_BY_QUANTITY_SQL, ["sales_lines"]),
    (sales.quantity_by_product_by_day, sales.QUANTITY_BY_PRODUCT_BY_DAY_SQL, ["sales_lines"]),
    (transactions.txn_records, transactions.TXN_RECORDS_SQL, ["txn_lines"]),
    (transactions.sales_by_category_checked, transactions.SALES_BY_CATEGORY_CHECKED_SQL, ["txn_lines"]),
    (transactions.txn_line_rejects, transactions.TXN_LINE_REJECTS_SQL, ["txn_lines"]),
    (transactions.txn_file_summary, transactions.TXN_FILE_SUMMARY_SQL, ["txn_lines"]),
    (transactions.sales_by_product, transactions.SALES_BY_PRODUCT_SQL, ["txn_lines"]),
    (transactions.sales_rollup, transactions.SALES_ROLLUP_SQL, ["txn_lines"]),
    (transactions.category_sales_share, transactions.CATEGORY_SALES_SHARE_SQL, ["txn_lines"]),
    (transactions.top_products_by_sales, transactions.TOP_PRODUCTS_BY_SALES_SQL, ["txn_lines"]),
    (transactions.price_stats_by_category, transactions.PRICE_STATS_BY_CATEGORY_SQL, ["txn_lines"]),
    (transactions.repeated_transactions, transactions.REPEATED_TRANSACTIONS_SQL, ["txn_lines"]),
    (transactions.product_category_conflicts, transactions.PRODUCT_CATEGORY_CONFLICTS_SQL, ["txn_lines"]),
    (transactions.daily_sales_by_category, transactions.DAILY_SALES_BY_CATEGORY_SQL, ["txn_lines"]),
    (transactions.transaction_upsert, transactions.TRANSACTION_UPSERT_SQL, ["txn_lines"]),
    (matrix.matrix_multiply_checked, matrix.MATRIX_MULTIPLY_CHECKED_SQL, ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_multiply_reference_shape, matrix.MATRIX_MULTIPLY_REFERENCE_SHAPE_SQL,
     ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_cells, matrix.MATRIX_CELLS_SQL, ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_line_rejects, matrix.MATRIX_LINE_REJECTS_SQL, ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_row_sums, matrix.MATRIX_ROW_SUMS_SQL, ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_column_sums, matrix.MATRIX_COLUMN_SUMS_SQL, ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_norms, matrix.MATRIX_NORMS_SQL, ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_square, matrix.MATRIX_SQUARE_SQL, ["mat_b_lines"]),
    (matrix.matrix_gram, matrix.MATRIX_GRAM_SQL, ["mat_a_lines"]),
    (matrix.product_row_sums, matrix.PRODUCT_ROW_SUMS_SQL, ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_duplicate_cells, matrix.MATRIX_DUPLICATE_CELLS_SQL, ["mat_a_lines", "mat_b_lines"]),
    (matrix.matrix_power, matrix.MATRIX_POWER_SQL, ["mat_b_lines"]),
    (matrix.matrix_chain_product, matrix.MATRIX_CHAIN_PRODUCT_SQL, ["mat_a_lines", "mat_b_lines"]),
    (files.late_file_report, files.LATE_FILE_REPORT_SQL, ["text_lines", "note_lines", "sales_lines", "txn_lines"]),
    (reconciliation.sales_product_reconciliation, reconciliation.SALES_PRODUCT_RECONCILIATION_SQL,
     ["sales_lines", "txn_lines"]),
    (sales.product_copurchase, sales.PRODUCT_COPURCHASE_SQL, ["sales_lines"]),
]


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, query, sql, tables):
    actual = query(spark, sf001)
    expected = duckdb_rows(sf001, sql, tables)
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_small_and_odd_tables(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    chosen = {"word_count", "word_count_split", "word_count_two_inputs", "sales_records",
              "quantity_by_product_checked", "sales_line_rejects", "txn_records", "sales_by_category_checked",
              "txn_line_rejects", "matrix_multiply_checked", "matrix_multiply_reference_shape", "matrix_line_rejects"}
    for query, sql, tables in [c for c in CASES if c[0].__name__ in chosen]:
        assert_same_rows(query(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql, tables))
