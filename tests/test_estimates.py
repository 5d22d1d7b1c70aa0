"""Approximate and Python-side queries checked against exact or brute-force versions at sf0.01."""

import gzip
import re
import unicodedata
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from tally.plans import files, sales, text, transactions


def test_distinct_words_within_five_percent(spark, sf001):
    est = text.distinct_words_approx(spark, sf001).first().distinct_words
    exact = text.word_count(spark, sf001).count()
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r.word: r.cnt for r in text.word_count(spark, sf001).collect()}
    n = sum(counts.values())
    got = {r.word: r.cnt for r in text.heavy_hitter_words_approx(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[w] >= 0.0005 * n and abs(c - counts[w]) <= 0.0001 * n for w, c in got.items())


def test_distinct_customers_within_bounds(spark, sf001):
    records = sales.sales_records(spark, sf001)
    exact = {r.product_id: r.n for r in records.groupBy("product_id").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    for r in sales.distinct_customers_approx(spark, sf001).collect():
        assert abs(r.customers - exact[r.product_id]) <= max(0.05 * exact[r.product_id], 2)


def test_amount_quantiles_within_rank_bounds(spark, sf001):
    amounts = {}
    for r in transactions.txn_records(spark, sf001).select("category", "amount").collect():
        amounts.setdefault(r.category, []).append(r.amount)
    for r in transactions.amount_quantiles_approx(spark, sf001).collect():
        values = sorted(amounts[r.category])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            # Some rank of the reported value lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_folded_count_matches_python(spark, sf001):
    lines = duckdb.sql(f"SELECT DISTINCT path, \"offset\", line FROM '{sf001}/text_lines.parquet'").fetchall()
    # The Unicode White_Space characters.
    want = Counter()
    for _, _, line in lines:
        folded = unicodedata.normalize("NFKC", line).casefold()
        for piece in re.split("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", folded):
            start, end = 0, len(piece)
            while start < end and unicodedata.category(piece[start]).startswith("P"):
                start += 1
            while end > start and unicodedata.category(piece[end - 1]).startswith("P"):
                end -= 1
            if start < end:
                want[piece[start:end]] += 1
    got = {r.word: r.cnt for r in text.word_count_folded(spark, sf001).collect()}
    assert got == dict(want)


def test_uploaded_files_decode_like_python(spark, sf001):
    raw = duckdb.sql(f"SELECT path, content FROM '{sf001}/raw_files.parquet'").fetchall()
    want_lines, want_report = {}, {}
    for path, content in raw:
        if path.rsplit("/", 1)[-1].startswith(("_", ".")):
            want_report[path] = (True, None, None, None, None, None)
            continue
        data = gzip.decompress(content) if path.endswith(".gz") else bytes(content)
        decoded = data.decode("utf-8", "replace")
        invalid = decoded.count("�") - data.count(b"\xef\xbf\xbd")
        body = decoded[1:] if decoded.startswith("﻿") else decoded
        ends = {m.group() for m in re.finditer("\r\n|\r|\n", body)}
        style = "none" if not ends else "mixed" if len(ends) > 1 else {"\r\n": "CRLF", "\r": "CR", "\n": "LF"}[ends.pop()]
        lines = re.split("\r\n|\r|\n", body)
        if lines and lines[-1] == "":
            lines.pop()
        want_report[path] = (False, path.endswith(".gz"), data.startswith(b"\xef\xbb\xbf"), style, invalid, len(lines))
        for i, line in enumerate(lines, 1):
            want_lines[(path, i)] = line
    got_lines = {(r.path, r.line_no): r.line for r in files.split_file_lines(spark, sf001).collect()}
    assert got_lines == want_lines
    got_report = {r.path: (r.skipped, r.gz, r.bom, r.line_ends, r.invalid, r.lines)
                  for r in files.file_decode_report(spark, sf001).collect()}
    assert got_report == want_report
    counts = Counter(w for line in want_lines.values() for w in re.findall(r"[^ \t\n\r\f]+", line))
    assert {r.word: r.cnt for r in files.word_count_files(spark, sf001).collect()} == dict(counts)
