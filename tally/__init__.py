"""tally: batch and streaming analytics over raw text lines on Spark.

Word frequencies, sales and transaction roll-ups with data-quality
reports, and sparse matrix products, all expressed as DataFrame
transformations that Catalyst plans and Spark distributes.

Subpackages:

- ``functions``: column expressions (Java-style trim and split, number
  checks, tokenizers).
- ``sources``: readers for line tables, text files and uploaded files,
  and the key/value and partitioned-table writers.
- ``operators``: DataFrame -> DataFrame steps (line dedupe, record
  parsing with reject reasons, keyed aggregates, sparse matrix algebra).
- ``plans``: end-to-end jobs over a folder of tables, each a function
  of ``(spark, tables_dir)`` returning a DataFrame, plus file-to-file
  jobs that take input and output locations.
- ``streaming``: Structured Streaming versions of the running totals.
"""
