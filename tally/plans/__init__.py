"""End-to-end jobs.

Every ``def name(spark, tables_dir)`` here reads the tables it needs from
``tables_dir`` (``<table>.parquet`` files) and returns a DataFrame; nothing
is collected. File-to-file jobs (``*_job``) take input and output
locations, write sorted key/value text and fail if the output exists.
"""
