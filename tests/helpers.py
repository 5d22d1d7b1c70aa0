"""Build small line tables on disk for tests; every line the tests pass in is made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

LINE_SCHEMA = "path string, offset bigint, line string, dt date, loaded_at timestamp"


def file_rows(path: str, lines: list[str], day: dt.date = dt.date(2026, 1, 5),
              loaded: dt.datetime = dt.datetime(2026, 1, 5, 12, 0)) -> list[tuple]:
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, line, day, loaded))
        offset += len(line.encode("utf-8")) + 1
    return rows


def write_table(spark: SparkSession, tables_dir: str, name: str, rows: list[tuple],
                dated: bool = True) -> None:
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    if not dated:
        df = df.drop("dt")
    df.write.mode("overwrite").parquet(os.path.join(tables_dir, f"{name}.parquet"))
