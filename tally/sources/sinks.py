"""Writers: sorted ``key<TAB>value`` text, and tables partitioned by day.

The text writer emits unquoted lines (the CSV writer would quote an empty
key and escape quotes). Rows are range-partitioned on the typed key before
formatting, so part files read in name order are globally sorted, by UTF-8
bytes for strings and numerically for integers. The default save mode
fails before any task runs when the output folder exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.strings import java_double_text


def format_kv(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One ``value`` column holding ``k1,k2<TAB>v``; doubles print in Java form."""
    value_type = dict(df.dtypes)[value]
    value_text = java_double_text(F.col(value)) if value_type == "double" else F.col(value).cast("string")
    key_text = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
    return df.select(F.concat(key_text, F.lit("\t"), value_text).alias("value"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output location already exists."""
    existing = [p for p in paths if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output already exists: {', '.join(existing)}")


def write_kv(df: DataFrame, path: str, keys: Sequence[str], value: str, validate: bool = False) -> None:
    """Write ``df`` sorted by ``keys`` as key/value text lines; fail if ``path`` exists.

    With ``validate`` the result is first materialized in the session's
    checkpoint folder, so a job that fails on bad input (the strict jobs
    raise on a bad number) fails before the output folder is created.
    """
    require_absent(df.sparkSession, path)
    if validate:
        df = df.checkpoint(eager=True)
    ordered = df.orderBy(*keys)
    format_kv(ordered, keys, value).write.mode("errorifexists").text(path)


def write_by_day(df: DataFrame, path: str, mode: str = "errorifexists", day: str = "dt") -> None:
    """Write Parquet partitioned by ``day``.

    With ``mode="overwrite"`` only the days present in ``df`` are replaced
    (dynamic partition overwrite); other days stay as they are.
    """
    # Rows of a day are brought together, and a busy day is split again by size, so there are
    # neither many small files nor one huge task.
    writer = df.hint("rebalance", F.col(day)).write.partitionBy(day)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode(mode).parquet(path)
