"""Web archives (WARC) with one gzip member per record and an index of their offsets.

Crawlers often deliver an archive as a single gzip stream, in which no record can be reached
without inflating everything before it. ``normalise`` inflates each such stream once, writes every
record as a gzip member of its own and returns where each one starts. ``read_records`` then reads
any selection of records directly.

``write_archives`` makes such single-stream archives from a table of pages. Of pages with equal
contents, only the one with the largest id is stored as a response; the others become revisit
records that refer to it. A null page counts as empty, a null address leaves out its header, and
rows that repeat both id and content are each written. An empty table makes archives without records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.frames import byte_values, narrow, stored
from tally.sources.tables import read_table
from tally.streaming.store import new_store

RECORDS_PER_ARCHIVE = 50_000
INDEX_SCHEMA = "record_id string, record_type string, archive string, start bigint, size bigint"
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes bigint, payload binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(T.StructType([T.StructField("digest", T.StringType()), T.StructField("size", T.LongType())]))
def payload_digest(html: pa.Array) -> pa.Array:
    """Base-32 SHA-1 and length of each payload."""
    values = byte_values(html)
    return pa.StructArray.from_arrays([pa.array([sha1_base32(value) for value in values], pa.string()),
                                       pa.array([len(value) for value in values], pa.int64())], ["digest", "size"])


def _record(captured_at: str) -> Column:
    """One record as text, from the columns ``id, url, html, digest, size, original``."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("original").isNull(), F.coalesce("html", F.lit(""))).otherwise(""))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    address = F.regexp_replace("url", r"[\r\n]+", " ")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("original").isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), name("id"), F.lit(f"\r\nWARC-Date: {captured_at}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), address, F.lit("\r\n")), F.lit("")),
        F.when(F.col("original").isNull(), "").otherwise(F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name("original"), F.lit("\r\n"))),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, revisits_from_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write pages as WARC files of one gzip stream each.

    Pages of fewer than ``revisits_from_bytes`` bytes are always stored as responses.
    """
    rows = narrow(pages, id=id_col, url=url_col, html=html_col)
    digests = stored(rows.select("id", payload_digest("html").alias("found")).select("id", "found.*"), "digests")
    copies = (digests.where(F.col("size") >= revisits_from_bytes).groupBy("digest", "size")
              .agg(F.max("id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages", "size"))
    revisits = (digests.join(copies, "digest").where(F.col("id").isNull() | (F.col("id") < F.col("original")))
                .select("id", "digest", "original").distinct())
    hashed = rows.withColumn("found", payload_digest("html")).select("id", "url", "html", "found.*")
    same = hashed["id"].eqNullSafe(revisits["id"]) & (hashed["digest"] == revisits["digest"])
    records = hashed.join(revisits, same, "left").select(
        hashed["id"], "url", "html", hashed["digest"], "size", "original")
    # Every record ends with two line breaks, which the text writer adds.
    (records.select(_record(captured_at)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Named fields of a header, with lower-case names."""
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


class RecordReader:
    """Assemble records from an archive's lines, fed one at a time without their line feed."""

    def __init__(self) -> None:
        self.header: list[bytes] = []
        self.block: list[bytes] = []
        self.missing = 0

    def feed(self, line: bytes) -> tuple[dict[str, str], bytes] | None:
        """The header fields and bytes of a record that this line completes."""
        if self.missing:
            self.block.append(line)
            self.missing -= min(self.missing, len(line) + 1)
        elif self.header and line in (b"\r", b""):
            self.missing = int(parse_headers(self.header).get("content-length", 0))
        elif self.header or line.startswith(b"WARC/"):
            self.header.append(line)
            return None
        if self.missing or not self.header:
            return None
        fields = parse_headers(self.header)
        size = int(fields.get("content-length", 0))
        record = b"\n".join([*self.header, b"\r\n"]) + (b"\n".join(self.block) + b"\n")[:size] + b"\r\n\r\n"
        self.header, self.block = [], []
        return fields, record


def open_folder(address: str) -> tuple[FileSystem, str]:
    """The file system of an address and the place in it; Spark's names for S3 are understood too."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", address))


def _rewrite(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, archive, reader, sink, start, rows = None, "", RecordReader(), None, 0, []
        for batch in batches:
            for path, line in zip(batch["path"].to_pylist(), batch["line"].to_pylist()):
                if path != source:
                    if sink:
                        sink.close()
                    # A name per attempt: a repeated task never touches the files of an earlier one.
                    archive = f"{folder}/{re.sub(r'\W+', '-', path.rpartition('/')[2])}-{uuid.uuid4().hex}.warc.gz"
                    filesystem, place = open_folder(archive)
                    source, reader, start, sink = path, RecordReader(), 0, filesystem.open_output_stream(
                        place, compression=None)
                done = reader.feed(line)
                if done:
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(done[1]) + packer.flush()
                    sink.write(member)
                    rows.append((done[0].get("warc-record-id"), done[0].get("warc-type"), archive, start, len(member)))
                    start += len(member)
            if rows:
                yield _table(rows, INDEX_SCHEMA)
                rows = []
        if sink:
            sink.close()

    return run


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for (_, kind), column in zip(fields, zip(*rows))],
                                      names=[name for name, _ in fields])


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives under ``source`` with a gzip member per record.

    Archives are written to ``target``, and so is their index, which is returned. A task streams
    through an archive and holds one record at a time. Only archives named in the index count; a
    task that was cut short can leave another file behind.
    """
    folder = re.sub(r"^file:/+", "file:///", target)
    filesystem, place = open_folder(f"{folder}/archives")
    filesystem.create_dir(place)
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(source)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("line")))
    lines.mapInArrow(_rewrite(f"{folder}/archives"), INDEX_SCHEMA).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def _parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA``; a revisit's length comes from its stored HTTP header."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = parse_headers(head.split(b"\r\n"))
    payload, size = block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = parse_headers(http.split(b"\r\n")).get("content-length")
    kind = fields.get("warc-type")
    if kind == "revisit":
        digest, size, payload = fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(size or 0), None
    else:
        digest, size = sha1_base32(payload), len(payload)
    return (fields.get("warc-record-id"), kind, fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            digest, size, payload)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, stream = None, None
    for batch in batches:
        rows, held = [], 0
        for archive, start, size in zip(*(batch[name].to_pylist() for name in ("archive", "start", "size"))):
            if archive != opened:
                filesystem, place = open_folder(archive)
                opened, stream = archive, filesystem.open_input_file(place)
            record = zlib.decompress(stream.read_at(size, start), 31)
            rows.append(_parse_record(record))
            held += len(record)
            if held > 16_000_000:
                yield _table(rows, RECORD_SCHEMA)
                rows, held = [], 0
        if rows:
            yield _table(rows, RECORD_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index, or any selection of its rows, points to.

    Digests and lengths are those of the full payload. ``payload`` is null for revisits.
    """
    return index.mapInArrow(_read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report what each page's record holds."""
    folder = new_store(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/streams")
    records = read_records(normalise(spark, f"{folder}/streams", f"{folder}/records"))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
