"""Text files read in blocks: every line, its place and the jobs' results are the same however files are divided."""

import os
import random
import re

import pytest
from tally.plans.files import load_text_files_job
from tally.sources.files import read_line_files

MARK = b"\xef\xbb\xbf"


def lines_of(data: bytes) -> list[tuple[int, str]]:
    """Offset and text of each line, worked out byte by byte."""
    body = data[len(MARK):] if data.startswith(MARK) else data
    shift, found, start = len(data) - len(body), [], 0
    for match in re.finditer(rb"\r\n|\r|\n|\Z", body):
        if match.group() or match.start() > start:
            found.append((start + shift if start else 0, body[start:match.start()].decode("utf-8", "replace")))
        start = match.end()
    return found


def random_text(rng: random.Random, size: int) -> bytes:
    # Made up for the test: mixed line ends, blank lines, invalid bytes and characters of several bytes.
    parts = [b"a", b"bc,d", "é€😀".encode(), b"\xff", b"\xc3", b" ", b"\n", b"\r\n", b"\r", b"\n\n", b"x" * 30]
    return b"".join(rng.choice(parts) for _ in range(size))


@pytest.fixture()
def small_blocks(spark):
    """Divide files into blocks of a few bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]

    def divide(size: int) -> None:
        for name in names:
            spark.conf.set(name, str(size))

    yield divide
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def write_files(folder: str, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(data)
    return folder


@pytest.mark.parametrize("size", [7, 64, 10 ** 8])
def test_lines_and_offsets_do_not_depend_on_the_blocks(spark, scratch, small_blocks, size):
    rng = random.Random(5)
    files = {f"in/dt=2026-01-0{i}/part +%{i}.txt": random_text(rng, 60) for i in range(1, 5)}
    files |= {"in/mark.txt": MARK + random_text(rng, 80), "in/mark only.txt": MARK, "in/empty.txt": b"",
              "in/old.txt": b"one\rtwo\r\rthree", "in/break.txt": MARK + b"\n", "in/_hidden": b"no"}
    folder = write_files(scratch, files)
    small_blocks(size)
    rows = read_line_files(spark, os.path.join(folder, "in"))
    got = sorted((row.path.split("/in/")[1], row.offset, row.line) for row in rows.collect())
    want = sorted((name[3:], *line) for name, data in files.items() if "_" not in name for line in lines_of(data))
    assert got == want
    # Filters do not disturb the offsets, as they run after the lengths are summed.
    assert rows.where("line = 'two'").select("offset").collect() == [(4,)]


def test_loading_writes_one_table_for_all_inputs(spark, scratch):
    write_files(scratch, {"a/x.txt": b"1\n2\n", "b/y.txt": b"3"})
    out = os.path.join(scratch, "table")
    load_text_files_job(spark, {"first": os.path.join(scratch, "a"), "second": os.path.join(scratch, "b")}, out)
    got = sorted((row.source, os.path.basename(row.path), row.offset, row.line) for row in spark.read.parquet(out).collect())
    assert got == [("first", "x.txt", 0, "1"), ("first", "x.txt", 2, "2"), ("second", "y.txt", 0, "3")]
    with pytest.raises(FileExistsError):
        load_text_files_job(spark, {"first": os.path.join(scratch, "a")}, out)
