"""Key/value text output and uploaded-file decoding."""

import gzip
import os

import pytest

from tally.sources.files import split_file_lines
from tally.sources.sinks import write_kv


def _read_parts(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_kv_output_is_sorted_by_bytes_unquoted_and_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("B", 2), ("P2", 3), ("P10", 4), ("", 5), ('a"b', 6)], "word string, cnt bigint")
    out = os.path.join(scratch, "out")
    write_kv(df, out, ["word"], "cnt")
    assert _read_parts(out) == ["\t5", "B\t2", "P10\t4", "P2\t3", "a\t1", 'a"b\t6']
    with pytest.raises(FileExistsError):
        write_kv(df, out, ["word"], "cnt")


def test_matrix_output_is_row_major_with_java_doubles(spark, scratch):
    df = spark.createDataFrame([(10, 0, 1e7), (2, 0, -43.0), (2, 1, 1e-4)], "i int, j int, v double")
    out = os.path.join(scratch, "m")
    write_kv(df, out, ["i", "j"], "v")
    assert _read_parts(out) == ["2,0\t-43.0", "2,1\t1.0E-4", "10,0\t1.0E7"]


def test_split_file_lines_decodes_like_a_text_reader(spark):
    # Made up for the test: a byte-order mark, mixed line ends and an invalid byte.
    files = [
        ("up/a.txt", b"\xef\xbb\xbfh\r\nb\rc\n\nd\xff"),
        ("up/b.txt.gz", gzip.compress(b"x y\nz")),
        ("up/_SUCCESS", b"ignored"),
        ("up/.hidden", b"ignored"),
        ("up/_partial.gz", b"not gzip at all"),
        ("up/empty.txt", b""),
    ]
    df = spark.createDataFrame(files, "path string, content binary")
    got = sorted((r.path, r.line_no, r.line) for r in split_file_lines(df).collect())
    assert got == [("up/a.txt", 1, "h"), ("up/a.txt", 2, "b"), ("up/a.txt", 3, "c"), ("up/a.txt", 4, ""),
                   ("up/a.txt", 5, "d�"), ("up/b.txt.gz", 1, "x y"), ("up/b.txt.gz", 2, "z")]


def test_text_reader_matches_the_uploaded_file_decoder(spark, scratch):
    from tally.sources.files import read_lines

    # Made up for the test: a byte-order mark, mixed line ends, invalid bytes, gzip and hidden files.
    contents = {
        "a.txt": b"\xef\xbb\xbfh one\r\nb two\rc\n\nd\xff\xfe end",
        "b.txt.gz": gzip.compress(b"x y\nz\n"),
        "c.txt": b"",
        "_SUCCESS": b"",
        ".hidden.txt": b"ignored",
    }
    folder = os.path.join(scratch, "up")
    os.makedirs(folder)
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    from_reader = sorted(r.line for r in read_lines(spark, folder).collect())
    rows = spark.createDataFrame([(f"up/{n}", d) for n, d in contents.items()], "path string, content binary")
    from_decoder = sorted(r.line for r in split_file_lines(rows).collect())
    assert from_reader == from_decoder
