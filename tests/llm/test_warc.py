"""Archives written, made seekable and read back; the pages are made up for the tests."""

from tally.llm import warc


def round_trip(spark, scratch, pages, **options):
    warc.write_archives(pages, f"{scratch}/streams", **options)
    index = warc.normalise(spark, f"{scratch}/streams", f"{scratch}/records")
    return index, warc.read_records(index)


def test_round_trip_with_odd_pages(spark, scratch):
    pages = {1: "<p>one</p>", 2: "line\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n", 3: None, 4: "", 5: "é" * 100_000,
             6: "<p>one</p>", 7: "ends in breaks\n\n"}
    table = spark.createDataFrame([(number, f"http://a.example/{number}", html, 0) for number, html in pages.items()],
                                  "page_id long, url string, html string, size int")
    index, records = round_trip(spark, scratch, table)
    found = {row["record_id"]: row for row in records.collect()}
    assert len(found) == len(pages)
    for number, html in pages.items():
        row, payload = found[f"<urn:page:{number}>"], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.sha1_base32(payload))
        if number in (1, 3):
            assert (row["record_type"], row["refers_to"]) == ("revisit", f"<urn:page:{ {1: 6, 3: 4}[number]}>")
        else:
            assert (row["record_type"], bytes(row["payload"])) == ("response", payload)
    one = warc.read_records(index.where("record_id = '<urn:page:7>'")).collect()
    assert [bytes(row["payload"]) for row in one] == [b"ends in breaks\n\n"]


def test_short_pages_stay_responses(spark, scratch):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab")], "page_id long, url string, html string")
    _, records = round_trip(spark, scratch, pages, revisits_from_bytes=3)
    assert {row["record_type"] for row in records.collect()} == {"response"}


def test_empty_table(spark, scratch):
    _, records = round_trip(spark, scratch, spark.createDataFrame([], "page_id long, url string, html string"))
    assert records.count() == 0


def test_addresses_as_spark_writes_them(monkeypatch):
    class Addresses:
        from_uri = staticmethod(lambda address: address)

    monkeypatch.setattr(warc, "FileSystem", Addresses)
    assert [warc.open_folder(address) for address in ("s3a://bucket/s3a", "s3n://b/x", "s3://b/x", "file:///x", "hdfs://n/x")] == [
        "s3://bucket/s3a", "s3://b/x", "s3://b/x", "file:///x", "hdfs://n/x"]
