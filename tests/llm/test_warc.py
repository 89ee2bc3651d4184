"""Archives give back what was written, through every step."""

import gzip
import io

from rangekit.llm.warc import normalise_archives, payload_digest, read_archives, records, write_archives
from rangekit.session import scratch_path

LONG = "<p>é</p>" * 200_000
SCHEMA = "page_id long, url string, html string, digest int"
# Made-up pages: copies, a repeated row, nulls, a header look-alike and a long text.
PAGES = [(3, "http://a.com/x y", "<p>one</p>", 1), (1, "http://a.com/\n", "<p>one</p>", 1), (2, None, None, 1),
         (4, "", "", 1), (5, "http://b.com", "WARC/1.1\r\n\r\n", 1), (6, "http://b.com", LONG, 1),
         (7, "x", "again", None), (7, "x", "again", None), (None, "x", "<p>one</p>", 1), (None, "x", "alone", 1)]


def archived(spark, rows):
    whole = write_archives(spark.createDataFrame(rows, SCHEMA), scratch_path(spark, "a"))
    return whole, normalise_archives(whole, scratch_path(spark, "b"))


def test_round_trip(spark):
    _, normal = archived(spark, PAGES)
    found = [tuple(r) for r in read_archives(normal).select(
        "page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload").collect()]
    first = {"<p>one</p>": 1, "": 2, "again": 7}
    expected = []
    for page_id, _, html, _ in PAGES:
        text = html or ""
        payload = text.encode()
        revisit = text in first and first[text] != page_id
        expected.append((None if page_id is None else str(page_id), "revisit" if revisit else "response",
                         str(first[text]) if revisit else None, payload_digest(payload), len(payload),
                         None if revisit else bytearray(payload)))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_members_stand_alone(spark):
    _, normal = archived(spark, PAGES)
    for row in normal.collect():
        data = open(row.archive.removeprefix("file:"), "rb").read()
        lines = [x.split("\t") for x in open(row["index"].removeprefix("file:")).read().splitlines()]
        assert len(lines) == row.records
        for _, offset, length in lines:
            member = gzip.decompress(data[int(offset):int(offset) + int(length)])
            assert len(list(records(io.BytesIO(member)))) == 1


def test_no_pages(spark):
    _, normal = archived(spark, [])
    assert read_archives(normal).count() == 0
