"""WARC archives: written as one gzip stream, normalised to one member per record.

An archive compressed as a single stream can only be read from its start.  The
normaliser inflates such a stream once, writes every record as a gzip member of
its own and lists the members' offsets in an index beside the archive.  Records
can then be read in any order, and one archive by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangekit.session import cut_lineage

from .text import utf8

VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
DATE = "1970-01-01T00:00:00Z"
LEVEL = 1
INDEX_SUFFIX = ".index"
GZIP = 31  # window bits that ask zlib for a gzip header and trailer
RECORD = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"


def base32(digest: bytes) -> str:
    """A digest in upper-case base32, as archives write it."""
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload."""
    return base32(hashlib.sha1(payload).digest())


def record_bytes(page_id: str | None, url: str | None, digest: bytes, refers_to: str | None, revisit: bool,
                 payload: bytes) -> bytes:
    """One response record, or a revisit record that keeps the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Date": DATE,
              "WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>",
              "WARC-Payload-Digest": f"sha1:{base32(digest)}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields |= {"WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return b"%s\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (VERSION, head, len(block), block)


def _fields(stream) -> tuple[bytes, dict[str, str]]:
    """A header's bytes up to its blank line, and its fields by lower-case name."""
    raw, fields = [], {}
    while (line := stream.readline()).strip():
        raw.append(line)
        name, colon, value = line.partition(b":")
        if colon:
            fields[name.decode().lower()] = value.strip().decode()
    return b"".join([*raw, line]), fields


def records(stream) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """(header, its fields, block) of each record in an inflated stream."""
    while line := stream.readline():
        if line.strip():
            head, fields = _fields(stream)
            block = stream.read(int(fields["content-length"]))
            yield line + head, fields, block


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit: int = 0) -> DataFrame:
    """Write a record per page into archives of one gzip stream each; returns their paths.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one with
    the smallest id is a response and the others revisit it; repeated rows of
    that id are responses too.  Null html is an empty payload.  A page without an
    id is a response only where no page with its payload has one.  Every try of
    a task writes files of its own, and only those returned belong to the result.
    """
    digest = F.unhex(F.sha1("p"))
    rows = pages.select(F.col(page_id).alias("i"), F.col(url).cast("string").alias("u"), utf8(html).alias("p"))
    # Only payloads that several pages share need a lookup.
    sizes = rows.select("i", digest.alias("d"), F.length("p").alias("n")).filter(F.col("n") >= least_revisit)
    shared = (sizes.groupBy("d").agg(F.min("i").alias("first"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1 AND first IS NOT NULL").select("d", "first"))
    typed = (rows.withColumn("d", digest).join(shared, "d", "left")
             .select(F.col("i").cast("string"), "u", "d", F.col("first").cast("string"),
                     (F.col("first").isNotNull() & ~F.col("i").eqNullSafe(F.col("first"))).alias("revisit"), "p"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        n = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            packer = zlib.compressobj(LEVEL, wbits=GZIP)
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    out.write(packer.compress(record_bytes(*row)))
                    n += 1
            out.write(packer.flush())
        if n:
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [n]})

    return cut_lineage(typed.mapInArrow(write, "archive string, records long"))


def normalise_archives(archives: DataFrame, folder: str, archive: str = "archive") -> DataFrame:
    """Rewrite gzipped archives with one member per record and an offset index beside each.

    Reads streams of one or many members, a record at a time.  Returns
    ``archive`` (the new path), ``index`` and ``records``.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _open(folder)
        target.create_dir(root, recursive=True)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            source, inner = _open(path)
            name = f"{uuid.uuid4().hex}.warc.gz"
            offset = n = 0
            with (source.open_input_stream(inner, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream,
                  target.open_output_stream(f"{root}/{name}", compression=None) as out,
                  target.open_output_stream(f"{root}/{name}{INDEX_SUFFIX}", compression=None) as index):
                for head, _, block in records(stream):
                    packer = zlib.compressobj(LEVEL, wbits=GZIP)
                    member = packer.compress(head + block + b"\r\n\r\n") + packer.flush()
                    out.write(member)
                    index.write(b"%s\t%d\t%d\n" % (f"{folder}/{name}".encode(), offset, len(member)))
                    offset += len(member)
                    n += 1
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"],
                                              "index": [f"{folder}/{name}{INDEX_SUFFIX}"], "records": [n]})

    spread = archives.select(archive).repartition(max(1, archives.count()), archive)
    return cut_lineage(spread.mapInArrow(rewrite, "archive string, index string, records long"))


def read_archives(archives: DataFrame, index: str = "index", with_payload: bool = True) -> DataFrame:
    """The records of normalised archives, found through their indexes.

    ``payload_bytes`` and ``payload_digest`` are taken from the payload as read; revisits,
    whose ``payload`` is null, state those of the page they refer to.
    """
    schema = f"{RECORD}, payload binary" if with_payload else RECORD

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, inner = _open(path)
            with store.open_input_stream(inner, compression=None) as lines:
                rows = [line.split("\t") for line in lines.read().decode().splitlines()]
            yield pa.RecordBatch.from_pydict({"archive": [r[0] for r in rows], "offset": [int(r[1]) for r in rows],
                                              "length": [int(r[2]) for r in rows]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, handle = None, None
        for batch in batches:
            found = []
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != opened:
                    if handle:
                        handle.close()
                    store, inner = _open(path)
                    opened, handle = path, store.open_input_file(inner)
                handle.seek(offset)
                found.append(parse_record(handle.read(length)))
                if len(found) == 256:
                    yield _batch(found, schema)
                    found = []
            if found:
                yield _batch(found, schema)

    return (archives.select(index).mapInArrow(offsets, "archive string, offset long, length long")
            .mapInArrow(read, schema))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k, _ in zip(zip(*rows), kinds, names)], names)


def parse_record(member: bytes) -> tuple:
    """A record's row from its own gzip member."""
    _, fields, block = next(records(io.BytesIO(zlib.decompress(member, GZIP))))
    header, _, payload = block.partition(b"\r\n\r\n")
    row_id = lambda name: fields.get(name, "").removeprefix(f"<{ID_PREFIX}").removesuffix(">") or None
    kind = fields["warc-type"]
    if kind == "revisit":
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", header)[1])
        digest, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), payload_digest(payload)
    return (row_id("warc-record-id"), fields.get("warc-target-uri"), kind, row_id("warc-refers-to"), digest, size, payload)
