"""Repeated passages removed from documents, found with sorted suffixes.

A passage of ``length`` bytes is looked for in all documents at once.  Texts are cut
into short overlapping segments so that equal passages always fall into segments
with the same key: the smallest hash among the 32-byte strings inside the passage.
Keys are counted first, and a Bloom filter of those that occur again lets most segments
go.  Equal segments are settled by one aggregation.  The different segments of a key
become a small collection, whose suffixes are sorted column by column; neighbours
that share ``length`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .bloom import build_filter, may_contain
from .suffixes import sorted_suffixes
from .text import stored, utf8, with_struct

KEY_BYTES = 32
BLOCK = 1 << 20
PLACE = np.uint64((1 << 21) - 1)  # room for the places in a block and the passage that runs past it
COLLECTION = 4096  # kinds of segments of one key that are sorted together
SORTED = 512  # segments sorted at a time where keys have fewer, so that they stay in a core's cache
_BYTE_HASHES = np.random.default_rng(32).integers(0, 1 << 64, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def string_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each ``KEY_BYTES`` consecutive bytes."""
    hashes, size = _BYTE_HASHES[text], 1
    while size < KEY_BYTES:
        hashes = hashes[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_FACTOR)
    return hashes ^ (hashes >> np.uint64(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(key, start, passages) of the segments that hold each passage of a text once.

    The passages of a segment share the place of their key's first occurrence, so no
    segment holds equal passages.
    """
    width = length - KEY_BYTES + 1
    for at in range(0, len(text) - length + 1, BLOCK):
        hashes = string_hashes(np.frombuffer(text[at:at + BLOCK + length - 1], np.uint8))
        # The low bits carry the place, which also makes the first of equal hashes the smallest.
        placed = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        least = _smallest(placed, width)
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        keys = hashes[(least[starts] & PLACE).astype(np.int64)]
        yield keys.view(np.int64), starts + at, np.diff(np.append(starts, len(least)))


def _repeated_keys(docs: DataFrame, length: int) -> DataFrame:
    """Keys of more than one segment."""
    @arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        found = [[k for k, _, _ in segments(text.as_py(), length)] for text in texts]
        offsets = np.cumsum([0, *(sum(map(len, blocks)) for blocks in found)]).astype(np.int32)
        values = np.concatenate([np.empty(0, np.int64), *(k for blocks in found for k in blocks)])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return (docs.select(F.explode(keys("text")).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select("key"))


def _segment_table(docs: DataFrame, length: int, repeated: np.ndarray) -> DataFrame:
    """The segments whose key may be in the filter ``repeated``, by key and content hash, with their places."""
    kind = pa.struct([("key", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    @arrow_udf("array<struct<key:long,content:long,start:int,n:int>>")
    def cut(texts: pa.Array) -> pa.Array:
        columns, offsets = [[], [], [], []], [0]
        for text in texts:
            text = text.as_py()
            total = offsets[-1]
            for found in segments(text, length):
                again = may_contain(shared.value, found[0].view(np.uint64))
                keys, starts, sizes = (column[again] for column in found)
                contents = np.fromiter((xxhash.xxh64_intdigest(text[s:e]) for s, e in zip(
                    starts.tolist(), (starts + sizes + length - 1).tolist())), np.uint64, len(starts))
                for column, values in zip(columns, (keys, contents.view(np.int64), starts, sizes)):
                    column.append(values)
                total += len(starts)
            offsets.append(total)
        arrays = [pa.array(np.concatenate([np.empty(0, np.int64), *c])).cast(f.type) for c, f in zip(columns, kind)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(arrays, fields=list(kind)))

    return docs.select("doc", "tag", F.explode(cut("text")).alias("s")).select("doc", "tag", "s.*")


def _firsts(placed: DataFrame) -> DataFrame:
    """The earliest place of every content."""
    return placed.groupBy("key", "content").agg(F.min(F.struct("doc", "tag", "start", "n")).alias("first"),
                                                F.count(F.lit(1)).alias("copies"))


def _later_copies(placed: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """Spans of the segments whose content starts earlier elsewhere."""
    repeated = firsts.filter("copies > 1").select("key", "content", "first")
    return (placed.join(repeated, ["key", "content"])
            .filter(~F.struct("doc", "tag", "start", "n").eqNullSafe(F.col("first")))
            .select("doc", "tag", "start", (F.col("start") + F.col("n") + length - 1).alias("end")))


def repeats_in(collection: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, start, end) of the runs of passages that start earlier in the collection."""
    lengths = np.array([len(s) for s in collection])
    suffixes, common = sorted_suffixes(np.frombuffer(b"".join(collection), np.uint8), lengths)
    groups = np.flatnonzero(common < length)
    earliest = np.repeat(np.minimum.reduceat(suffixes, groups), np.diff(np.append(groups, len(suffixes))))
    later = np.sort(suffixes[suffixes != earliest])
    ends = np.cumsum(lengths)
    owner = np.searchsorted(ends, later, side="right")
    new = np.ones(len(later) + 1, bool)
    new[1:-1] = (np.diff(later) != 1) | (np.diff(owner) != 0)
    starts, lasts = later[new[:-1]], later[new[1:]]
    owner = owner[new[:-1]]
    begins = (ends - lengths)[owner]
    return owner, starts - begins, lasts - begins + length


def collections(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of whole keys, of ``SORTED`` segments or a little more each."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    bounds = np.append(starts, len(keys))[np.searchsorted(starts, np.arange(0, len(keys), SORTED))]
    bounds = np.unique(np.append(bounds, len(keys))).tolist()
    return zip(bounds, bounds[1:])


def _repeats_by_suffix(cuts: DataFrame, length: int) -> DataFrame:
    """Repeats among different segments of one key."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
                if len(held) < COLLECTION:
                    continue
            if held is None:
                return
            keys = held.column("key").to_numpy()
            whole = len(held) if batch is None else int(np.searchsorted(keys, keys[-1]))
            if whole:
                for low, high in collections(keys[:whole]):
                    part = held.slice(low, high - low)
                    owner, start, end = repeats_in(part.column("bytes").to_pylist(), length)
                    found = part.select(["doc", "tag", "start"]).take(pa.array(owner))
                    at = found.column("start").to_numpy()
                    yield from pa.table({"doc": found.column("doc"), "tag": found.column("tag"),
                                         "start": pa.array((at + start).astype(np.int32)),
                                         "end": pa.array((at + end).astype(np.int32))}).combine_chunks().to_batches()
                held = held.slice(whole)

    kind = cuts.schema["doc"].dataType.simpleString()
    # Rows that repeat id and text bring the same segments, which are no repeats of each other.
    return (cuts.repartition("key").distinct().sortWithinPartitions("key", "doc", "tag", "start")
            .mapInArrow(find, f"doc {kind}, tag int, start int, end int"))


def _with_end(batches):
    yield from batches
    yield None


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans (doc, tag, start, end) of (doc, tag, text) whose passages all start earlier too."""
    repeated = build_filter(stored(_repeated_keys(docs, length), "repeated-keys"))
    placed = stored(_segment_table(docs, length, repeated), "places")
    firsts = stored(_firsts(placed), "segments")
    kinds = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    mixed = (firsts.join(kinds, "key").select("key", "kinds", "first.*")
             .groupBy("doc", "tag").agg(F.collect_list(F.struct("key", "kinds", "start", "n")).alias("s")))
    cuts = stored(docs.join(mixed, docs["doc"].eqNullSafe(mixed["doc"]) & (docs["tag"] == mixed["tag"]))
                       .select(docs["doc"], docs["tag"], "text", F.explode("s").alias("s"))
                       .select("doc", "tag", "s.*", F.expr(f"substring(text, s.start + 1, s.n + {length - 1})").alias("bytes")), "mixed-segments")
    # A key with too many kinds of segments for one collection is settled passage by passage.
    passages = (cuts.filter(F.col("kinds") > COLLECTION)
                .select("doc", "tag", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
                .select("doc", "tag", (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("n"),
                        F.expr(f"substring(bytes, i + 1, {length})").alias("p"))
                .select("doc", "tag", "start", "n", F.xxhash64("p").alias("key"),
                        F.xxhash64(F.lit(1), F.col("p")).alias("content")))
    small = cuts.filter(F.col("kinds") <= COLLECTION).select("doc", "tag", "key", "start", "bytes")
    return (_later_copies(placed, firsts, length).unionByName(_repeats_by_suffix(small, length))
            .unionByName(_later_copies(passages, _firsts(passages), length)))


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte inside a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one;
    a null id is the smallest.  Strings are judged on the texts as given.  Adds
    ``kept`` (the other bytes) and ``removed`` (the spans cut, as byte ranges),
    replacing columns of those names.  Null texts are empty.  Rows that repeat both
    id and text are one document and are cut alike; of different texts with one
    id, either may count as the earlier.
    """
    if length < 2 * KEY_BYTES:
        raise ValueError(f"passages need {2 * KEY_BYTES} bytes or more")
    tag = F.pmod(F.xxhash64(utf8(text)), F.lit(1 << 30)).cast("int")
    spans = repeated_spans(docs.select(F.col(doc_id).alias("doc"), tag.alias("tag"), utf8(text).alias("text")), length)
    span = F.struct(*[F.col(c).cast("long").alias(c) for c in ("start", "end")])
    spans = spans.groupBy("doc", "tag").agg(F.collect_set(span).alias("__spans"))

    @arrow_udf("struct<kept:binary,removed:array<struct<start:long,end:long>>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed = [], []
        for one, its in zip(texts, found):
            one, merged = one.as_py(), []
            for span in sorted(its.as_py() or [], key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(one)]
            kept.append(b"".join(one[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(merged)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, SPANS)], ["kept", "removed"])

    # Otherwise a filter on the result would cut every text a second time, in Python workers of its own.
    cut = cut.asNondeterministic()
    joined = docs.join(spans, F.col(doc_id).eqNullSafe(spans["doc"]) & (tag == spans["tag"]), "left")
    whole = joined.select(*[docs[c] for c in docs.columns], "__spans")
    return with_struct(whole, cut(utf8(text), F.col("__spans")), ["kept", "removed"]).drop("__spans")
