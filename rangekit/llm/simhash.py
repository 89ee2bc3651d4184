"""Near copies by SimHash fingerprints that differ in few bits.

Fingerprints are compared through an inverted index on their bytes.  Two
fingerprints that differ in at most ``d`` bits share at least ``8 - d`` of their 8
bytes at the same positions.  The index posts every fingerprint under each
choice of that many positional bytes, so pairs that can reach the guaranteed
matches meet, and no others do; within a posting the shared bytes are tallied
and the differing bits verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rangekit.session import cut_lineage

from .components import connected_components
from .text import utf8, words_of

HASH_SEED = 42
BLOCK = 8192


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit fingerprint: bits set in over half the hashes of the word shingles."""
    words = words_of(text)
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    total = len(words) - n + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for i in range(0, total, BLOCK):
        counts += np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def _forest(posting: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever the close pairs of one posting connect."""
    links, left = [], posting
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            differing = left ^ one
            shared_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            close = (shared_bytes >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            if close.any():
                links += [(one, other) for other in left[close]]
                reached += list(left[close])
                left = left[~close]
    return links


def close_fingerprints(fingerprints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` of each other.

    A posting holds at most ``256 ** max_bits`` fingerprints, because only the bytes
    outside its key differ; it links them by a forest, never by all pairs.
    """
    masks = [int.from_bytes(bytes(0 if i in dropped else 255 for i in range(8)), "little", signed=True)
             for dropped in combinations(range(8), max_bits)]
    postings = (fingerprints.select(F.col(column).alias("f")).distinct()
                .select("f", F.posexplode(F.array(*[F.col("f").bitwiseAND(F.lit(m)) for m in masks])).alias("p", "k")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.array([c.to_numpy() for c in batch.columns], np.int64)], axis=1)
            edges = np.flatnonzero((np.diff(held[1:]) != 0).any(axis=0)) + 1
            bounds = [0, *edges, held.shape[1]] if batch is None else [0, *edges]
            starts = np.array(bounds)
            many = np.flatnonzero(np.diff(starts) > 1)
            found = [pair for i in many
                     for pair in _forest(held[0, starts[i]:starts[i + 1]].view(np.uint64), max_bits)]
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            held = held[:, starts[-1]:]

    return (postings.select("f", F.col("p").cast("long"), "k").repartition("p", "k").sortWithinPartitions("p", "k")
            .mapInArrow(link, "a long, b long"))


def _with_end(batches):
    """The batches, then None, when the last posting is complete."""
    yield from batches
    yield None


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row per document: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group.  Equal texts share a
    fingerprint, so only distinct ones are compared.  Null and empty texts have
    fingerprint zero and are linked like any other; rows without an id get their
    group's id, or null if no row of the group has one.
    """
    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    prints = cut_lineage(docs.select(F.col(doc_id), fingerprint(utf8(text)).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first"))
    linked = connected_components(close_fingerprints(distinct, "fingerprint", max_bits), "a", "b")
    rooted = (distinct.join(linked, distinct.fingerprint == linked.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")
