"""Benchmark passages found in documents with one Aho-Corasick automaton.

Texts are normalised to words of letters and digits.  Every word of the
benchmark gets a symbol of its own, so a document becomes a string with one
symbol per word, and the automaton over the benchmark's word windows scans it
once; a match's position is its word's position, which leads back to the bytes
of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text import utf8, with_struct

# ASCII characters that are neither letters nor digits separate words; other characters belong to them.
_SEPARATORS = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))
FIRST_SYMBOL = 0xE000  # past the surrogates, so every symbol is a valid character
OUTSIDE = "\0"
FIELDS = ["n_words", "n_hit", "items", "spans"]


def normalised(text: bytes) -> bytes:
    """The text lower-cased (A-Z) with separators blanked, byte for byte."""
    return text.lower().translate(_SEPARATORS)


class PassageScanner:
    """An automaton over the word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = normalised(text).split()
            coded = "".join(self.symbols.setdefault(w, chr(FIRST_SYMBOL + len(self.symbols))) for w in words)
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                owners[coded[i:i + window]].update([item_id] if item_id is not None else [])
        self.automaton = ahocorasick.Automaton()
        for passage, ids in owners.items():
            self.automaton.add_word(passage, (len(passage), ids))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: bytes) -> dict:
        blanked = normalised(text)
        words = blanked.split()
        found = {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
        if self.empty or not words:
            return found
        get = self.symbols.get
        items: set[str] = set()
        edges = None
        for end, (length, ids) in self.automaton.iter("".join([get(w, OUTSIDE) for w in words])):
            if edges is None:
                edges = np.zeros(len(words) + 1, np.int64)
            edges[end - length + 1] += 1
            edges[end + 1] -= 1
            items |= ids
        if edges is not None:
            hit = edges[:-1].cumsum() > 0
            found |= {"n_hit": int(hit.sum()), "items": sorted(items), "spans": _byte_spans(blanked, hit)}
        return found


def _byte_spans(blanked: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as byte ranges of the original text."""
    inside = np.concatenate([[0], np.frombuffer(blanked, np.uint8) != 0x20, [0]]).astype(np.int8)
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    runs = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    return [{"start": int(starts[a]), "end": int(ends[b - 1])}
            for a, b in zip(np.flatnonzero(runs == 1), np.flatnonzero(runs == -1))]


def benchmark_blocks(benchmark: DataFrame, text: str, item_id: str, block_bytes: int) -> list[list]:
    """The benchmark's items in blocks of a bounded size, one automaton each."""
    blocks, size = [[]], 0
    rows = benchmark.select(F.col(item_id).cast("string").alias("i"), utf8(text).alias("t")).distinct()
    for row in rows.toLocalIterator():
        if size and size + len(row.t) > block_bytes:
            blocks.append([])
            size = 0
        blocks[-1].append((row.i, bytes(row.t)))
        size += len(row.t)
    return blocks


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                            item_id: str = "item_id", window: int = 10, block_bytes: int = 1 << 20) -> DataFrame:
    """Mark the words of each document inside a passage of the benchmark.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one.  Adds ``n_words``, ``n_hit`` (words inside passages), ``items``
    (ids found, as sorted strings) and ``spans`` (byte ranges of the original
    text), replacing columns of those names.  Null texts have no words; items
    without an id mark words but are not listed.  A benchmark of more than
    ``block_bytes`` is scanned for in several passes with an automaton each, so
    tasks hold a bounded one.
    """
    out = docs
    for n, block in enumerate(benchmark_blocks(benchmark, item_text, item_id, block_bytes)):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        @arrow_udf("struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>>")
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scanner = PassageScanner(shared.value, window)
            kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                              ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
            for batch in batches:
                yield pa.array([scanner.scan(t.as_py()) for t in batch], kind)

        if n == 0:
            out = with_struct(out, scan(utf8(text)), FIELDS)
        else:
            out = _merged(out, scan(utf8(text)), text)
    return out


def _merged(found: DataFrame, more, text: str) -> DataFrame:
    """Join what another automaton found to what is known of each document."""
    @arrow_udf("struct<n_hit:long,spans:array<struct<start:long,end:long>>>")
    def union(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = []
        for t, a, b in zip(texts, first, second):
            blanked = normalised(t.as_py())
            inside = np.concatenate([[0], np.frombuffer(blanked, np.uint8) != 0x20]).astype(np.int8)
            starts = np.flatnonzero(np.diff(inside) == 1)
            hit = np.zeros(len(starts), bool)
            for span in [*a.as_py(), *b.as_py()]:
                hit[np.searchsorted(starts, span["start"]):np.searchsorted(starts, span["end"])] = True
            rows.append({"n_hit": int(hit.sum()), "spans": _byte_spans(blanked, hit)})
        return pa.array(rows, pa.struct([("n_hit", pa.int64()), ("spans", pa.list_(
            pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return (found.withColumn("__more", more)
            .withColumn("__union", union(utf8(text), F.col("spans"), F.col("__more.spans")))
            .withColumns({"n_hit": F.col("__union.n_hit"), "spans": F.col("__union.spans"),
                          "items": F.array_sort(F.array_union("items", "__more.items"))})
            .drop("__more", "__union"))
