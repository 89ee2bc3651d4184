"""Texts as two tokenizers cut them, aligned where both cut at the same byte.

Both token sequences become rising lists of byte ends.  The shorter list is walked
and each end searched in the longer one by galloping: steps that double, then a
binary search.  Ends found in both lists cut the text into groups of tokens that cover
the same bytes; the ranks in between say which tokens overlap.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text import stored

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# The pattern that byte-level BPE vocabularies of this kind split texts with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHIFT = 32  # a pair of ids is kept as one long, the first id in its upper half


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache
def byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Encoder and token bytes of a byte-level BPE vocabulary, whose ids follow the order of its merges.

    Special tokens are left out, so their strings are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    special = {t["content"] for t in held.get("added_tokens", [])}
    alphabet = byte_alphabet()
    tokens = {bytes(map(alphabet.__getitem__, entry)): i
              for entry, i in held["model"]["vocab"].items() if entry not in special}
    names = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        names[i] = token
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}), names


@lru_cache
def pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Processor and token bytes of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]
    return model, names


def galloped_ranks(shorter: list[int], longer: list[int]) -> list[int]:
    """For each of the rising ends in ``shorter``, how many ends of ``longer`` are smaller.

    Both lists end alike, so every end has a place.
    """
    ranks, at, size = [], 0, len(longer)
    for end in shorter:
        low, step = at, 1
        while at < size and longer[at] < end:
            low, at, step = at + 1, at + step, 2 * step
        if at > low:
            at = bisect_left(longer, end, low, min(at, size))
        ranks.append(at)
    return ranks


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions (a, b) of all tokens with common bytes, and the positions in a and b after which a group ends."""
    swap = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swap else (ends_a, ends_b)
    last = np.array(galloped_ranks(shorter.tolist(), longer.tolist()), np.int64)
    common = np.flatnonzero(longer[last] == shorter)
    first = np.zeros(len(last), np.int64)
    first[1:] = last[:-1]
    first[common[common < len(last) - 1] + 1] += 1  # a token after a common end starts with a new partner
    counts = last - first + 1
    own = np.repeat(np.arange(len(shorter)), counts)
    other = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return (other, own, last[common], common) if swap else (own, other, common, last[common])


def written_groups(a: list[int], b: list[int], cuts_a: np.ndarray, cuts_b: np.ndarray, names: list[str]) -> str:
    """Groups as ``a1,a2|b1;a3|b2``: ids of one side, then of the other."""
    a, b = [names[i] for i in a], [names[i] for i in b]
    out, i, j = [], 0, 0
    for x, y in zip((cuts_a + 1).tolist(), (cuts_b + 1).tolist()):
        out.append((a[i] if x == i + 1 else ",".join(a[i:x])) + "|" + (b[j] if y == j + 1 else ",".join(b[j:y])))
        i, j = x, y
    return ";".join(out)


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text") -> DataFrame:
    """Add to each document its tokens under two public vocabularies, aligned by bytes.

    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (tokens with common bytes), ``groups`` (ids
    as written by ``written_groups``) and the distinct linked ids as ``pairs`` with their
    ``times``.  The byte-level side reads a space and the text; the other adds that space
    itself.  Texts that are null or empty, or that a tokenizer does not give back byte for
    byte, have no tokens: zeros and an empty ``groups``.  Columns of these names are replaced.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path_a, path_b = (os.path.join(folder, name) for name in (BYTE_BPE, PIECE_BPE))

    @arrow_udf("struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, "
               "pairs: array<long>, times: array<int>>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (encoder, bytes_a), (model, bytes_b) = byte_level(path_a), pieces(path_b)
        sizes_a, sizes_b = (np.array(list(map(len, names)), np.int64) for names in (bytes_a, bytes_b))
        names = list(map(str, range(max(len(bytes_a), len(bytes_b)))))
        for batch in batches:
            numbers, groups = np.zeros((4, len(batch)), np.int64), [""] * len(batch)
            pairs, times = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            sizes = np.zeros(len(batch) + 1, np.int32)
            for row, one in enumerate(batch):
                value = one.as_py()
                if not value:
                    continue
                whole = (" " + value).encode()
                a, b = encoder.encode_ordinary(" " + value), model.encode(value)
                if b"".join(map(bytes_a.__getitem__, a)) != whole or b"".join(map(bytes_b.__getitem__, b)) != whole:
                    continue
                ids_a, ids_b = np.array(a), np.array(b)
                own, other, cuts_a, cuts_b = overlaps(sizes_a[ids_a].cumsum(), sizes_b[ids_b].cumsum())
                linked, counts = np.unique(ids_a[own] << SHIFT | ids_b[other], return_counts=True)
                numbers[:, row] = len(a), len(b), len(cuts_a), len(own)
                groups[row] = written_groups(a, b, cuts_a, cuts_b, names)
                pairs.append(linked)
                times.append(counts.astype(np.int32))
                sizes[row + 1] = len(linked)
            offsets = pa.array(np.cumsum(sizes, dtype=np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v))) for v in (pairs, times)]
            yield pa.StructArray.from_arrays([*map(pa.array, numbers), pa.array(groups, pa.string()), *lists],
                                             ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    added = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    return (docs.withColumn("__aligned", aligned(text))
            .select(*[c for c in docs.columns if c not in added], "__aligned.*"))


def score_links(aligned: DataFrame, table_pairs: int = 4_000_000) -> DataFrame:
    """Add to each document how usual its links are in the whole collection.

    ``aligned`` is a stored table with ``pairs`` and ``times``.  A pair counts in how many
    documents it is linked.  Adds ``n_best``, the links whose count no other partner of the
    first id exceeds, and ``count_sum``, the counts of all links added up.  The table of counts
    reaches the tasks in parts of about ``table_pairs`` pairs, and the result is written after each part.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy(F.shiftright("pair", SHIFT).alias("a")).agg(F.max("count").alias("most"))
    rated = (counts.join(highest, F.shiftright("pair", SHIFT) == F.col("a"))
             .select("pair", "count", (F.col("count") == F.col("most")).alias("best")))
    parts = max(1, -(-counts.count() // table_pairs))
    zero = F.lit(0).cast("long")
    out = aligned.withColumns({"n_best": zero, "count_sum": zero})
    for part in range(parts):
        if part:
            out = stored(out, "link-scores")
        table = rated.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow()
        found = _lookup(table)("pairs", "times")
        out = (out.withColumn("__found", found)
               .withColumns({c: F.col(c) + F.col(f"__found.{c}") for c in ("n_best", "count_sum")}).drop("__found"))
    return out


def _lookup(table: pa.Table):
    """Column function that adds up counts and best links over the pairs of a table."""
    pair, count, best = (table.column(c).to_numpy() for c in ("pair", "count", "best"))
    order = np.argsort(pair)
    pair, count, best = pair[order], count[order], best[order]

    @arrow_udf("struct<n_best: long, count_sum: long>")
    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        wanted, often = (c.flatten().to_numpy().astype(np.int64) for c in (pairs, times))
        sizes = pairs.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        at = np.minimum(np.searchsorted(pair, wanted), max(len(pair) - 1, 0))
        often = np.where(pair[at] == wanted, often, 0) if len(pair) else often * 0
        ends = np.cumsum(sizes)

        def per_row(values: np.ndarray) -> pa.Array:
            total = np.concatenate([[0], np.cumsum(values)])
            return pa.array(total[ends] - total[ends - sizes])

        held = (best[at], count[at]) if len(pair) else (often, often)
        return pa.StructArray.from_arrays([per_row(often * h) for h in held], ["n_best", "count_sum"])

    return look_up
