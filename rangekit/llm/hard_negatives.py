"""Hard negatives: rows of another label that score just below an anchor's positives.

Anchors are compared with the whole table in blocks of a bounded number.  A
first pass finds every anchor's positives, which set the score windows; a second
one keeps what can be among the first negatives of a window.  These rows are
shuffled under packed keys of anchor, falling score and id, so that each anchor's
rows arrive in order, and a single walk over them opens a window at every positive
and hands out the negatives inside it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import stored

HALF = 1 << 63
PRODUCTS = 1 << 21  # scores that a task holds at a time


def pack(anchor: int, score: int, row: int) -> bytes:
    """A key whose byte order is anchor, highest score, smallest id."""
    return struct.pack(">QQQ", anchor, HALF - 1 - score, row + HALF)


def unpack(key: bytes) -> tuple[int, int, int]:
    anchor, score, row = struct.unpack(">QQQ", key)
    return anchor, HALF - 1 - score, row - HALF


def least_score(positive: int, percent: int) -> int:
    """The smallest whole score that is at least ``percent`` of the positive's."""
    return -(-percent * positive // 100)


def scaled(vectors: pa.Array | pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down; short vectors are filled with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    with np.errstate(over="ignore"):
        out[np.repeat(np.arange(len(sizes)), sizes), at] = np.nan_to_num(np.floor(values * scale))
    return out


def inner_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond a long end at its limits."""
    width = min(rows.shape[1], anchors.shape[1])
    rows, anchors = rows[:, :width], anchors[:, :width]
    if np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * max(width, 1) < 2.0 ** 53:
        return (rows @ anchors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(rows) @ whole(anchors).T, -HALF, HALF - 1).astype(np.int64)


def first_of_each(group: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> np.ndarray:
    """Positions of each group's ``most`` highest scores, ties to smaller ids; equal entries count once."""
    order = np.lexsort((row, ~score, group))
    g, s, r = group[order], score[order], row[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (g[1:] != g[:-1]) | (s[1:] != s[:-1]) | (r[1:] != r[:-1])
    order, g = order[fresh], g[fresh]
    return order[np.arange(len(g)) - np.searchsorted(g, g) < most]


class Best:
    """The first entries of every group among all that were offered."""

    def __init__(self, groups: int, most: int):
        self.most = most
        self.least = np.full(groups, -HALF, np.int64)  # a group that is full takes nothing below its last entry
        self.kept = np.zeros((3, 0), np.int64)

    def offer(self, group: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        all_rows = np.concatenate([self.kept, np.array([group, score, row], np.int64)], axis=1)
        self.kept = all_rows[:, first_of_each(*all_rows, self.most)]
        full = np.flatnonzero(np.bincount(self.kept[0], minlength=len(self.least)) == self.most)
        last = np.searchsorted(self.kept[0], full, side="right") - 1
        self.least[full] = self.kept[1, last]


def scored_chunks(batches: Iterator[pa.RecordBatch], anchors: np.ndarray,
                  scale: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scores against every anchor, a bounded number of rows at a time."""
    step = max(1, PRODUCTS // max(1, len(anchors)))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            yield ids, labels, inner_products(scaled(part.column(2), anchors.shape[1], scale), anchors)


def negatives_in_windows(rows: Iterator[tuple[bytes, tuple]], most: int, percent: int) -> Iterator[tuple]:
    """Walk over sorted keys; each positive opens a window that takes the next ``most`` negatives in reach.

    Only open windows and the negatives tied with the current score are held.
    """
    current = level = None
    for key, (positive, anchor_id) in rows:
        number, score, row = unpack(key)
        if number != current:
            current, level, windows = number, None, []
        if score != level:
            level, tied = score, []
            windows = [w for w in windows if w[2] <= score and w[3] < most]
        if positive:
            windows.append([row, score, least_score(score, percent), 0])
            takers, given = windows[-1:], tied if windows[-1][2] <= score else []
        else:
            if len(tied) < most:
                tied.append(row)
            takers, given = windows, [row]
        for window in takers:
            for negative in given:
                if window[3] < most:
                    window[3] += 1
                    yield anchor_id, window[0], window[3], negative, window[1], score


def _usable(table: DataFrame, vec_id: str, label: str, vector: str) -> DataFrame:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    return rows.dropna().filter(~F.exists("v", bad))


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: float = 256.0, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
                        block_anchors: int = 4096) -> DataFrame:
    """Negatives that score between ``percent`` of a positive's score and that score, for each anchor's positives.

    ``is_anchor`` is a condition on ``id``.  Scores are inner products of the
    components times ``scale``, rounded down.  An anchor's positives are its first other
    rows of the same label; order is by falling score, then id.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part.  Equal rows count once; rows that share an id but differ are rows
    of their own, though never each other's positives.  Short vectors compare as if filled
    with zeros.  Anchors without positives, and empty tables, give no rows.
    """
    rows = _usable(table, vec_id, label, vector)
    anchors = stored(rows.filter(is_anchor).distinct().withColumn("number", F.monotonically_increasing_id()), "anchors")
    blocks = -(-anchors.count() // block_anchors)
    found = None
    for block in range(blocks):
        part = anchors.filter(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).toArrow()
        mined = stored(_mine_block(rows, part, positives, negatives, percent, scale), "negatives")
        found = mined if found is None else found.unionByName(mined)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    spark = table.sparkSession
    if found is None:
        return spark.createDataFrame([], schema)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), found.rdd.getNumPartitions())
    ordered = (found.rdd.map(lambda r: (pack(r.number, r.score, r.id), (r.positive, r.anchor_id)))
               .repartitionAndSortWithinPartitions(tasks, lambda key: zlib.crc32(key[:8])))
    return spark.createDataFrame(ordered.mapPartitions(lambda p: negatives_in_windows(p, negatives, percent)), schema)


def _mine_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, percent: int,
                scale: float) -> DataFrame:
    """The positives of some anchors, and every row that can be a first negative of one of their windows."""
    number, anchor_id, anchor_label = (anchors.column(c).to_numpy() for c in ("number", "id", "label"))
    matrix = scaled(anchors.column("v"), 0, scale)

    def first_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(matrix), positives)
        for ids, labels, scores in scored_chunks(batches, matrix, scale):
            fits = (scores >= best.least) & (labels[:, None] == anchor_label) & (ids[:, None] != anchor_id)
            row, anchor = np.nonzero(fits)
            best.offer(anchor, scores[row, anchor], ids[row])
        yield pa.RecordBatch.from_arrays(list(map(pa.array, best.kept)), ["anchor", "score", "id"])

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    close = (rows.mapInArrow(first_positives, "anchor long, score long, id long").distinct()
             .withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < positives)).toArrow()
    at, place, score = (close.column(c).to_numpy() for c in ("anchor", "place", "score"))
    upper = np.full((positives, len(matrix)), -HALF, np.int64)
    lower = np.full((positives, len(matrix)), HALF - 1, np.int64)  # no score fits a window that is not set
    upper[place, at] = score
    lower[place, at] = [min(least_score(int(s), percent), HALF - 1) for s in score]

    def first_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [Best(len(matrix), negatives) for _ in range(positives)]
        for ids, labels, scores in scored_chunks(batches, matrix, scale):
            other = labels[:, None] != anchor_label
            for window, high, low in zip(windows, upper, lower):
                row, anchor = np.nonzero(other & (scores <= high) & (scores >= np.maximum(low, window.least)))
                window.offer(anchor, scores[row, anchor], ids[row])
        kept = np.unique(np.concatenate([w.kept for w in windows], axis=1), axis=1)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, kept)), ["anchor", "score", "id"])

    near = rows.mapInArrow(first_negatives, "anchor long, score long, id long").withColumn("positive", F.lit(False))
    spark = rows.sparkSession
    chosen = spark.createDataFrame(close.select(["anchor", "score", "id"])).withColumn("positive", F.lit(True))
    names = spark.createDataFrame(pa.table({"anchor": np.arange(len(matrix)), "number": number, "anchor_id": anchor_id}))
    return (near.unionByName(chosen).join(F.broadcast(names), "anchor")
            .select("number", "anchor_id", "id", "score", "positive"))
