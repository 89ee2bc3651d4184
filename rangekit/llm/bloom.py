"""Blocked Bloom filters over columns of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and masks of each hash: one bit in every word of its block."""
    block = (hashes >> np.uint64(40)) % np.uint64(blocks)
    shifts = np.arange(WORDS_PER_BLOCK, dtype=np.uint64)
    # Odd multipliers draw a bit for each word from the low half of the hash.
    draws = (hashes[:, None] & np.uint64(0xFFFFFFFF)) * (shifts * np.uint64(2654435761 * 2) + np.uint64(40503))
    masks = np.uint64(1) << ((draws >> np.uint64(26)) & np.uint64(63))
    return block[:, None] * np.uint64(WORDS_PER_BLOCK) + shifts, masks


def build_filter(keys: DataFrame, max_bytes: int = 16 << 20) -> np.ndarray:
    """Blocked Bloom filter over a column of hashes, of at most ``max_bytes``.

    Each task fills words for its keys and Spark ORs them together, so only the
    filter itself reaches the driver.
    """
    n = keys.count()
    words = min(max_bytes // 8, max(WORDS_PER_BLOCK, n * BITS_PER_KEY // 64))
    blocks = -(-words // WORDS_PER_BLOCK)

    def fill(batches):
        for batch in batches:
            at, masks = _bits(batch.column(0).to_numpy().astype(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(at.ravel().astype(np.int64)),
                                              pa.array(masks.ravel().view(np.int64))], ["word", "mask"])

    filled = keys.mapInArrow(fill, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    out = np.zeros(blocks * WORDS_PER_BLOCK, np.int64)
    out[filled.column("word").to_numpy()] = filled.column("mask").to_numpy()
    return out.view(np.uint64)


def may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a hash may be in the filter; false is certain."""
    at, masks = _bits(hashes, len(bloom) // WORDS_PER_BLOCK)
    return ((bloom[at.astype(np.int64)] & masks) == masks).all(axis=1)
