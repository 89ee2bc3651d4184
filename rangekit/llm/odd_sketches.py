"""Near copies by MinHash, checked with odd sketches before whole texts are compared.

A text's set of word shingles gives a few hundred MinHash samples.  Groups of
samples (bands) are keys under which similar texts meet.  The samples are also
folded into a parity bitmap: samples that two texts share cancel out in the
exclusive or of their bitmaps, so its population count tells how many differ, most
exactly for texts that are nearly alike.  Only pairs that may reach the wanted
similarity by this count are compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .components import connected_components
from .text import stored, utf8, words_of

BANDS, BAND_SAMPLES = 63, 8  # two texts at a similarity of 0.8 share no band once in 100,000 times
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 1024
BLOCK = 4096  # sketches of one band that a task compares with each other
COMPARED = 512  # full sets of one group that a task compares with as many others
_random = np.random.default_rng(5)
MASKS, FACTORS, PLACES = (_random.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1) for _ in range(3))
MIXERS = _random.integers(0, 1 << 63, (BANDS, BAND_SAMPLES), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; fewer words make one shingle, no words none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(words) - n + 1))


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of many hash functions."""
    low = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(least, ((low[at:at + 256, None] ^ MASKS) * FACTORS).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap of the places that an odd number of samples fall on."""
    places = ((samples ^ PLACES) * FACTORS[::-1]) >> np.uint32(32 - int(math.log2(SKETCH_BITS)))
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS) & 1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band, equal for texts that share all of its samples."""
    keys = (samples.reshape(BANDS, BAND_SAMPLES).astype(np.uint64) * MIXERS).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=np.uint64)


def differing_bits(similarity: float) -> float:
    """Bits that differ on average between the sketches of sets with this similarity."""
    toggles = 2 * SAMPLES * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** toggles)


def most_bits(similarity: float) -> int:
    """Sets of at least this similarity differ in more bits less than once in a million times."""
    slope = SKETCH_BITS / 2 - differing_bits(similarity)
    by_samples = 4 / SKETCH_BITS * slope * math.sqrt(SAMPLES * similarity * (1 - similarity))
    by_places = math.sqrt(SKETCH_BITS / 4 * (1 - (2 * slope / SKETCH_BITS) ** 2))
    return math.ceil(differing_bits(similarity) + 4.8 * math.hypot(by_samples, by_places))


def sketched(docs: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """The rows with ``n`` (size of their set), ``same`` (equal for equal sets), ``bands`` and ``sketch``."""
    @arrow_udf("struct<n: long, same: binary, bands: array<long>, sketch: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, same, bands, sketches = [], [], [], []
        for one in texts:
            shingles = shingle_set(one.as_py(), shingle_words)
            sizes.append(len(shingles))
            samples = min_samples(shingles)
            same.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(band_keys(samples) if len(shingles) else np.empty(0, np.uint64))
            sketches.append(odd_sketch(samples).tobytes())
        offsets = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint64), *bands])
                                                                    .view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), keys,
                                           pa.array(sketches, pa.binary())], ["n", "same", "bands", "sketch"])

    return docs.select("*", sketch(utf8(text)).alias("__s")).select(*docs.columns, "__s.*")


def likely(label: np.ndarray, sketch: np.ndarray, asks: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts that ask, with texts of other labels whose sketches differ in at most ``bits``: (row, other, distance)."""
    asking = np.flatnonzero(asks)
    for at in range(0, len(asking), 64):
        rows = asking[at:at + 64]
        distance = np.zeros((len(rows), len(sketch)), np.int64)
        for word in range(sketch.shape[1]):
            distance += np.bitwise_count(sketch[rows, word, None] ^ sketch[None, :, word])
        row, other = np.nonzero((distance <= bits) & (label[rows, None] != label))
        yield rows[row], other, distance[row, other]


def closest(ids: np.ndarray, label: np.ndarray, sketch: np.ndarray, asks: np.ndarray, bits: int) -> np.ndarray:
    """A likely partner of each text that asks: (id, partner, distance).

    It is the one with the closest sketch.  Partners within half of ``bits`` count as equally
    close, at distance zero, and the smallest id is taken: copies then meet in few hubs, not in chains.
    """
    out = [np.empty((3, 0), np.int64)]
    for row, other, distance in likely(label, sketch, asks, bits):
        distance = np.where(2 * distance <= bits, 0, distance)
        order = np.lexsort((ids[other], distance, row))
        first = order[np.unique(row[order], return_index=True)[1]]
        out.append(np.array([ids[row[first]], ids[other[first]], distance[first]]))
    return np.concatenate(out, axis=1)


def likely_groups(ids: np.ndarray, label: np.ndarray, sketch: np.ndarray, asks: np.ndarray, bits: int) -> np.ndarray:
    """The labels among the likely partners of each text that asks: (id, label, smallest distance)."""
    out = [np.empty((3, 0), np.int64)]
    for row, other, distance in likely(label, sketch, asks, bits):
        order = np.lexsort((distance, label[other], row))
        found = np.array([ids[row], label[other], distance])[:, order]
        out.append(found[:, np.unique(found[:2], axis=1, return_index=True)[1]])
    return np.concatenate(out, axis=1)


def by_band(batches: Iterator[pa.RecordBatch], find, bits: int) -> Iterator[pa.RecordBatch]:
    """Apply ``find`` to every group of rows sorted by (key, block)."""
    held: list[pa.RecordBatch] = []

    def found(group: pa.Table) -> pa.RecordBatch:
        ids, label, asks = (group.column(c).to_numpy() for c in ("c", "label", "asks"))
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        return pa.RecordBatch.from_arrays(list(map(pa.array, find(ids, label, sketch, asks, bits))), ["a", "b", "distance"])

    last = None
    for batch in batches:
        keys = np.array([batch.column(c).to_numpy() for c in ("key", "block")], np.int64)
        edges = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if held and tuple(keys[:, start]) != last:
                yield found(pa.Table.from_batches(held))
                held = []
            last = tuple(keys[:, start])
            held.append(batch.slice(start, end - start))
    if held:
        yield found(pa.Table.from_batches(held))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The pairs whose full sets have a similarity of ``percent`` or more."""
    @arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, one = [], None, None
        for a, b in zip(left, right):
            if last is None or a != last:
                last, one = a, shingle_set(a.as_py(), shingle_words)
            other = shingle_set(b.as_py(), shingle_words)
            shared = len(one) + len(other) - len(np.union1d(one, other))
            out.append(100 * shared >= percent * (len(one) + len(other) - shared))
        return pa.array(out, pa.bool_())

    left = texts.select(F.col("c").alias("a"), F.col("t").alias("left"))
    right = texts.select(F.col("c").alias("b"), F.col("t").alias("right"))
    return pairs.join(left, "a").join(right, "b").filter(alike("left", "right")).select("a", "b")


def first_copy(one: np.ndarray, others: list[np.ndarray], percent: int) -> int | None:
    """Place of a set among ``others`` that is similar enough to ``one``."""
    for at in range(0, len(others), 128):
        part = others[at:at + 128]
        flat, sizes = np.concatenate(part), np.array(list(map(len, part)))
        held = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
        shared = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)
        fits = np.flatnonzero(100 * shared >= percent * (len(one) + sizes - shared))
        if len(fits):
            return at + int(fits[0])
    return None


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked by a similarity of ``percent`` or more, also through others.

    Returns a row per document: its id, ``n_shingles`` and ``component_id``, the
    smallest id in its group.  Equal sets are compared once.  First every set is compared in full
    with its closest partner, which joins most copies.  Then each set that still has likely
    partners in another group is compared with that whole group.  Documents without words, null
    texts among them, are linked with nothing.  Rows that repeat an id are documents of
    their own that share its name; groups without any id have none.
    """
    bits = most_bits(percent / 100)
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    prints = stored(sketched(source.withColumn("h", F.xxhash64("text")), "text", shingle_words).drop("text"), "sketches")
    classes = stored(prints.filter("n > 0").dropDuplicates(["same"])
                     .withColumn("c", F.monotonically_increasing_id()), "shingle-sets")
    keys = classes.select("c", F.explode("bands").alias("key"))
    several = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    bands = stored(keys.join(several, "key").join(classes.select("c", "sketch"), "c"), "shared-bands")
    met = bands.select("c").distinct().join(classes.select("c", "id", "h", "sketch"), "c")
    texts = stored(source.join(met, source["id"].eqNullSafe(met["id"]) & (F.xxhash64("text") == met["h"]))
                   .select("c", utf8("text").alias("t"), "sketch").dropDuplicates(["c"]), "met-texts")
    pairs = _closest_partners(bands, bits)
    links = stored(confirmed(pairs, texts, percent, shingle_words), "copies")
    labels = connected_components(links, "a", "b")
    late = stored(_links_to_groups(bands, texts, labels, percent, shingle_words, bits), "late-copies")
    # Late links join whole groups, so only their roots are connected again.
    for end in ("a", "b"):
        late = (late.join(labels, F.col(end) == F.col("node"), "left").withColumn(end, F.coalesce("root", end))
                .select("a", "b"))
    joined = connected_components(late, "a", "b").select(
        F.col("node").alias("old_root"), F.col("root").alias("new_root"))
    grouped = (prints.filter("n > 0").join(classes.select("same", "c"), "same")
               .join(labels, F.col("c") == F.col("node"), "left").withColumn("root", F.coalesce("root", "c"))
               .join(joined, F.col("root") == F.col("old_root"), "left").withColumn("root", F.coalesce("new_root", "root")))
    first = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    alone = prints.filter("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return (grouped.join(first, "root").select("id", "n", "component_id").unionByName(alone)
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), "component_id"))


def _searched(rows: DataFrame, find, bits: int) -> DataFrame:
    return (rows.select("key", "block", "c", "label", "asks", "sketch").repartition("key", "block")
            .sortWithinPartitions("key", "block")
            .mapInArrow(partial(by_band, find=find, bits=bits), "a long, b long, distance long"))


def _closest_partners(bands: DataFrame, bits: int) -> DataFrame:
    """Each set with its closest likely partner over all bands; in a crowded band sets look within a part of it."""
    dealt = F.pmod(F.xxhash64("c"), F.ceil(F.col("size") / BLOCK))
    near = _searched(bands.select("key", dealt.alias("block"), "c", F.col("c").alias("label"), F.lit(True).alias("asks"),
                                  "sketch"), closest, bits)
    best = near.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("m"))
    return best.select(F.least("a", "m.b").alias("a"), F.greatest("a", "m.b").alias("b")).distinct()


def _links_to_groups(bands: DataFrame, texts: DataFrame, labels: DataFrame, percent: int, shingle_words: int,
                     bits: int) -> DataFrame:
    """Links (a, b) between groups: for each set with likely partners in another group, one to that group if there is any.

    In every band that several groups share, all sets outside the largest one look for likely
    partners.  A set and the group it may belong to are then compared on full sets, large groups
    in blocks.
    """
    def grouped(rows: DataFrame) -> DataFrame:
        return (rows.join(labels, F.col("c") == F.col("node"), "left").withColumn("label", F.coalesce("root", "c"))
                .drop("node", "root"))

    rows = grouped(bands)
    mixed = (rows.groupBy("key", "label").agg(F.count(F.lit(1)).alias("members")).groupBy("key")
             .agg(F.max(F.struct("members", "label"))["label"].alias("main"), F.count(F.lit(1)).alias("labels"))
             .filter("labels > 1").select("key", "main"))
    parts = F.ceil(F.col("size") / BLOCK)
    everywhere = F.sequence(F.lit(0).cast("long"), parts - 1)
    rows = (rows.join(mixed, "key").withColumn("asks", F.col("label") != F.col("main"))
            .withColumn("block", F.explode(F.when(F.col("asks"), everywhere).otherwise(F.array(F.pmod(F.xxhash64("c"), parts))))))
    asked = stored(_searched(rows, likely_groups, bits).select(F.col("a").alias("c"), F.col("b").alias("label")).distinct(),
                   "likely-groups")
    members = grouped(texts)
    sizes = (asked.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / COMPARED).alias("askers"))
             .join(members.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / COMPARED).alias("members")), "label"))
    each = lambda n: F.explode(F.sequence(F.lit(1).cast("long"), F.col(n)))
    own = lambda n: F.pmod(F.xxhash64("c"), F.col(n)) + 1
    left = (asked.join(sizes, "label").withColumn("i", own("askers")).withColumn("j", each("members"))
            .join(texts, "c").select("label", "i", "j", "c", "t", "sketch"))
    right = (members.join(sizes, "label").withColumn("j", own("members")).withColumn("i", each("askers"))
             .select("label", "i", "j", "c", "t", "sketch"))

    def compare(askers: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if len(askers) and len(group):
            names = group.column("c").to_numpy()
            sets = [shingle_set(t, shingle_words) for t in group.column("t").to_pylist()]
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint64).reshape(len(sets), -1)
            for c, t, sketch in zip(*(askers.column(n).to_pylist() for n in ("c", "t", "sketch"))):
                distance = np.bitwise_count(sketches ^ np.frombuffer(sketch, np.uint64)).sum(axis=1)
                near = np.argsort(distance, kind="stable")[:int((distance <= bits).sum())]
                hit = first_copy(shingle_set(t, shingle_words), [sets[i] for i in near], percent)
                if hit is not None:
                    found.append((c, int(names[near[hit]])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    keys = ("label", "i", "j")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "a long, b long")
