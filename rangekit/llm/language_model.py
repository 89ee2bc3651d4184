"""Texts scored by a hierarchical Pitman-Yor language model.

The words that follow a word sit in that word's restaurant; every table there sends
one customer to the parent restaurant of single words, which all contexts share.
Seatings are sampled by Gibbs sweeps over all word pairs seen more than once, and a
text's score comes from the predictive probabilities averaged over the samples.

Texts are numbered by a word list for each block of them.  Word pairs are dealt to
buckets, where all blocks' counts of a pair meet; a block sends each different pair
once, and gets an answer in the order in which it sent them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count, cycle

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rangekit.session import scratch_path

from .text import utf8, words_of

BREAK = 0  # stands for the end of a text, and as a context for its start, among word hashes
STRENGTH = 1.0
BLOCK_TOKENS = 4_000_000
BUCKET_TOKENS = 2_000_000
STATE = ("bucket long, once long, twice long, words array<long>, by_word array<long>, by_context array<long>, "
         "u binary, w binary, c binary, t binary, s binary")


def draw_tables(customers: np.ndarray, parent: np.ndarray, others: np.ndarray, discount: float,
                rng: np.random.Generator, tries: int = 4) -> np.ndarray:
    """Sample how many tables the customers of each dish take, given the rest of its restaurant.

    ``parent`` is the dish's probability in the parent restaurant, ``others`` the tables
    of other dishes.  Customers are seated one after another, large crowds in
    blocks of a 32nd of those seated; one of ``tries`` seatings is then taken by its weight.
    """
    n = len(customers)
    tables, weight = np.ones((tries, n)), np.zeros((tries, n))
    seated, rows = 1, np.flatnonzero(customers > 1)
    while len(rows):
        block = np.minimum(max(1, seated // 32), customers[rows] - seated)
        t = tables[:, rows]
        fresh = (STRENGTH + discount * (others[rows] + t)) * parent[rows]
        total = fresh + np.maximum(seated - discount * t, 1e-9)
        tables[:, rows] = t + rng.binomial(np.broadcast_to(block, t.shape), fresh / total)
        weight[:, rows] += block * np.log(total)
        seated += max(1, seated // 32)
        rows = rows[customers[rows] > seated]
    taken = (weight + rng.gumbel(size=weight.shape)).argmax(axis=0)
    return tables[taken, np.arange(n)].astype(np.int64)


def seated(customers: Column, parent: Column, others: Column, discount: float, seed: int) -> Column:
    """``draw_tables`` as a column."""
    @arrow_udf("long")
    def draw(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            c, p, o = (column.to_numpy(zero_copy_only=False) for column in batch)
            # Equal batches draw alike, so that a repeated task gives the same tables.
            rng = np.random.default_rng([seed, xxhash.xxh64_intdigest(c.tobytes() + p.tobytes())])
            yield pa.array(draw_tables(c, p, o, discount, rng))

    return draw(customers.cast("long"), parent.cast("double"), others.cast("long"))


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with their first bytes together, then their second ones and so on."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: pa.Scalar) -> np.ndarray:
    by_byte = np.frombuffer(zstandard.decompress(data.as_py()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(by_byte.T).view(np.int64).ravel()


def joined(column: pa.ChunkedArray) -> np.ndarray:
    """The numbers of all rows, one row after another."""
    return np.concatenate([np.empty(0, np.int64), *map(unpacked, column)])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each different key, and for every key its place among these."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    which = np.empty(len(keys), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], which


def number_texts(docs: DataFrame) -> DataFrame:
    """Blocks of the texts in (doc, train, text): each has its texts' ids and sizes, its words' hashes
    with their counts in training texts, and all tokens as places in that word list."""
    def block(number: int, rows: list[pa.RecordBatch], texts: list[np.ndarray], known: dict[bytes, int]) -> pa.RecordBatch:
        held = pa.Table.from_batches(rows).combine_chunks()
        sizes, tokens = np.array([*map(len, texts)]), np.concatenate(texts)
        usual = np.argsort(-np.bincount(tokens), kind="stable")  # frequent words get small numbers
        place = np.empty_like(usual)
        place[usual] = np.arange(len(usual))
        tokens = place[tokens]
        hashes = np.array([BREAK, *(xxhash.xxh64_intdigest(word) - (1 << 63) for word in known)], np.int64)[usual]
        learned = np.repeat(held["train"].to_numpy(), sizes)
        ids = pa.StructArray.from_arrays([held["doc"].combine_chunks(), held["train"].combine_chunks(), pa.array(sizes)],
                                         ["doc", "train", "n_tokens"])
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), one(ids), one(pa.array(hashes)),
             one(pa.array(np.bincount(tokens[learned], minlength=len(hashes)))), pa.array([packed(tokens)], pa.binary())],
            ["block", "docs", "words", "counts", "tokens"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 33)
        rows, texts, known, size = [], [], defaultdict(count(1).__next__), 0
        for batch in batches:
            begun = 0
            for i, text in enumerate(batch["text"], 1):
                texts.append(np.array([*map(known.__getitem__, words_of(text.as_py())), 0], np.int32))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS or i == len(batch):
                    rows.append(batch.select(["doc", "train"]).slice(begun, i - begun))
                    begun = i
                if size >= BLOCK_TOKENS:
                    yield block(next(numbers), rows, texts, known)
                    rows, texts, known, size = [], [], defaultdict(count(1).__next__), 0
        if texts:
            yield block(next(numbers), rows, texts, known)

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(number, f"block long, docs array<struct<doc:{kind},train:boolean,n_tokens:long>>, "
                                   "words array<long>, counts array<long>, tokens binary")


def pair_keys(u: np.ndarray, w: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of word hashes."""
    return u.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ w.view(np.uint64)


class Pairs:
    """The different word pairs of a block in the order of their buckets; ``which`` has each token's pair."""

    def __init__(self, row: dict[str, pa.Scalar], buckets: int):
        self.words, tokens = row["words"].values.to_numpy(), unpacked(row["tokens"]).astype(np.int32)
        docs = row["docs"].values
        self.sizes, train = docs.field("n_tokens").to_numpy(), docs.field("train").to_numpy(zero_copy_only=False)
        # Every text ends with a break, which also stands before the next one.
        before = np.roll(tokens, 1)
        first, which = distinct(before.astype(np.int64) << 32 | tokens)
        u, w = before[first], tokens[first]
        bucket = (pair_keys(self.words[u], self.words[w]) >> np.uint64(32)) % np.uint64(buckets)
        bucket = bucket.astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.u, self.w, self.bucket, self.which = u[order], w[order], bucket[order], place[which]
        self.c = np.bincount(self.which[np.repeat(train, self.sizes)], minlength=len(order))


def deal_pairs(blocks: DataFrame, buckets: int) -> DataFrame:
    """A row for each block and bucket with the block's pairs there and their counts in training texts."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                p = Pairs({name: batch[name][i] for name in ("words", "docs", "tokens")}, buckets)
                there, starts = np.unique(p.bucket, return_index=True)
                parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(p.bucket)])]
                columns = [[packed(values[part]) for part in parts] for values in (p.words[p.u], p.words[p.w], p.c)]
                block = pa.array([batch["block"][i].as_py()] * len(there))
                yield pa.RecordBatch.from_arrays([block, pa.array(there.astype(np.int64)), *(pa.array(x, pa.binary()) for x in columns)], ["block", "bucket", *"uwc"])

    return blocks.select("block", "words", "docs", "tokens").mapInArrow(
        pairs, "block long, bucket long, u binary, w binary, c binary")


def state_of(bucket: int, once: int, twice: int, words: np.ndarray, u: np.ndarray, w: np.ndarray, c: np.ndarray,
             t: np.ndarray, s: np.ndarray) -> pa.Table:
    """A bucket's repeated pairs as places in its word list, with customers, tables and the samples' tables.

    ``by_word`` and ``by_context`` count the customers who share a table with an earlier one.
    """
    shared = [np.bincount(place, c - t, len(words)).astype(np.int64) for place in (w, u)]
    lists = zip(("words", "by_word", "by_context"), (words, *shared))
    return pa.table({"bucket": [bucket], "once": [once], "twice": [twice],
                     **{name: pa.array([x], pa.list_(pa.int64())) for name, x in lists},
                     **{name: pa.array([packed(x)], pa.binary()) for name, x in zip("uwcts", (u, w, c, t, s))}})


def first_seating(dealt: pa.Table) -> pa.Table:
    """Count a bucket's pairs over all blocks; the customers of each sit at one table.

    ``places`` has each block's pairs in its order: 0 for those that training texts
    lack, 1 for those they have once, and from 2 on the places of repeated pairs.
    """
    u, w, c = (joined(dealt[name]) for name in "uwc")
    first, which = distinct(pair_keys(u, w))
    sizes = [len(unpacked(x)) for x in dealt["c"]]
    c = np.bincount(which, c).astype(np.int64)
    often, place = first[c > 1], np.minimum(c, 1)
    place[c > 1] = np.arange(2, 2 + len(often))
    words, at = np.unique(np.concatenate([u[often], w[often]]), return_inverse=True)
    n = len(often)
    state = state_of(dealt["bucket"][0].as_py(), int((c == 1).sum()), int((c == 2).sum()), words, at[:n], at[n:],
                     c[c > 1], np.ones(n, np.int64), np.zeros(n, np.int64))
    places = [{"block": block.as_py(), "place": packed(x)}
              for block, x in zip(dealt["block"], np.split(place[which], np.cumsum(sizes)[:-1]))]
    kind = pa.list_(pa.struct({"block": pa.int64(), "place": pa.binary()}))
    return state.append_column("places", pa.array([places], kind))


def next_seating(state: pa.Table, nodes: pa.Table, discount: float, seed: int, sample: bool) -> pa.Table:
    """Draw the tables of a bucket's pairs anew, given the parent restaurant and the other tables of each context."""
    row = {name: state[name][0] for name in state.column_names}
    u, w, c, t, s = (unpacked(row[name]) for name in "uwcts")
    order = np.argsort(nodes["h"].to_numpy())  # the word list is sorted
    p, own = nodes["p"].to_numpy()[order], nodes["own_tables"].to_numpy()[order]
    bucket = row["bucket"].as_py()
    t = draw_tables(c, p[w], own[u] - t, discount, np.random.default_rng([seed, bucket]))
    return state_of(bucket, row["once"].as_py(), row["twice"].as_py(), row["words"].values.to_numpy(), u, w, c, t,
                    s + t if sample else s)


def answer(places: pa.Table, state: pa.Table, samples: int) -> pa.Table:
    """For each block, the customers of the pairs it sent, and their tables in all samples together."""
    found = {"c": np.append([0, 1], unpacked(state["c"][0])), "s": np.append([0, samples], unpacked(state["s"][0]))}
    return pa.table({"block": places["block"], "bucket": places["to"],
                     **{name: pa.array([packed(values[unpacked(x)]) for x in places["place"]], pa.binary())
                        for name, values in found.items()}})


def parent_chance(tables: Column | np.ndarray, top: Column | np.ndarray, discount: float, customers: int,
                  rest: float) -> Column | np.ndarray:
    """Chance of a word in the parent restaurant, where its ``tables`` are customers at ``top`` tables."""
    return (tables - discount * top) / (STRENGTH + customers) + rest


def score_block(block: pa.Table, found: pa.Table, buckets: int, parents: list[partial], discount: float, total: int,
                n_words: int) -> pa.Table:
    """Score the texts of a block from what was found about its words and pairs."""
    row = {name: block[name][0] for name in block.column_names}
    pairs = Pairs(row, buckets)
    answers = found.filter(found["bucket"].is_valid()).sort_by("bucket")
    nodes = found.filter(found["h"].is_valid())
    order = np.argsort(nodes["h"].to_numpy())
    at = order[np.searchsorted(nodes["h"].to_numpy(), pairs.words, sorter=order)]
    value = lambda name: nodes[name].to_numpy()[at]
    seen, samples = value("count"), len(parents)
    passed = sum(parent(value(f"tables{i}"), value(f"top{i}"))[pairs.w] * (STRENGTH + discount * value(f"own{i}"))[pairs.u]
                 for i, parent in enumerate(parents)) / samples
    chance = (joined(answers["c"]) - discount * joined(answers["s"]) / samples + passed) / (STRENGTH + seen[pairs.u])
    base = np.log10((seen + 0.5) / (total + 0.5 * (n_words + 1)))
    starts = np.cumsum(pairs.sizes) - pairs.sizes
    by_text = lambda values: np.add.reduceat(values[pairs.which], starts)
    docs = row["docs"].values
    return pa.table({"doc": docs.field("doc"), "train": docs.field("train"), "n_tokens": pairs.sizes,
                     "n_known": by_text((seen > 0).astype(np.int64)[pairs.w]), "base_score": by_text(base[pairs.w]),
                     "score": by_text(np.log10(chance))})


def _discount(once: int | None, twice: int | None) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def _kept(df: DataFrame, path: str) -> DataFrame:
    """Rows stored for later steps; the shuffle files that led to them go at once, not at some later time."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.set(key, before)
    return df.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", warm_up: int = 1,
                samples: int = 2, seed: int = 11) -> DataFrame:
    """Score every text by a model of those where ``train`` holds.

    Returns a row per document: the id, ``train``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score`` (single
    words with half a count added) and ``score``, both log10 probabilities.  Null texts are
    empty; rows that repeat an id are scored one by one.  Without training texts every
    token has the same probability.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), F.coalesce(train, F.lit(False)).alias("train"), utf8(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    path = partial(scratch_path, docs.sparkSession)
    blocks = _kept(number_texts(rows), path("numbered-texts"))
    words = _kept(blocks.select(F.inline(F.arrays_zip("words", "counts")).alias("h", "count"))
                  .groupBy("h").agg(F.sum("count").alias("count")), path("words"))
    total, n_words, single = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0),
                                       F.count_if(F.col("count") == 1)).first()
    n_tokens = blocks.select(F.sum(F.aggregate("docs", F.lit(0).cast("long"), lambda a, x: a + x.n_tokens))).first()[0]
    buckets = 1 + (n_tokens or 0) // BUCKET_TOKENS
    first = _kept(deal_pairs(blocks, buckets).groupBy("bucket").applyInArrow(
        first_seating, f"{STATE}, places array<struct<block:long,place:binary>>"), pairs_path := path("pairs"))
    state = first.drop("places")
    discount = _discount(*state.agg(F.sum("once"), F.sum("twice")).first())
    uniform = 1.0 / (n_words + 1)
    # Each state replaces the last but one.
    state_files = [path("seating"), path("seating")]
    node_paths, state_paths = cycle([path("restaurants"), path("restaurants")]), cycle(state_files)

    def with_tables(nodes: DataFrame, state: DataFrame) -> DataFrame:
        """Tables that serve each word in all contexts, and those in its own restaurant."""
        shared = (state.select(F.inline(F.arrays_zip("words", "by_word", "by_context")).alias("h", "as_word", "as_context"))
                  .groupBy("h").agg(F.sum("as_word").alias("as_word"), F.sum("as_context").alias("as_context")))
        return (nodes.join(shared, "h", "left")
                .withColumns({"tables": F.col("count") - F.coalesce("as_word", F.lit(0)),
                              "own_tables": F.col("count") - F.coalesce("as_context", F.lit(0))})
                .drop("as_word", "as_context"))

    # Words that occur once always have one table everywhere, so only the others are followed.
    nodes = _kept(with_tables(words.filter("count > 1").withColumn("top", F.lit(1).cast("long")), state), next(node_paths))
    parents = []
    for sweep in range(warm_up + samples):
        # The parent restaurant first: its customers are the tables of all contexts.
        once, twice, top = nodes.agg(F.count_if(F.col("tables") == 1), F.count_if(F.col("tables") == 2),
                                     F.coalesce(F.sum("top"), F.lit(0))).first()
        upper = _discount(once + single, twice)
        nodes = _kept(nodes.withColumn("top", seated(F.col("tables"), F.lit(uniform), F.lit(top + single) - F.col("top"),
                                                     upper, seed + 2 * sweep)), next(node_paths))
        customers, top = (n + single for n in nodes.agg(F.coalesce(F.sum("tables"), F.lit(0)),
                                                        F.coalesce(F.sum("top"), F.lit(0))).first())
        parent = partial(parent_chance, discount=upper, customers=customers,
                         rest=(STRENGTH + upper * top) / (STRENGTH + customers) * uniform)
        # Then every context, all at once, against the parent as it stands.
        wanted = (state.select(F.col("bucket").alias("to"), F.explode("words").alias("h"))
                  .join(nodes.select("h", parent(F.col("tables"), F.col("top")).alias("p"), "own_tables"), "h"))
        draw = partial(next_seating, discount=discount, seed=seed + 2 * sweep + 1, sample=sweep >= warm_up)
        state = _kept(state.groupBy("bucket").cogroup(wanted.groupBy("to")).applyInArrow(draw, STATE), next(state_paths))
        if sweep >= warm_up:
            i = len(parents)
            parents.append(parent)
            nodes = with_tables(nodes.withColumnsRenamed({"tables": f"tables{i}"}).withColumn(f"top{i}", F.col("top"))
                                .drop("own_tables"), state).withColumn(f"own{i}", F.col("own_tables"))
        else:
            nodes = with_tables(nodes.drop("tables", "own_tables"), state)
        nodes = _kept(nodes, next(node_paths))
    places = first.select(F.col("bucket").alias("to"), F.inline("places"))
    answers = _kept(places.groupBy("to").cogroup(state.groupBy("bucket")).applyInArrow(
        partial(answer, samples=samples), "block long, bucket long, c binary, s binary"), path("answers"))
    for used in (pairs_path, *state_files, next(node_paths)):
        _kept(docs.sparkSession.range(0), used)  # leaves the disk to the last step
    values = [f"{name}{i}" for i in range(samples) for name in ("tables", "top", "own")]
    followed = words.join(nodes.select("h", *values), "h", "left").select(
        "h", "count", *(F.coalesce(name, F.least("count", F.lit(1))).alias(name) for name in values))
    found = (blocks.select(F.col("block").alias("to"), F.explode("words").alias("h")).join(followed, "h")
             .unionByName(answers.withColumnRenamed("block", "to"), allowMissingColumns=True))
    score = partial(score_block, buckets=buckets, parents=parents, discount=discount, total=total, n_words=n_words)
    scored = blocks.select("block", "docs", "words", "tokens").groupBy("block").cogroup(found.groupBy("to")).applyInArrow(
        score, f"doc {kind}, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("doc").alias(doc_id), "train", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def perplexity(score: float, n_tokens: int) -> float:
    """Perplexity of ``n_tokens`` tokens with a log10 probability of ``score``."""
    return math.pow(10.0, -score / n_tokens)
