"""Nearest vectors by inner product, searched in learned partitions.

A bounded sample of vectors gives a graph of nearest neighbours, which is cut into
equally large parts with few links between them.  A small classifier learns which
parts hold a vector's neighbours.  It puts every vector of the table into one
partition and sends every query to the most probable ones, whose vectors are
compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rangekit.session import cut_lineage

BLOCK = 8192  # vectors that one task compares with as many queries


@dataclass(frozen=True)
class Router:
    """Softmax weights over partitions, and how many of them a query visits."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-_with_one(vectors) @ self.weights, axis=1, kind="stable")


def _with_one(vectors: np.ndarray) -> np.ndarray:
    scale = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / np.where(scale > 0, scale, 1), np.ones((len(vectors), 1))])


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Ids of the vectors with the largest inner products, without the vector itself."""
    out = []
    for at in range(0, len(vectors), 128):
        products = vectors[at:at + 128] @ vectors.T
        products[np.arange(len(products)), np.arange(at, at + len(products))] = -np.inf
        out.append(np.argpartition(-products, degree - 1, axis=1)[:, :degree])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 30, slack: float = 1.1) -> np.ndarray:
    """A part for each vertex: neighbours together, no part above ``slack`` times its share."""
    n = len(graph)
    room = int(np.ceil(slack * n / parts))
    part = np.empty(n, np.int64)
    groups = [(np.arange(n), 0, parts)]
    while groups:  # start from halves along the direction of largest spread
        rows, first, count = groups.pop()
        if count == 1:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, left = rows[np.argsort(along, kind="stable")], count // 2
        middle = len(rows) * left // count
        groups += [(order[:middle], first, left), (order[middle:], first + left, count - left)]
    for _ in range(rounds):
        links = np.zeros((n, parts))
        np.add.at(links, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(links, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        best = links.argmax(axis=1)
        gain = links[np.arange(n), best] - links[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[i]] < room:
                sizes[best[i]] += 1
                sizes[part[i]] -= 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, parts: int, degree: int = 20, steps: int = 300, reach: float = 0.97) -> Router:
    """Learn the partitions; queries visit as many as hold ``reach`` of the sample's neighbours."""
    degree = min(degree, len(vectors) - 1)
    if parts < 2 or degree < 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(vectors, degree)
    part = balanced_parts(graph, vectors, parts)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), degree), part[graph].ravel()), 1 / (degree + 1))
    wanted[np.arange(len(vectors)), part] += 1 / (degree + 1)
    x = _with_one(vectors)
    weights = np.zeros((x.shape[1], parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # Adam on the cross entropy
        logits = x @ weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = x.T @ (odds / odds.sum(axis=1, keepdims=True) - wanted) / len(x) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.2 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    ranked = Router(weights, parts).ranked(vectors)
    place = np.argsort(ranked, axis=1)[np.arange(len(vectors))[:, None], ranked[graph, 0]]
    return Router(weights, int(np.quantile(place, reach, method="higher")) + 1)


def router_from(sample: DataFrame, parts: int) -> Router:
    """``fit_router`` on a table of vectors ``v``, in one task, so that the driver holds only the result.

    Every partition gets at least 64 of the sample's vectors.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = pa.chunked_array([batch.column(0) for batch in batches], pa.list_(pa.float64()))
        matrix = _matrix(vectors) if len(vectors) else np.zeros((0, 1))
        router = fit_router(matrix, max(1, min(parts, len(vectors) // 64)))
        yield pa.RecordBatch.from_arrays([pa.array([router.weights.tobytes()]), pa.array([router.weights.shape[1]]),
                                          pa.array([router.probes])], ["weights", "parts", "probes"])

    plain = sample.select(F.col("v").cast("array<double>")).coalesce(1)
    found = plain.mapInArrow(fit, "weights binary, parts long, probes long").first()
    if found is None:
        return Router(np.zeros((1, 1)), 1)
    return Router(np.frombuffer(found.weights).reshape(-1, found.parts), found.probes)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_matches(queries: np.ndarray, vectors: np.ndarray, ids: list[list], k: int) -> list[list[tuple]]:
    """The k best (score, id) of each query, ties to smaller ids; a vector can have several ids."""
    products = queries @ vectors.T
    found = []
    for query, row in zip(queries, products):
        least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
        near = np.flatnonzero(row >= least - 1e-9 * max(1.0, abs(least)) if np.isfinite(least) else row == row)
        exact = (vectors[near] * query).sum(axis=1)  # the same sum for equal vectors, wherever they stand
        found.append(sorted(((s, i) for s, at in zip(exact.tolist(), near) for i in ids[at]),
                            key=lambda m: (-m[0], m[1]))[:k])
    return found


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Distinct (id, v) rows whose vectors can be compared.

    Without an id, null, zero, or with null or non-finite components a row takes no
    part; neither do vectors of another length than most have.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = (table.select(F.col(vec_id).alias("id"), F.col(vector).alias("v"))
            .filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", bad)
                    & F.exists("v", lambda x: x != 0)))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (usual.n if usual else 0)).distinct()


def nearest_vectors(table: DataFrame, is_query, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
                    max_sample: int = 10_000, partition_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` (a condition on ``id``) holds.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.  The router learns from
    ``max_sample`` distinct vectors; every row is indexed.  Equal vectors are searched
    once: of their ids only the ``k + 1`` smallest can be among the nearest.  Rows that
    repeat an id and vector count once; an empty table gives an empty result.
    """
    rows = cut_lineage(usable_vectors(table, vec_id, vector))
    ranked = rows.withColumn("r", F.row_number().over(Window.partitionBy("v").orderBy("id"))).filter(F.col("r") <= k + 1)
    vectors = ranked.groupBy("v").agg(F.collect_list("id").alias("ids"))
    sample = vectors.select("v").orderBy(F.xxhash64("v"), "v").limit(max_sample)
    router = router_from(sample, max(8, rows.count() // partition_rows))

    @arrow_udf("array<int>")
    def route(batch: pa.Array) -> pa.Array:
        return pa.array(router.ranked(_matrix(batch))[:, :router.probes].tolist(), pa.list_(pa.int32()))

    stored = cut_lineage(vectors.withColumn("p", F.element_at(route("v"), 1)))
    asked = rows.filter(is_query)
    wanted = cut_lineage(asked.groupBy("v").agg(F.min("id").alias("q")).withColumn("p", F.explode(route("v"))))
    # Large partitions are compared in blocks of vectors and of queries.
    blocks = lambda df, name: df.groupBy("p").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    grid = F.broadcast(blocks(stored, "rows").join(blocks(wanted, "queries"), "p"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = (wanted.join(grid, "p").withColumn("b", F.pmod(F.xxhash64("q"), F.col("queries")))
            .withColumn("a", each("rows")).select("p", "a", "b", "q", "v"))
    right = (stored.join(grid, "p").withColumn("a", F.pmod(F.xxhash64("v"), F.col("rows")))
             .withColumn("b", each("queries")).select("p", "a", "b", "ids", F.col("v").alias("w")))
    kind = rows.schema["id"].dataType.simpleString()

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            found = best_matches(_matrix(queries.column("v")), _matrix(candidates.column("w")),
                                 candidates.column("ids").to_pylist(), k + 1)
        names = queries.column("q").to_pylist()
        id_type = queries.schema.field("q").type
        return pa.table({"q": pa.array([q for q, f in zip(names, found) for _ in f], id_type),
                         "vec_id": pa.array([i for f in found for _, i in f], id_type),
                         "score": pa.array([s for f in found for s, _ in f], pa.float64())})

    keys = [F.col(c).cast("int").alias(c) for c in "pab"]
    found = (left.select(*keys, "q", "v").groupBy("p", "a", "b")
             .cogroup(right.select(*keys, "ids", "w").groupBy("p", "a", "b"))
             .applyInArrow(compare, f"q {kind}, vec_id {kind}, score double"))
    order = [F.desc("score"), "vec_id"]
    best = found.withColumn("r", F.row_number().over(Window.partitionBy("q").orderBy(*order))).filter(F.col("r") <= k + 1)
    alike = wanted.select(F.col("v").alias("w"), "q").distinct()
    named = asked.join(alike, asked["v"] == alike["w"]).select(F.col("id").alias("query_id"), "q")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (named.join(best, "q").filter("query_id <> vec_id").withColumn("rank", rank)
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
