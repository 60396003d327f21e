"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into parts of equal size with few edges
between them. A small classifier learns to tell a vector's part. It deals all
vectors to parts and sends each query to the parts it finds most probable, where all
vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.cells import blocks, matrix, one_per_id, products, spread
from shelfline.session import staged

SAMPLE_ROWS = 8192
_NEIGHBOURS = 10
_SLACK = 1.05
_ROUNDING = 1e-9


def neighbour_graph(unit: np.ndarray, neighbours: int = _NEIGHBOURS) -> np.ndarray:
    """The nearest other rows of each row by cosine."""
    out = np.empty((len(unit), min(neighbours, len(unit) - 1)), np.int64)
    if len(unit) == 1:
        return out
    for at in range(0, len(unit), 1024):
        near = unit[at:at + 1024] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at:at + 1024] = np.argpartition(-near, out.shape[1] - 1, axis=1)[:, :out.shape[1]]
    return out


def balanced_parts(unit: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """A part for each row: all of about the same size, with few graph edges between parts.

    Starts from halving along the widest direction again and again; then rows move
    to the part of most of their neighbours while that has room.
    """
    part = np.zeros(len(unit), np.int64)
    groups = [np.arange(len(unit))]
    while len(groups) < parts:
        halves = []
        for rows in groups:
            centred = unit[rows] - unit[rows].sum(axis=0) / max(1, len(rows))
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = rows[np.argsort(centred @ widest, kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        groups = halves
    for i, rows in enumerate(groups):
        part[rows] = i
    both = [np.concatenate([graph.ravel(), np.repeat(np.arange(len(unit)), graph.shape[1])]),
            np.concatenate([np.repeat(np.arange(len(unit)), graph.shape[1]), graph.ravel()])]
    room = int(np.ceil(len(unit) / parts * _SLACK))
    for _ in range(rounds):
        votes = np.zeros((len(unit), parts), np.int32)
        np.add.at(votes, (both[0], part[both[1]]), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(unit)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            to = votes[row].argmax()
            if sizes[to] < room:
                sizes[part[row]] -= 1
                sizes[to] += 1
                part[row] = to
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A classifier with one hidden layer from unit vectors to parts."""

    layers: list[np.ndarray]

    def probabilities(self, unit: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = np.maximum(unit @ w1 + b1, 0) @ w2 + b2
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_router(unit: np.ndarray, goal: np.ndarray, hidden: int = 128, epochs: int = 30, seed: int = 42) -> Router:
    """Train on the share of each part among a row and its neighbours (``goal``), with Adam."""
    draw = np.random.default_rng(seed)
    layers = [draw.normal(0, unit.shape[1] ** -0.5, (unit.shape[1], hidden)) * 2, np.zeros(hidden),
              draw.normal(0, hidden ** -0.5, (hidden, goal.shape[1])), np.zeros(goal.shape[1])]
    router, moments, steps = Router(layers), [(np.zeros_like(w), np.zeros_like(w)) for w in layers], 0
    for _ in range(epochs):
        order = draw.permutation(len(unit))
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            x = unit[rows]
            h = np.maximum(x @ layers[0] + layers[1], 0)
            error = (router.probabilities(x) - goal[rows]) / len(rows)
            back = (error @ layers[2].T) * (h > 0)
            steps += 1
            for w, g, (m, v) in zip(layers, (x.T @ back, back.sum(axis=0), h.T @ error, error.sum(axis=0)), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    return router


def learn_partitions(vectors: np.ndarray, parts: int, seed: int = 42) -> Router:
    """Partition the neighbour graph of sample vectors and train the classifier on it."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = neighbour_graph(unit)
    part = balanced_parts(unit, graph, parts)
    goal = np.zeros((len(unit), parts))
    np.add.at(goal, (np.arange(len(unit))[:, None], part[graph]), 1.0)
    goal[np.arange(len(unit)), part] += 1
    return fit_router(unit, goal / goal.sum(axis=1, keepdims=True), seed=seed)


def nearest_by_partitions(vectors: DataFrame, queries: DataFrame, k: int, parts: int = 16, probes: int = 13,
                          seed: int = 42) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the k nearest vectors found for each query.

    Both sides have ``vec_id`` and ``vector`` (doubles). Every vector is indexed;
    partitions are learned from ``SAMPLE_ROWS`` of them, chosen by a hash of the id. Each
    query is compared with its ``probes`` most probable of ``parts`` partitions: fewer are
    faster, more find more. ``score`` is the cosine; ties go to the smaller id. A query is
    never its own neighbour. Zero vectors take no part. A query is compared with vectors of its
    own length; partitions are learned for the commonest length, and vectors of other lengths form one more
    partition, which their queries search whole. A partition of any size is split into blocks. An empty side gives an empty result.
    """
    spark = vectors.sparkSession
    usable = F.exists("vector", lambda x: x != 0)
    vectors, queries = vectors.where(usable), one_per_id(queries.where(usable))
    length = vectors.groupBy(F.size("vector").alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    common = F.size("vector") == length
    sample = vectors.where(common).orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    router = learn_partitions(np.unique(matrix(sample["vector"]), axis=0), parts, seed)

    def dealt(rows: DataFrame, n: int) -> DataFrame:
        known = rows.where(common).withColumn("part", F.explode(_most_probable(F.col("vector"), router, n)))
        return known.unionByName(rows.where(~common).withColumn("part", F.lit(parts)))

    indexed, routed = staged(dealt(vectors, 1), "partitions"), staged(dealt(queries, probes), "routes")
    rows, columns = _blocks_by_part(indexed, parts + 1), _blocks_by_part(routed, parts + 1)
    cell = ["part", F.size("vector"), "row", "column"]
    asked = spread(routed, "column", columns, "row", rows).groupBy(*cell)
    found = spread(indexed, "row", rows, "column", columns).groupBy(*cell).cogroup(asked).applyInArrow(
        _nearest(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _most_probable(vector: Column, router: Router, n: int) -> Column:
    """The ``n`` most probable partitions of each vector."""

    @F.pandas_udf("array<int>")
    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            x = np.stack(some.to_numpy()) if len(some) else np.empty((0, len(router.layers[0])))
            order = np.argsort(-router.probabilities(x / np.linalg.norm(x, axis=1, keepdims=True)), axis=1, kind="stable")
            yield pd.Series(list(order[:, :n].astype(np.int32)))

    return route(vector)


def _blocks_by_part(rows: DataFrame, parts: int) -> Column:
    """The number of blocks of each row's partition, from one count per partition."""
    counts = dict(rows.groupBy("part").count().collect())
    return F.element_at(F.array(*[blocks(F.lit(counts.get(p, 0))) for p in range(parts)]), F.col("part") + 1)


def _first_of_equal(vectors: np.ndarray, n: int) -> np.ndarray:
    """Whether each row is among the first ``n`` of those equal to it."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(group, kind="stable")
    place = np.empty(len(group), np.int64)
    place[order] = np.arange(len(group)) - np.searchsorted(group[order], group[order])
    return place < n


def _nearest(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and queries.num_rows:
            candidates = candidates.sort_by("vec_id")
            ids, asked = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            theirs, ours = matrix(candidates["vector"]), matrix(queries["vector"])
            # Of equal vectors only the smallest ids can be results; one more than k, as one may be the query.
            some = _first_of_equal(theirs, k + 1)
            ids, theirs = ids[some], theirs[some]
            norms, own = (np.sqrt((x * x).sum(axis=1)) for x in (theirs, ours))
            for some, near in products(ours / own[:, None], theirs / norms[:, None]):
                near[asked[some][:, None] == ids[None]] = -np.inf
                kth = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -2.0)
                query, place = np.nonzero(near >= np.maximum(kth, -2.0)[:, None] - _ROUNDING)
                # Scored pair by pair, so that equal vectors have equal scores in every cell.
                exact = (ours[some][query] * theirs[place]).sum(axis=1) / (own[some][query] * norms[place])
                out.append((asked[some][query], ids[place], exact))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    return compare
