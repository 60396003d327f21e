"""The exact k highest inner products of each query by distributed histograms.

All scores are counted in coarse bins first. The bin that holds a query's k-th
highest score is then cut into finer ones until it is a single value. What
reaches this value is the result, and only ties at the value have to be broken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.cells import blocks, matrix, one_per_id, products, spread
from shelfline.session import staged

BINS = 1024
Compare = Callable[[pa.Table, pa.Table], pa.Table]


def top_products(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the k highest scores of each query.

    Both sides have ``vec_id`` and ``vector``, whose components are whole numbers
    (as doubles; scores must stay below 2^53). A query is never its own candidate.
    Ties go to the smaller id; a query with fewer candidates gets them all. A query
    is compared with the vectors of its own length. An empty side gives an empty result.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    queries = one_per_id(queries)
    asked = queries.count()
    size, longest = candidates.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not size or not asked:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    bound = int(longest * queries.agg(F.sqrt(F.max(square))).first()[0]) + 1
    rows, columns = blocks(F.lit(size)), blocks(F.lit(asked))
    cells = spread(candidates, "row", rows, "column", columns)
    # Of each query: the lowest score still in question, and how many are wanted from there on.
    state = staged(queries.select("vec_id", "vector", F.lit(-bound).cast("long").alias("low"), F.lit(k).alias("wanted")), "search")
    span = 2 * bound + 1
    while span > 1:
        width = -(-span // BINS)
        counted = _in_cells(cells, state, rows, columns, _histogram(span, width), "query_id long, bin int, n long")
        state, span = staged(_narrowed(state, counted, width), "search"), width
    best = _in_cells(cells, state, rows, columns, _reaching(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _in_cells(cells: DataFrame, state: DataFrame, rows: Column, columns: Column, compare: Compare,
              schema: str) -> DataFrame:
    asked, cell = spread(state, "column", columns, "row", rows), [F.size("vector"), F.col("row"), F.col("column")]
    return cells.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(compare, schema)


def _narrowed(state: DataFrame, counted: DataFrame, width: int) -> DataFrame:
    """Move each query's ``low`` to the bin where the scores counted from the top reach what is wanted."""
    total = counted.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    summed = total.withColumn("upto", F.sum("n").over(down)).withColumnRenamed("query_id", "vec_id")
    reached = state.select("vec_id", "wanted").join(summed, "vec_id").where("upto >= wanted").groupBy("vec_id").agg(
        F.max("bin").alias("bin"), F.min(F.col("upto")).alias("upto"), F.max_by("n", "bin").alias("n"))
    # A query with too few candidates keeps its lowest bin, and so all of them.
    moved = state.join(reached, "vec_id", "left")
    return moved.select("vec_id", "vector", (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low"),
                        (F.col("wanted") - F.coalesce(F.col("upto") - F.col("n"), F.lit(0))).cast("int").alias("wanted"))


def _scores(candidates: pa.Table, queries: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of a cell by groups of queries; the query itself scores minus infinity."""
    ids, asked = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    for some, scores in products(matrix(queries["vector"]), matrix(candidates["vector"])):
        scores[asked[some][:, None] == ids[None]] = -np.inf
        yield some, scores


def _histogram(span: int, width: int) -> Compare:
    """Count scores from each query's ``low`` over ``span`` values in bins of ``width``."""

    def count(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        asked, low, wanted = (queries[c].to_numpy() for c in ("vec_id", "low", "wanted"))
        out = []
        if candidates.num_rows and queries.num_rows:
            for some, scores in _scores(candidates, queries):
                scores -= low[some][:, None]
                query, place = np.nonzero((scores >= 0) & (scores < span))
                bins = scores[query, place].astype(np.int64) // width
                n = np.bincount(query * BINS + bins, minlength=len(scores) * BINS)
                n = n.reshape(len(scores), BINS)
                above = np.cumsum(n[:, ::-1], axis=1)[:, ::-1] - n
                # A bin below a block's own k-th score cannot hold the k-th of all.
                query, place = np.nonzero((n > 0) & (above < wanted[some][:, None]))
                out.append((asked[some][query], place, n[query, place]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64()))],
                        names=["query_id", "bin", "n"])

    return count


def _reaching(k: int) -> Compare:
    """Keep the scores that reach each query's ``low``."""

    def select(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked, low = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), queries["low"].to_numpy()
        out = []
        if candidates.num_rows and queries.num_rows:
            for some, scores in _scores(candidates, queries):
                query, place = np.nonzero(scores >= low[some][:, None])
                found = scores[query, place]
                order = np.lexsort((ids[place], -found, query))
                query, place, found = query[order], place[order], found[order]
                # Fewer than k scores lie above the value; of the ties at it, k with the smallest ids are enough.
                first = np.searchsorted(query, query)
                few = np.arange(len(query)) - first < k
                out.append((asked[some][query[few]], ids[place[few]], found[few].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return select
