"""Comparing query vectors with many others in cells of bounded size.

A cell holds a block of candidates and a block of queries; one task compares them
by matrix products. Blocks are dealt by a hash of the id, so that they are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
_PRODUCT_ROWS = 256


def finite_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) without null or empty vectors and those with a null or non-finite component."""
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)) & (F.size("vector") > 0))


def one_per_id(queries: DataFrame) -> DataFrame:
    """Queries with the same id are one query; the smallest vector stands for them."""
    return queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def spread(rows: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
    """Deal rows over blocks by id (column ``own``) and copy each to all blocks of the other side (``other``)."""
    return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_blocks).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), other_blocks.cast("int") - 1)))


def blocks(rows: Column) -> Column:
    """The number of blocks for so many rows."""
    return F.greatest(F.ceil(rows / BLOCK_ROWS), F.lit(1))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with a row for each."""
    rows = len(vectors)
    return np.concatenate([c.flatten().to_numpy() for c in vectors.chunks]).reshape(rows, -1)


def products(queries: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Inner products of all candidates with some queries at a time, and which queries these are."""
    for at in range(0, len(queries), _PRODUCT_ROWS):
        some = slice(at, at + _PRODUCT_ROWS)
        yield some, queries[some] @ candidates.T
