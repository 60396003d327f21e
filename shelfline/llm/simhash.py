"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Fingerprints that differ in few bits are found by hashing balls that meet in
the middle: each distinct fingerprint emits itself and every value one bit
away. Two fingerprints at most two bits apart share one of these values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.session import staged

HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one UTF-8 text, unsigned.

    Only A-Z are lower-cased; words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _CHUNK):
        count = min(_CHUNK, n - start)
        hashes = np.fromiter((digest(s, HASH_SEED) for s in islice(shingles, count)), np.uint64, count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a string column as a long (the same 64 bits, signed); null text gives 0."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            prints = np.fromiter((fingerprint_of(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(prints.view(np.int64))

    return simhash(text.cast("binary"))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a``, ``b``: links that join all fingerprints at most ``max_bits`` (0, 1 or 2) bits apart.

    ``prints`` has a long column ``fingerprint``. All fingerprints that emit
    one value lie within one bit of it, so at most 65 meet there, whatever the
    data, and a bit mask holds them all. Any two of them are at most two bits
    apart; a star from the smallest joins them without listing all pairs.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    # Each row becomes 65: few bytes, which adaptive execution would otherwise put into few tasks.
    distinct = distinct.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    balls = distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit")).select(
        F.expr("if(bit = 64, fingerprint, fingerprint ^ shiftleft(1L, bit))").alias("middle"),
        F.expr("if(bit = 64, 0L, shiftleft(1L, bit))").alias("flipped"),
        F.expr("if(bit = 64, 1, 0)").alias("own"))
    met = balls.groupBy("middle").agg(F.bit_or("flipped").alias("mask"), F.max("own").alias("own"))
    met = met.where("bit_count(mask) + own > 1")
    near = F.expr("transform(filter(sequence(0, 63), i -> (shiftright(mask, i) & 1L) = 1L),"
                  " i -> middle ^ shiftleft(1L, i))")
    members = F.when(F.col("own") == 1, F.concat(near, F.array("middle"))).otherwise(near)
    # One bit apart: one of the two is itself the value where they meet.
    centre = F.array_min("members") if max_bits == 2 else F.col("middle")
    stars = met if max_bits == 2 else met.where("own = 1")
    pairs = stars.withColumn("members", members).select(centre.alias("a"), F.explode("members").alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that links reach.
    Copies share a fingerprint and are never paired with each other. Null and
    empty texts have fingerprint 0 and are linked like any other; rows with a
    repeated id are one document; a null id is never the smallest. An empty
    table gives an empty result.
    """
    rows = staged(docs.select(F.col(id_column).alias("doc_id"),
                              fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    smallest = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    links = fingerprint_links(smallest, max_bits) if max_bits else smallest.select(
        F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    linked = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    linked = linked.join(smallest, "fingerprint")
    reached = linked.groupBy("component").agg(F.min("smallest").alias("reached"))
    reached = linked.join(reached, "component").select("fingerprint", "reached")
    groups = smallest.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("reached", "smallest").alias("component_id"))
    # Written before the last join: a fingerprint that very many copies share can then be split over tasks.
    return rows.join(staged(groups, "fingerprint-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")
