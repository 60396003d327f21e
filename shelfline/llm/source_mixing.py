"""Mixing the documents of several sources to target weights.

Every source has a rate, its target over its size: the average number of copies
that the mix takes of its documents. Whole copies come first; the fractions
left over are rounded by the pivotal method, which pairs two documents and moves
words from one to the other at random until one of them is a whole copy. The
words of a source stay the same in every such step. The longest documents of a
source come first, each paired with all shorter ones together, since no single one
could make up for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.joins import first_of_groups
from shelfline.operators.audit import rank_within_groups
from shelfline.session import fresh_path, staged

BLOCK_ROWS = 256
LONGEST = 256
_WHOLE = 1e-9


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def whole_of(rate: Column) -> Column:
    """Whole copies in a rate, forgiving the last digits of its division."""
    return F.floor(rate + _WHOLE).cast("int")


def source_targets(sizes: DataFrame, weights: list[float], max_copies: float = 3.0) -> DataFrame:
    """``source``, ``source_size``, ``docs``, ``target`` per source of ``sizes`` (``source``, ``size``).

    Sources in code point order, null last, take ``weights`` in turn, again and
    again. Targets add up to all sizes; one that would pass ``max_copies``
    times its source stops there, and the rest is shared again by weight.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    totals = totals.select(F.lit(0).alias("all"), F.col("source").isNull().alias("last"), "source", "source_size", "docs")
    ranked = rank_within_groups(totals, "all", ["last", "source"], fresh_path(spark, "source-ranks"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("idx", F.lit(len(weights))) + 1)
    shares = staged(ranked.select("source", "source_size", "docs", turn.alias("weight"),
                                  (F.col("source_size") * float(max_copies)).alias("most")), "source-shares")
    # Only a few sums reach the driver in each round of sharing; a round stops at least one more source.
    level, stopped = 0.0, -1
    while True:
        over = F.col("most") <= F.col("weight") * level
        now = shares.agg(F.count_if(over), F.coalesce(F.sum(F.when(over, F.col("most"))), F.lit(0.0)),
                         F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)),
                         F.coalesce(F.sum("source_size"), F.lit(0))).first()
        if now[0] == stopped or not now[2]:
            break
        stopped, level = now[0], (now[3] - now[1]) / now[2]
    return shares.select("source", "source_size", "docs", F.least("most", F.col("weight") * level).alias("target"))


def _draw(a: int | None, b: int | None, seed: int) -> float:
    """A uniform number that depends only on the two documents and the seed."""
    return xxhash.xxh64_intdigest(f"{a}:{b}", seed) / 2.0**64


def _transfer(p: float, size_p: int, q: float, size_q: int, draw: float) -> tuple[float, float]:
    """Move words between two fractional copies until one is whole; expected fractions stay as they are."""
    up = min((1 - p) * size_p, q * size_q)
    down = min(p * size_p, (1 - q) * size_q)
    moved = up if draw * (up + down) < down else -down
    return p + moved / size_p, q - moved / size_q


def _whole(p: float) -> int | None:
    return 0 if p < _WHOLE else 1 if p > 1 - _WHOLE else None


_ROUNDED = "source string, block long, doc_id long, size long, part double, extra int"


def _round_longest(fractional: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Round the longest documents of each source; the others, still fractional, make up for their words.

    ``fractional`` also has ``source_size``, the words of all its documents of that source.
    """
    first = first_of_groups(fractional.select("source", "size", "doc_id"), "source", [F.desc("size")], LONGEST + 1, "place")
    limits = first.groupBy(F.col("source").alias("limit_source")).agg(
        F.coalesce(F.max(F.when(F.col("place") > LONGEST, F.col("size"))), F.lit(0)).alias("limit"))
    limited = fractional.join(limits, F.col("source").eqNullSafe(F.col("limit_source"))).drop("limit_source")

    def decide(longest: pa.Table) -> pa.Table:
        rows = sorted(longest.to_pylist(), key=lambda r: (-r["size"], r["doc_id"] is None, r["doc_id"] or 0))
        rest, part, out = rows[0]["source_size"], rows[0]["part"], []
        for row in rows:
            size, doc, p = row["size"], row["doc_id"], part
            rest -= size
            if rest > 0:
                p, part = _transfer(p, size, part, rest, _draw(doc, None, seed))
            if (extra := _whole(p)) is None:  # nothing is left that could make up for it
                extra = int(_draw(doc, None, seed + 1) < p)
            out.append((row["source"], 0, doc, size, p, extra))
        # The last row has what the source's other documents are now to be taken.
        out.append((rows[0]["source"], -1, None, rest, min(max(part, 0.0), 1.0), None))
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int32()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                        names=["source", "block", "doc_id", "size", "part", "extra"])

    longest = limited.where("size > limit").select("source", "doc_id", "size", "part", "source_size")
    decided = staged(longest.groupBy("source").applyInArrow(decide, _ROUNDED), "rounded-longest")
    rates = decided.where("block < 0").select(F.col("source").alias("rest_source"), F.col("part").alias("rest_part"))
    others = limited.where("size <= limit").join(rates, F.col("source").eqNullSafe(F.col("rest_source")), "left")
    others = others.withColumn("part", F.coalesce("rest_part", "part"))
    return decided.where("block >= 0"), others.select("source", "block", "doc_id", "size", "part")


def _round_blocks(rows: DataFrame, seed: int, last: bool) -> DataFrame:
    """Round ``part`` within each (source, block); at most one document of a block keeps a fraction.

    Larger documents come first, so what is left over is small. ``last`` also
    rounds that one.
    """

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, None  # held: the document of this block whose copy is still fractional

        def closed() -> list[tuple]:
            if held is None:
                return []
            source, block, doc, size, part = held
            extra = int(_draw(doc, None, seed) < part) if last else None
            return [(source, block, doc, size, part, extra)]

        def as_batch(out: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int32()]
            columns = zip(*out) if out else [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=["source", "block", "doc_id", "size", "part", "extra"])

        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:2] != group:
                    out += closed()
                    group, held = row[:2], None
                source, block, doc, size, part = row
                if held is None:
                    held = row
                else:
                    p, q = _transfer(held[4], held[3], part, size, _draw(held[2], doc, seed))
                    before, held = held, None
                    for (s, b, d, n, _), left in ((before, p), (row, q)):
                        if (extra := _whole(left)) is None:
                            held = (s, b, d, n, left)
                        else:
                            out.append((s, b, d, n, left, extra))
            yield as_batch(out)
        yield as_batch(closed())

    dealt = rows.select("source", "block", "doc_id", "size", "part").repartition("source", "block")
    return dealt.sortWithinPartitions("source", "block", F.desc("size"), "doc_id", "part").mapInArrow(passes, _ROUNDED)


def mix_sources(docs: DataFrame, weights: list[float], max_copies: float = 3.0, seed: int = 42,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` for every row of ``docs``.

    ``size`` is the text's number of words and ``copies`` how often the mix
    takes the document, ``max_copies`` at most. The words taken of a source
    differ from its target by part of one small document. Blocks of a few
    hundred documents are rounded at once, then what they left over in a tree of
    further blocks, so a source of any size is spread over many tasks. The
    result depends on the rows and the seed only. Null is a source of its own; null
    and empty texts have size 0 and are taken as often as the whole part of the
    rate says. Equal rows are separate documents.
    """
    sizes = staged(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).alias("source"),
                               word_count(F.col(text_column)).alias("size")), "document-sizes")
    targets = staged(source_targets(sizes, weights, max_copies), "source-targets")
    known = targets.select(F.col("source").alias("of_source"), "source_size", "docs", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = sizes.join(known, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("rate", rate)
    whole = whole_of(F.col("rate"))
    part = F.greatest(F.col("rate") - whole, F.lit(0.0))
    blocks = F.ceil(F.col("docs") / BLOCK_ROWS)
    split = rated.select("doc_id", "source", "size", "source_size",
                         F.when((part > _WHOLE) & (F.col("size") > 0), part).alias("part"),
                         F.pmod(F.xxhash64("doc_id", F.lit(seed)), blocks).alias("block"))
    longest, others = _round_longest(split.where("part is not null"), seed)
    rounded = staged(_round_blocks(others, seed, False), "rounded")
    decided = [longest, rounded.where("extra is not null")]
    left, blocks_left = rounded.where("extra is null"), targets.agg(F.max(blocks)).first()[0] or 0
    while blocks_left:
        blocks_left = -(-blocks_left // BLOCK_ROWS)
        seed += 1
        merged = left.withColumn("block", F.floor(F.col("block") / BLOCK_ROWS))
        rounded = staged(_round_blocks(merged, seed, last=blocks_left == 1), "rounded")
        decided.append(rounded.where("extra is not null"))
        left, blocks_left = rounded.where("extra is null"), blocks_left if blocks_left > 1 else 0
    extras = decided[0]
    for more in decided[1:]:
        extras = extras.union(more)
    # Rounded documents come back with their source; the others only have whole copies.
    taken = extras.select("doc_id", "source", "size", "extra").union(
        split.where("part is null").select("doc_id", "source", "size", F.lit(0).alias("extra")))
    per_source = known.withColumn("whole", whole_of(rate))
    joined = taken.join(per_source, F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))
