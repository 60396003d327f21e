"""The prefix trie of conversations that branch off from others.

A fork keeps only a reference to the conversation it starts like, and its own further turns. Fingerprints of turn
sequences form a monoid: those of a head and a suffix give that of both, so branches are compared
without ever being written out. Conversations with equal fingerprints up to some depth meet in a node.

A sequence of turns v1 v2 ... has the fingerprint v1 + v2 B + v3 B^2 + ... modulo a prime.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.joins import join_groups
from shelfline.session import staged

PRIME = (1 << 61) - 1
# Tried in turn, should two different sequences have one fingerprint.
FACTORS = [0x1F3D5B79A2C4E688, 0x0B5AD4ECEDA1CE2A, 0x123456789ABCDEF1]
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_SCANNED = "slice int, conv_id long, value long, words long, place long, upto long, before long, print long"


def conversation_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per node of the trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``forks`` has at most one row per conversation: ``conv_id``, ``base_id`` and ``head``. Such a conversation consists of the first
    ``head`` turns of ``base_id`` as stored (all if fewer, none if there are none) and its own turns after its first ``head``. Others are as stored.

    Every distinct sequence of first turns (role and text) is a node, from the root without turns. Its columns:
    ``conv_id`` (smallest of its conversations), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (words that need not be processed again when
    each node of the subtree is processed once) and ``ends_sha256`` (of the ids of conversations that end here, ascending, joined by commas).

    Turns are ordered by ``turn``, null first, then role and text. Null roles and texts count as empty; rows with a
    null ``conv_id`` belong to no conversation and are left out. No turns give no nodes. Other columns are not read.
    Heads are kept as one array for each conversation, so they should be short; conversations can have any length.
    """
    stored = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    forks = forks.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("base_id").cast("long").alias("base_id"),
                         F.col("head").cast("int").alias("head"))
    for factor in FACTORS:
        values = stored.withColumn("value", F.pmod(F.xxhash64("role", "text", F.lit(factor)), F.lit(PRIME)))
        members = staged(_members(_prefixes(values, factor), forks, factor), "trie-members")
        nodes = staged(members.groupBy("depth", "print").agg(
            F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("length").alias("longest"),
            F.min(F.struct("before", "value")).alias("least"), F.max(F.struct("before", "value")).alias("greatest")), "trie-nodes")
        if _turns_differ(values) and nodes.where("least <> greatest").isEmpty():
            return _described(members, nodes)
    raise RuntimeError("different conversations have equal fingerprints for every factor")


def _turns_differ(values: DataFrame) -> bool:
    """Whether each value stands for one turn, so that it can take the turn's place in comparisons."""
    texts = values.groupBy("value", "role", "text").count()
    return texts.groupBy("value").count().where("count > 1").isEmpty()


def _prefixes(values: DataFrame, factor: int) -> DataFrame:
    """Each stored turn with the sums over its conversation up to it: ``place`` (from 1), ``upto`` (words), ``print``.

    Turns are sorted over all tasks, and each task adds up its slice. A conversation that goes on in
    the next slice is put together from the sums of its slices, which are no more than twice the tasks.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, at, place, upto, total, power = TaskContext.get().partitionId(), None, 0, 0, 0, 1
        for batch in batches:
            out = []
            for conv, value, words in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != at:
                    at, place, upto, total, power = conv, 0, 0, 0, 1
                before, total = total, (total + value * power) % PRIME
                place, upto, power = place + 1, upto + words, power * factor % PRIME
                out.append((task, conv, value, words, place, upto, before, total))
            types = [pa.int32()] + [pa.int64()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, types)],
                                             names=[c.split()[0] for c in _SCANNED.split(", ")])

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    ordered = values.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "value", words.alias("words"))
    rows = staged(ordered.mapInArrow(scan, _SCANNED), "turn-prefixes")
    sums = staged(rows.groupBy("conv_id", "slice").agg(F.max(F.struct("place", "upto", "print")).alias("sums")), "slice-sums")
    several = sums.groupBy("conv_id").count().where("count > 1").select("conv_id")
    earlier, last = [], None
    for conv, part, own in sums.join(several, "conv_id").orderBy("conv_id", "slice").collect():
        if conv != last:
            last, place, upto, total = conv, 0, 0, 0
        earlier.append((conv, part, place, upto, total, pow(factor, place, PRIME)))
        place, upto, total = place + own[0], upto + own[1], (total + own[2] * earlier[-1][5]) % PRIME
    if not earlier:
        return rows.drop("slice")
    offsets = values.sparkSession.createDataFrame(earlier, "conv_id long, slice int, place0 long, upto0 long, print0 long, power long")
    joined = rows.join(F.broadcast(offsets), ["conv_id", "slice"], "left")

    def moved(total: str) -> Column:
        return F.when(F.col("power").isNull(), F.col(total)).otherwise(
            (F.col("print0") + times_modulo(F.col(total), F.col("power"))) % PRIME).alias(total)

    return joined.select("conv_id", "value", "words", (F.col("place") + F.coalesce("place0", F.lit(0))).alias("place"),
                         (F.col("upto") + F.coalesce("upto0", F.lit(0))).alias("upto"), moved("before"), moved("print"))


def times_modulo(a: Column, b: Column) -> Column:
    """The product of two numbers below ``PRIME``, modulo ``PRIME``."""
    wide = "decimal(19,0)"
    return ((a.cast(wide) * b.cast(wide)) % F.lit(PRIME).cast(wide)).cast("long")


def _members(rows: DataFrame, forks: DataFrame, factor: int) -> DataFrame:
    """A row for each conversation and depth: the fingerprints there and one turn before, the last turn's value, the words up to it."""
    rows = staged(rows, "turn-prefixes")
    longest = forks.agg(F.max("head")).first()[0] or 0
    first = F.when(F.col("place") <= longest, F.struct("place", "before", "print", "value", "words", "upto"))
    convs = staged(rows.groupBy("conv_id").agg(F.max("place").alias("turns"), F.sort_array(F.collect_list(first)).alias("first")), "conversations")
    bases = convs.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base"))
    forked = convs.join(forks, "conv_id", "left").join(bases, "base_id", "left").withColumn("head", F.coalesce("head", F.lit(0)))
    # What a conversation has of its base, and the state after the turns of its own that this replaces.
    taken = F.coalesce(F.slice("base", F.lit(1), F.col("head")), F.slice("first", 1, 0))
    forked = forked.select("conv_id", "turns", "head", taken.alias("taken"), F.when(
        F.col("head") > 0, F.try_element_at("first", F.greatest("head", F.lit(1)))).alias("replaced"))
    kept, end = F.size("taken"), F.try_element_at("taken", F.lit(-1))
    forked = staged(forked.select(
        "conv_id", "turns", "head", "taken", kept.alias("kept"), (kept + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("length"),
        *[F.coalesce(end[c], F.lit(0)).alias(f"{c}_in") for c in ("print", "upto")],
        *[F.coalesce(f"replaced.{c}", F.lit(0)).alias(f"{c}_out") for c in ("print", "upto")]), "forked")
    # A head shorter than what it replaces moves the suffix forward, which divides its fingerprint by the factor.
    factors = F.array(*[F.lit(pow(factor, -n, PRIME)) for n in range(longest + 1)])
    missing = F.col("head") - F.col("kept")

    def after_head(total: str) -> Column:
        suffix = F.pmod(F.col(total) - F.col("print_out"), F.lit(PRIME))
        suffix = F.when(missing == 0, suffix).otherwise(times_modulo(suffix, F.element_at(factors, missing.cast("int") + 1)))
        return ((F.col("print_in") + suffix) % PRIME).alias(total)

    own = join_groups(rows, forked.drop("taken"), ["conv_id"], "turns").where("place > head").select(
        "conv_id", "length", (F.col("place") - missing).alias("depth"), after_head("before"), after_head("print"), "value", "words",
        (F.col("upto_in") + F.col("upto") - F.col("upto_out")).alias("upto"))
    root = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("place", "before", "print", "value", "words", "upto")])
    heads = forked.select("conv_id", "length", F.explode(F.concat(F.array(root), "taken")).alias("t")).select(
        "conv_id", "length", F.col("t.place").alias("depth"), "t.before", "t.print", "t.value", "t.words", "t.upto")
    return own.unionByName(heads)


def _described(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """All columns of the nodes, as sums over their conversations.

    A conversation shares its first nodes with conversations of smaller ids (down to depth ``shared``) and owns the rest. Owned
    nodes are counted once each, whatever the shape of the trie, so nothing has to walk along its branches.
    """
    node = ["depth", "print"]
    placed = join_groups(members, nodes.select(*node, "owner", "n_convs", "longest"), node, "n_convs")
    foreign = F.when(F.col("owner") < F.col("conv_id"), F.struct("depth", "upto", "owner"))
    leaf = (F.col("depth") == F.col("length")) & (F.col("owner") == F.col("conv_id")) & (F.col("longest") == F.col("length"))
    convs = placed.groupBy("conv_id").agg(F.max(foreign).alias("s"), F.max(leaf).alias("leaf"), F.count("*").alias("nodes"))
    convs = staged(convs.select("conv_id", "leaf", "nodes", F.coalesce("s.depth", F.lit(-1)).alias("shared"),
                                F.coalesce("s.upto", F.lit(0)).alias("shared_words"), F.col("s.owner").alias("shared_with")), "trie-conversations")
    depth, shared = F.col("depth"), F.col("shared")
    parent = F.when(depth == shared + 1, F.col("shared_with")).when(depth > shared, F.col("conv_id"))
    counted = join_groups(members, convs, ["conv_id"], "nodes").groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.max(parent).alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count_if((depth >= shared) & (depth < F.col("length"))).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared_words") - F.col("upto") + F.col("words"), F.lit(0))).alias("saved_tokens"))
    ends = _digests(members.where("depth = length").select(*node, "conv_id"))
    return counted.join(ends, node, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))


def _digests(ends: DataFrame) -> DataFrame:
    """The digest of each node's sorted ids. A digest needs them in turn, so one task reads a node's ids, but it holds only a batch of them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None

        def done(nodes: list[tuple[tuple[int, int], str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([n[0] for n, _ in nodes], pa.int64()), pa.array([n[1] for n, _ in nodes], pa.int64()), pa.array([d for _, d in nodes], pa.string())],
                names=["depth", "print", "ends_sha256"])

        for batch in batches:
            finished = []
            for depth, total, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, total) == at:
                    state.update(b",%d" % conv)
                else:
                    if at:
                        finished.append((at, state.hexdigest()))
                    at, state = (depth, total), hashlib.sha256(b"%d" % conv)
            yield done(finished)
        if at:
            yield done([(at, state.hexdigest())])

    ordered = ends.repartition("depth", "print").sortWithinPartitions("depth", "print", "conv_id")
    return ordered.mapInArrow(digest, "depth long, print long, ends_sha256 string")
