"""Equal texts found by exchanging compressed fingerprints instead of the texts.

Every block of documents sends its sorted fingerprints, Golomb coded, to the owners of
their ranges. An owner marks which of them other blocks have sent as well and returns
these marks. Only texts with a marked fingerprint are then shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.joins import join_groups
from shelfline.session import fresh_path, staged

# Possible fingerprints for each document: so few documents are suspected in vain, and codes stay short.
SPACE = 64
OWNED = 1 << 20
_SENT = "owner long, block int, n int, codes binary, marks binary"


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending distinct whole numbers, by the gaps between them.

    A gap's low bits, as many as an average gap has, stand as they are; the rest counts in unary.
    """
    gaps = np.diff(values, prepend=-1) - 1
    low = int(gaps.mean() + 1).bit_length() - 1
    stops = np.cumsum((gaps >> low) + 1) - 1
    unary = np.zeros(stops[-1] + 1, bool)
    unary[stops] = True
    return bytes([low]) + np.packbits((gaps[:, None] >> np.arange(low)) & 1).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(codes: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``golomb_encode`` was given."""
    low, bits = codes[0], np.unpackbits(np.frombuffer(codes, np.uint8, offset=1))
    parts = bits[:n * low].reshape(n, low).astype(np.int64) @ (1 << np.arange(low, dtype=np.int64))
    stops = np.flatnonzero(bits[-(-n * low // 8) * 8:])[:n]
    return np.cumsum(((np.diff(stops, prepend=-1) - 1) << low) + parts + 1) - 1


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` for every row of ``docs``.

    Texts are equal when they are the same bytes after each run of ASCII white space has become one
    blank; null counts as empty. ``keep_id`` is the smallest id of the group. Rows with equal
    text and id all count and are kept together; a null id is kept only where no other is left.
    ``text_sha256`` is the digest of the text with its white space so changed, by which documents find their verified group.
    An empty table gives an empty result.

    However many copies a text has, each task sends it once for comparison.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    rows = staged(rows.select("*", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("print"),
                              F.spark_partition_id().alias("block")), "normal-texts")
    marked = _marked_fingerprints(rows)
    suspects = _with_marks(rows.select("block", "print", "doc_id", "text_sha256", "text"), marked, True)
    groups = suspects.groupBy("text_sha256", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = staged(groups.drop("text"), "equal-texts")
    digests = rows.select("block", "print", "doc_id", "text_sha256")
    alone = _with_marks(digests, marked, False).withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    found = join_groups(_with_marks(digests, marked, True), groups, ["text_sha256"], "group_size")
    return alone.unionByName(found).select("doc_id", "keep_id", "group_size",
                                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _marked_fingerprints(rows: DataFrame) -> tuple[str, int]:
    """Let blocks and owners talk; the folder with each block's answers, and the number of possible fingerprints."""
    count = rows.count()
    space = max(1, count * SPACE)
    width = -(-space // (count // OWNED + 1))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = defaultdict(list)
        for batch in batches:
            blocks, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in np.unique(blocks):
                prints[block].append(own[blocks == block] % space)
        for block, parts in prints.items():
            values, times = np.unique(np.concatenate(parts), return_counts=True)
            owners, first = np.unique(values // width, return_index=True)
            out = []
            for owner, at, end in zip(owners, first, [*first[1:], len(values)]):
                out.append((owner, block, end - at, golomb_encode(values[at:end] - owner * width), np.packbits(times[at:end] > 1).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["owner", "block", "n", "codes", "marks"])

    def answer(sent: pa.Table) -> pa.Table:
        sizes = sent["n"].to_pylist()
        values = np.concatenate([golomb_decode(c, n) for c, n in zip(sent["codes"].to_pylist(), sizes)])
        _, place, times = np.unique(values, return_inverse=True, return_counts=True)
        elsewhere = np.split(times[place] > 1, np.cumsum(sizes)[:-1])
        marks = [(np.packbits(new) | np.frombuffer(old, np.uint8)).tobytes() for new, old in zip(elsewhere, sent["marks"].to_pylist())]
        return sent.set_column(sent.schema.get_field_index("marks"), "marks", pa.array(marks, pa.binary()))

    answers = rows.select("block", "print").mapInArrow(send, _SENT).groupBy("owner").applyInArrow(answer, _SENT)
    path = fresh_path(rows.sparkSession, "marked-fingerprints")
    # The codes come back beside their marks, so a block need not remember what it has sent.
    spread = answers.withColumns({"first": F.col("owner") * width, "of_block": F.col("block")}).repartition("block")
    spread.select("of_block", "first", "n", "codes", "marks").write.partitionBy("of_block").parquet(path)
    return path, space


def _with_marks(rows: DataFrame, marked: tuple[str, int], wanted: bool) -> DataFrame:
    """The rows whose fingerprint is marked (``wanted``) or is not, without the first two columns (block and fingerprint)."""
    path, space = marked

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, repeated = None, None
        for batch in batches:
            blocks, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy() % space
            chosen = np.zeros(len(blocks), bool)
            for block in np.unique(blocks):
                if block != known:
                    known, repeated = block, _repeated_in(path, block)
                own = blocks == block
                chosen[own] = np.isin(prints[own], repeated) == wanted
            yield pa.RecordBatch.from_arrays(batch.columns[2:], names=batch.schema.names[2:]).filter(pa.array(chosen))

    return rows.mapInArrow(select, rows.drop("block", "print").schema)


def _repeated_in(path: str, block: int) -> np.ndarray:
    """The marked fingerprints of one block."""
    store, folder = fs.FileSystem.from_uri(path)
    files = store.get_file_info(fs.FileSelector(f"{folder}/of_block={block}"))
    found = []
    for file in files:
        if file.base_name.endswith(".parquet"):
            with store.open_input_file(file.path) as source:
                answers = pq.ParquetFile(source).read().to_pylist()
            for a in answers:
                marks = np.unpackbits(np.frombuffer(a["marks"], np.uint8), count=a["n"]).astype(bool)
                found.append(golomb_decode(a["codes"], a["n"])[marks] + a["first"])
    return np.concatenate(found) if found else np.empty(0, np.int64)
