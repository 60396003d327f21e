"""Token ids in Arrow stream files that training code can map into memory.

A dataset is a folder. For every part it holds ``part-N.ids.arrow``, a stream
of record batches with a row per sequence: ``ids`` (fixed-size list of unsigned
16- or 32-bit ids) and ``mask`` (fixed-size list of booleans, false for the padding
that closes a part). All sequences have one length and all batches but the last one have
``BATCH_SEQUENCES`` of them, so sequence k of a part lies at a computable place and is read without copying (``PartSequences``). ``part-N.docs.arrow``
has the documents of the part: ``doc_id``, ``start`` (first id within the part)
and ``n_tokens``. Documents follow one another in ascending id order.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.word_cache import WordCache

BATCH_SEQUENCES = 512
CACHED_WORDS = 1_000_000
_PARTS = "part int, tokens long"
_DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

# A text may be cut where white space follows a word: the tokenizer never merges across such a place.
_CHUNK = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
# It joins other white space with blanks in runs, so texts that have any are not cut.
_OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# A full stop or comma that follows neither a letter nor a digit may be one token with what precedes it.
_LOOSE_STOP = re.compile(r"[.,](?<![0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff][.,])")


def _is_prose(text: str) -> bool:
    """Whether words stand apart by one blank or line end, and stops and commas only end words."""
    return (bool(text) and " ".join(text.split()) == text.replace("\n", " ")
            and not _LOOSE_STOP.search(text) and "\u180e" not in text)


class WordCachingEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, which sees each word once.

    Gives the ids that the tokenizer gives for the text in one piece.
    """

    def __init__(self, tokenizer_file: str) -> None:
        # Each task has one core; threads of its own would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.chunks = WordCache(self._encode)
        self.words = WordCache(lambda words: self._encode([w if w[0] in "\n.," else " " + w for w in words]), CACHED_WORDS)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.dtype.char, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        if _is_prose(text):
            first, *words = text.replace("\n", " \n").replace(".", " .").replace(",", " ,").split(" ")
            ids = self.chunks.ids_of([first]) + self.words.ids_of(words)
        elif _OTHER_SPACE.search(text):
            ids = self._encode([text])[0]
        else:
            ids = self.chunks.ids_of(_CHUNK.findall(text))
        return np.frombuffer(ids, self.dtype)


@lru_cache(maxsize=1)
def encoder_of(tokenizer_file: str) -> WordCachingEncoder:
    """One encoder for all tasks of a Python worker, so that they share its known words."""
    return WordCachingEncoder(tokenizer_file)


class SequenceWriter:
    """Cuts a stream of ids into equal sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype) -> None:
        self.length, self.pending, self.size, self.total = length, [], 0, 0
        self.dtype = dtype
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.pending.append(ids)
        self.size += len(ids)
        self.total += len(ids)
        batch = self.length * BATCH_SEQUENCES
        if self.size >= batch:
            self._write(self.size // batch * batch)

    def _write(self, whole: int, padding: int = 0) -> None:
        flat = np.concatenate(self.pending) if self.pending else np.empty(0, self.dtype)
        self.pending, self.size = [flat[whole:].copy()], len(flat) - whole
        flat = np.concatenate([flat[:whole], np.zeros(padding, self.dtype)])
        mask = np.ones(len(flat), dtype=bool)
        mask[whole:] = False
        step = self.length * BATCH_SEQUENCES
        for at in range(0, len(flat), step):
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[at:at + step]), self.length) for x in (flat, mask)]
            self.stream.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(self.size, -self.size % self.length)
        self.stream.close()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, sequence_length: int = 2048,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the dataset ``path``; returns its parts.

    The result has ``part`` and ``tokens`` per part, the list of what belongs to
    the dataset. Each task writes under a name of its own and renames at the end,
    so a task that runs again after a lost executor replaces its part with
    the same one. Null and empty texts hold the end id alone. Null ids come first;
    rows with equal ids are all written, ordered by text. An empty table
    gives a dataset without parts. ``path`` must be new and reachable by all executors.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder, writer, documents = TaskContext.get().partitionId(), None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                encoder = encoder_of(tokenizer_file)
                end = np.array([end_id], encoder.dtype)
                store, folder = fs.FileSystem.from_uri(path)
                store.create_dir(folder, recursive=True)
                own = f"{folder}/.{uuid.uuid4().hex}"
                ids_file, docs_file = store.open_output_stream(f"{own}.ids"), store.open_output_stream(f"{own}.docs")
                writer = SequenceWriter(ids_file, sequence_length, encoder.dtype)
                documents = pa.ipc.new_stream(docs_file, _DOCS)
            starts, counts = [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                starts.append(writer.total)
                counts.append(len(ids) + 1)
                writer.append(ids)
                writer.append(end)
            documents.write_batch(pa.record_batch(
                [batch.column(0), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], schema=_DOCS))
        if writer is None:
            return
        writer.close()
        documents.close()
        ids_file.close()
        docs_file.close()
        for kind in ("ids", "docs"):
            store.move(f"{own}.{kind}", f"{folder}/part-{part:06d}.{kind}.arrow")
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([writer.total], pa.int64())],
                                         names=["part", "tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, _PARTS)


def open_part(path: str, part: int, kind: str) -> pa.ipc.RecordBatchStreamReader:
    """The record batches of one part; files on a local or mounted disk are mapped, not read."""
    store, folder = fs.FileSystem.from_uri(path)
    name = f"{folder}/part-{part:06d}.{kind}.arrow"
    return pa.ipc.open_stream(pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name))


class PartSequences:
    """The sequences of one part by their number. On a local or mounted disk only what is asked for is read."""

    def __init__(self, path: str, part: int) -> None:
        store, folder = fs.FileSystem.from_uri(path)
        name = f"{folder}/part-{part:06d}.ids.arrow"
        self.file = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.schema = pa.ipc.read_schema(self.file)
        self.first = self.file.tell()
        pa.ipc.read_message(self.file)
        # Full batches are equally long, so the first one tells where all others begin.
        self.batch_bytes = self.file.tell() - self.first

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``k`` (from 0)."""
        if k < 0:
            raise IndexError(k)
        at = self.first + k // BATCH_SEQUENCES * self.batch_bytes
        if at >= self.file.size():
            raise IndexError(k)
        self.file.seek(at)
        try:
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(self.file), self.schema)
        except EOFError:  # the end mark of the stream
            raise IndexError(k) from None
        ids, mask = (batch.column(c)[k % BATCH_SEQUENCES].values for c in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_documents(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` of every document, read back from the files.

    ``start`` counts all ids of the dataset before the document. ``ids_crc32`` is
    the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    # One row per file; the sums before each part need no more than that.
    totals = sorted(parts.collect())
    offsets, before = [], 0
    for part, tokens in totals:
        offsets.append((part, before))
        before += tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, offset in zip(*(c.to_pylist() for c in batch.columns)):
                yield from documents_of_part(path, part, offset)

    files = spark.createDataFrame(offsets, "part int, first long").repartition(max(1, len(offsets)), "part")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_of_part(path: str, part: int, offset: int) -> Iterator[pa.RecordBatch]:
    """The documents of one part with their checksums, holding a batch of sequences at a time."""
    flat = (b.column("ids").flatten().to_numpy() for b in open_part(path, part, "ids"))
    buffer, at = np.empty(0, np.uint16), 0
    for documents in open_part(path, part, "docs"):
        sums = []
        for n in documents.column("n_tokens").to_pylist():
            crc = 0
            while n:
                if at == len(buffer):
                    buffer, at = next(flat), 0
                some = buffer[at:at + n]
                crc = zlib.crc32(some.astype("<u4").tobytes(), crc)
                at, n = at + len(some), n - len(some)
            sums.append(crc)
        starts = pa.compute.add(documents.column("start"), offset)
        yield pa.RecordBatch.from_arrays(
            [documents.column("doc_id"), starts, documents.column("n_tokens"), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])
