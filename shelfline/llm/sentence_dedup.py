"""Removing passages that repeat across documents, by runs of consecutive sentences.

From each sentence on, a run takes sentences until it has at least two of them and
twelve words. Runs are hashed and met globally; every sentence that a run covers
which occurred before goes, so the first occurrence of a passage stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import staged

# Long sentences would hide a passage that starts or ends within them, so commas and semicolons end one too.
_SENTENCE = re.compile(r"[^.!?,;\n]*[.!?,;\n]+[\s.!?,;]*|[^.!?,;\n]+\Z")


def sentences_of(text: str) -> list[str]:
    """The sentences of a text with the white space behind them; joined, they are the text."""
    return _SENTENCE.findall(text)


def runs_of(sentences: list[str], min_sentences: int, min_words: int) -> list[tuple[int, int, int]]:
    """``(hash, first, end)`` of the run that starts at each sentence, where enough sentences follow.

    Case and white space do not count.
    """
    words = [s.lower().split() for s in sentences]
    spoken = [" ".join(w) for w in words]
    out, end, count = [], 0, 0
    for first in range(len(sentences)):
        while end < len(sentences) and (end - first < min_sentences or count < min_words):
            count += len(words[end])
            end += 1
        if end - first < min_sentences or count < min_words:
            break
        out.append((xxhash.xxh64_intdigest("\n".join(spoken[first:end])) - (1 << 63), first, end))
        count -= len(words[first])
    return out


def without_repeats(text: str, repeated: set[int], min_sentences: int, min_words: int) -> tuple[str, int]:
    """The text without what ``repeated`` runs cover or runs that occur before in the text itself, and how many sentences went."""
    sentences = sentences_of(text)
    keep, seen = [True] * len(sentences), set()
    for run, first, end in runs_of(sentences, min_sentences, min_words):
        if run in repeated or run in seen:
            keep[first:end] = [False] * (end - first)
        seen.add(run)
    return "".join(s for s, k in zip(sentences, keep) if k), keep.count(False)


def remove_repeated_passages(docs: DataFrame, min_sentences: int = 2, min_words: int = 12,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text``, ``removed_sentences`` for every row of ``docs``.

    A passage stays where it occurs first: in the document with the smallest id,
    at its first place there. A text may become empty when earlier documents
    hold all of it. Null texts stay null. Rows with the same id count as
    one document, so equal ones all stay; rows with a null id lose only what they
    repeat themselves. An empty table gives an empty result.

    Runs meet by 64-bit hashes, so their text is not shuffled. Repeats are
    counted in each task first and found again by a join that splits over tasks, so a
    passage that very many documents share never has to fit into one.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, ids = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {r for r, _, _ in runs_of(sentences_of(text.as_py()), min_sentences, min_words)}
                runs += own
                ids += [doc] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.int64()), pa.array(ids, pa.int64())],
                                             names=["run", "doc_id"])

    known = rows.where("doc_id is not null and text is not null")
    runs = staged(known.mapInArrow(hashed, "run long, doc_id long"), "sentence-runs")
    places = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    repeated = staged(places.where("first_doc < last_doc").select("run", "first_doc"), "repeated-runs")
    later = runs.join(repeated, "run").where("doc_id > first_doc")
    covered = later.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("run").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                kept, removed = (None, 0) if text.as_py() is None else without_repeats(
                    text.as_py(), set(runs.as_py() or ()), min_sentences, min_words)
                texts.append(kept)
                counts.append(removed)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32())],
                                             names=["doc_id", "text", "removed_sentences"])

    judged = rows.join(covered, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "runs")
    return judged.mapInArrow(cut, "doc_id long, text string, removed_sentences int")
