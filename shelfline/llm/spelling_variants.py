"""Words grouped with their variants in spelling, which differ by one letter.

Letters are dealt to a few symbols. Words that differ by one edit still do so, or not at
all, in these symbols, so all one-edit neighbours of a word's reduced form are few and can be looked up
among the reduced words. What meets there is then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import staged

SYMBOLS = 5
LONG_WORD = 64
_HELD_WORDS = 500_000
_RUN = re.compile("[a-zÀ-ÿ]+")
# In UTF-8, the letters from U+00C0 to U+00FF begin with this byte, and all other letters beyond ASCII with others.
_LATIN = 0xC3
_OTHER_LEADS = bytes(b for b in range(0xC0, 0x100) if b != _LATIN)
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
# An odd factor has an inverse among the 64-bit numbers, so that letters can be taken out of a hash.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def words_of(text: bytes) -> list[bytes]:
    """The runs of Latin letters in a UTF-8 text, A to Z in small letters."""
    if len(text.translate(None, _OTHER_LEADS)) == len(text):
        return text.translate(_LETTERS).split()
    return [w.encode() for w in _RUN.findall(text.lower().decode())]


def count_words(docs: DataFrame, min_length: int, text_column: str = "text") -> DataFrame:
    """``word``, ``n``: how often each word of at least ``min_length`` letters occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [(w.decode(), n) for w, n in held.items() if len(w) >= min_length]
            words = [(w, n) for w, n in words if len(w) >= min_length]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(words_of(text.as_py()))
                if len(held) > _HELD_WORDS:
                    yield counted()
        yield counted()

    texts = docs.select(F.col(text_column).cast("binary").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def deal_letters(vocabulary: DataFrame, symbols: int = SYMBOLS) -> dict[str, int]:
    """A symbol (from 1) for each letter, so that all symbols are about equally frequent."""
    # As many rows as the alphabet has letters.
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    load, symbol_of = [0] * symbols, {}
    for letter, n in sorted(letters, key=lambda r: (-r[1], r[0])):
        lightest = load.index(min(load))
        load[lightest] += n
        symbol_of[letter] = lightest + 1
    return symbol_of


def reduced_forms(word: str, symbol_of: dict[str, int], symbols: int) -> np.ndarray:
    """Hashes of a word's reduced form (first) and of all forms one edit away from it.

    The hash is a sum over letters, so each edit costs the same however long the word is.
    """
    own = np.array([symbol_of[c] for c in word], np.uint64)
    factors = np.full(len(own) + 1, _FACTOR, np.uint64)
    factors[0] = 1
    factors = np.cumprod(factors)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * factors[:-1])])
    whole = before[-1]
    after, any_symbol = whole - before, np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    removed = before[:-1] + after[1:] * np.uint64(_INVERSE)
    replaced = whole + (any_symbol - own) * factors[:-1]
    inserted = before + any_symbol * factors + after * np.uint64(_FACTOR)
    return np.concatenate([whole[None], removed, replaced.ravel(), inserted.ravel()]).view(np.int64)


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n`` for all pairs of words that differ by one letter more, less or other.

    ``vocabulary`` has ``word`` and ``n``, a row for each word. Every pair is found in both directions.
    Words of more than ``LONG_WORD`` letters have very many neighbours, so they are looked up under a short name.
    """
    symbol_of, length = deal_letters(vocabulary, symbols), F.length("word")
    short = _meeting(vocabulary.where(length <= LONG_WORD).select(F.col("word").alias("name"), "word", "n"), symbol_of, symbols)
    found = short.select(F.col("name").alias("word"), "n", F.col("near_name").alias("near"), "near_n")
    named = vocabulary.where(length >= LONG_WORD).select(F.sha2("word", 256).alias("name"), "word", "n")
    met = _meeting(named, symbol_of, symbols).join(named.select("name", "word").hint("merge"), "name").join(
        named.select(F.col("name").alias("near_name"), F.col("word").alias("near")).hint("merge"), "near_name")
    long = met.where(F.greatest(length, F.length("near")) > LONG_WORD).select("word", "n", "near", "near_n")
    return found.unionByName(long).where(F.levenshtein("word", "near", 1) == 1)


def _meeting(words: DataFrame, symbol_of: dict[str, int], symbols: int) -> DataFrame:
    """``name``, ``n``, ``near_name``, ``near_n`` where a form around the first word is the second one's reduced form."""

    def forms(of: slice) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    some = batch.slice(at, 1000)
                    keys = [np.unique(reduced_forms(w, symbol_of, symbols)[of]) for w in some.column(1).to_pylist()]
                    owner = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), some.column(0).take(owner), some.column(2).take(owner)],
                                                     names=["key", "name", "n"])
        return reduce

    around = words.mapInArrow(forms(slice(None)), "key long, name string, n long")
    reduced = words.mapInArrow(forms(slice(1)), "key long, near_name string, near_n long")
    # Spark takes the forms to be as few as the words and would broadcast them, so the join is named.
    return around.join(reduced.hint("merge"), "key").drop("key")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, text_column: str = "text") -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` for every word of the texts.

    Words are runs of Latin letters (A to Z in small letters) with at least ``min_length`` letters and
    ``min_count`` occurrences. Words are near if one letter more, less or other tells them apart. The ``form`` of
    a word is its most frequent near word (ties: the first in code-point order), if that occurs at least ``times`` as
    often (more than once as often); else null. ``root`` is where the forms lead in the end. Null and empty texts have no
    words, and an empty table gives an empty result. Other columns are not read.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    vocabulary = staged(count_words(docs, min_length, text_column).where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * times
    judged = staged(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return judged.join(_roots(judged), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(judged: DataFrame) -> DataFrame:
    """``word``, ``root`` of words with a form. Each round doubles the steps taken, and counts grow with each step, so there are few."""
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
