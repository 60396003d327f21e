"""How much more a text resembles target texts than the whole corpus: cross-entropy difference.

Two language models with one vocabulary and the same weights are counted: one over the
target texts, one over all texts. Each mixes how often a word follows the one before
it, how often it occurs at all, and a small probability that every unseen word has. A text's
score is the mean over its words of the background model's loss minus the target model's
loss, in bits. The text's own words are left out of both models; otherwise every target
text would resemble the target.

The counts grow with the corpus and are never gathered in one place. Texts are dealt
into packs of some megabytes, one to a task. A pack sends each of its words and word pairs once,
with its count, to the bucket that adds it up, and gets the totals over all packs back.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACK_BYTES = 8 << 20
PAIR_WEIGHT, WORD_WEIGHT, UNSEEN_WEIGHT = 0.4, 0.5, 0.1
UNSEEN = 2.0**-20

_START = 1 << 40  # stands before the first word of every text
_ANY = np.uint64(0)  # the key that counts all words
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS = 56
_COUNTS = "pack int, bucket int, grams binary, n_all binary, n_target binary"
_TOTALS = "pack int, bucket int, n_all binary, n_target binary"


class _Pack(NamedTuple):
    """The texts of a pack as tokens, which are each text's start and its words, and the keys of their n-grams."""

    ids: pa.ChunkedArray
    n_words: np.ndarray  # of each text
    is_target: np.ndarray  # of each text
    text: np.ndarray  # the text of each token
    word: np.ndarray  # which tokens are words
    token_keys: np.ndarray
    pair_keys: np.ndarray  # of each word and the token before it


def _read_pack(rows: pa.Table) -> _Pack:
    named = rows.filter(rows["names_target"])["doc_id"].combine_chunks()
    texts = rows.filter(pc.invert(rows["names_target"]))
    n_tokens = pc.list_value_length(texts["words"]).to_numpy().astype(np.int64)
    hashes = pc.list_flatten(texts["words"]).to_numpy().view(np.uint64)
    is_word = np.ones(len(hashes), bool)
    is_word[np.cumsum(n_tokens) - n_tokens] = False
    word = np.flatnonzero(is_word)
    shift = np.uint64(64 - _KEY_BITS)
    return _Pack(texts["doc_id"], n_tokens - 1, pc.is_in(texts["doc_id"], value_set=named).to_numpy(),
                 np.repeat(np.arange(len(n_tokens)), n_tokens), word,
                 hashes >> shift, (hashes[word - 1] * _FACTOR + hashes[word]) >> shift)


def _count(pack: _Pack, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the chosen texts in ascending order, and how often each occurs; the first one is any word."""
    tokens = chosen[pack.text]
    words = tokens[pack.word]
    keys = np.concatenate([[_ANY], pack.token_keys[tokens], pack.pair_keys[words]], dtype=np.uint64)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    n = np.diff(first, append=len(keys))
    n[0] = words.sum()
    return keys[first], n


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: high bytes are mostly zero and compress."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)


def _packed_counts(n: np.ndarray) -> bytes:
    """Counts, which are mostly small, in about a bit each."""
    return zlib.compress(_packed(n), 1)


def _unpacked_counts(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpacked(zlib.decompress(c.as_buffer())) for c in column]).astype(np.int64)


def _gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task; None if there are none."""
    some = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(some) if some else None


def _sent(packs: list[int], buckets: list[int], **columns: list[bytes]) -> list[pa.RecordBatch]:
    """Rows from packs to buckets or back, in batches of some megabytes."""
    numbers = {"pack": pa.array(packs, pa.int32()), "bucket": pa.array(buckets, pa.int32())}
    return pa.table(numbers | {name: pa.array(c, pa.binary()) for name, c in columns.items()}).to_batches(max_chunksize=64)


def _send_counts(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pack's n-grams and counts, a row for each bucket; buckets are equal ranges of keys."""
    edges = np.array([(b << _KEY_BITS) // buckets for b in range(buckets)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _gathered(batches)
        if rows is None:
            return
        pack = _read_pack(rows)
        grams, n_all = _count(pack, np.ones(len(pack.n_words), bool))
        wanted, n = _count(pack, pack.is_target)
        n_target = np.zeros_like(n_all)
        n_target[np.searchsorted(grams, wanted)] = n
        ends = [*np.searchsorted(grams, edges), len(grams)]
        parts = {b: slice(i, j) for b, (i, j) in enumerate(zip(ends, ends[1:])) if i < j}
        yield from _sent([rows["pack"][0].as_py()] * len(parts), list(parts),
                         grams=[_packed(np.diff(grams[p], prepend=np.uint64(0))) for p in parts.values()],
                         n_all=[_packed_counts(n_all[p]) for p in parts.values()],
                         n_target=[_packed_counts(n_target[p]) for p in parts.values()])

    return send


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts over all packs of each n-gram of one bucket, for each pack in the order in which it sent them."""
    sent = _gathered(batches)
    if sent is None:
        return
    grams = [np.cumsum(_unpacked(g.as_buffer()), dtype=np.uint64) for g in sent["grams"]]
    ends = np.cumsum([len(g) for g in grams])[:-1]
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = {}
    for name in ("n_all", "n_target"):
        n = np.bincount(place, _unpacked_counts(sent[name]))
        totals[name] = [_packed_counts(t) for t in np.split(n[place], ends)]
    yield from _sent(sent["pack"].to_pylist(), sent["bucket"].to_pylist(), **totals)


def _places(grams: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in ``grams``; looked up in ascending order, which is several times faster."""
    order = np.argsort(keys)
    places = np.empty(len(keys), np.int64)
    places[order] = np.searchsorted(grams, keys[order])
    return places


def _own_counts(text: np.ndarray, place: np.ndarray, n_grams: int) -> np.ndarray:
    """How often each n-gram occurs in its own text."""
    _, back, n = np.unique(text * n_grams + place, return_inverse=True, return_counts=True)
    return n[back]


def _bits(tokens: np.ndarray, pairs: np.ndarray, word: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """The loss of each word, from how often each token, each pair and any word occur elsewhere."""
    before = tokens[word - 1]
    by_word = tokens[word] / np.maximum(n_words, 1)
    by_pair = np.where(before > 0, pairs / np.maximum(before, 1), by_word)
    return -np.log2(PAIR_WEIGHT * by_pair + WORD_WEIGHT * by_word + UNSEEN_WEIGHT * UNSEEN)


def _score_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of a pack's texts, from their rows and those with the totals of its n-grams."""
    rows = _gathered(batches)
    if rows is None:
        return
    is_total = pc.is_valid(rows["bucket"])
    pack = _read_pack(rows.filter(pc.invert(is_total)))
    totals = rows.filter(is_total).sort_by("bucket")
    everything = np.ones(len(pack.n_words), bool)
    grams, _ = _count(pack, everything)
    token, pair, text = _places(grams, pack.token_keys), _places(grams, pack.pair_keys), pack.text[pack.word]
    own_tokens, own_pairs = _own_counts(pack.text, token, len(grams)), _own_counts(text, pair, len(grams))
    losses = {}
    for model, counted in (("target", pack.is_target), ("all", everything)):
        n = _unpacked_counts(totals[f"n_{model}"])
        bits = _bits(n[token] - own_tokens * counted[pack.text], n[pair] - own_pairs * counted[text], pack.word,
                     (n[0] - pack.n_words * counted)[text])
        mean = np.bincount(text, bits, len(everything)) / np.maximum(pack.n_words, 1)
        losses[model] = pa.array(mean, mask=pack.n_words == 0)
    yield from pa.table({"doc_id": pack.ids, "n_tokens": pa.array(pack.n_words, pa.int64()),
                         "target_loss": losses["target"], "background_loss": losses["all"]}).to_batches()


def _word_hashes(text: Column) -> Column:
    """The text's start and its words between ASCII white space, as 64-bit hashes."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.concat(F.array(F.lit(_START).cast("long")), F.transform(words, lambda w: F.xxhash64(w)))


def score_texts(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                pack_bytes: int = PACK_BYTES) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss``, ``score`` for every row of ``docs``.

    ``target_ids`` has the ids of the target texts, in a column of the same name; null names
    none. Tokens are words between ASCII white space, and losses are bits per word; a higher
    score means closer to the target. Texts that are null or without words have no tokens,
    and null losses and score. Rows with the same id are scored each, and are all targets if it
    is one. A task holds about ``pack_bytes`` of text; more suit larger corpora, since
    packs times buckets rows are exchanged.
    """
    text = F.col(text_column).cast("string")
    packs = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // pack_bytes + 1
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.lit(False).alias("names_target")).union(
        target_ids.where(F.col(id_column).isNotNull()).select(F.col(id_column), F.lit(None).cast("string"), F.lit(True)))
    # Rows without an id are dealt by their text, or all of them would meet in one pack.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = rows.withColumn("pack", F.pmod(key, F.lit(packs)).cast("int"))

    def in_packs(df: DataFrame) -> DataFrame:
        return df.repartitionById(packs, F.col("pack")).withColumn("words", _word_hashes(F.col("text"))).drop("text")

    counts = in_packs(dealt).mapInArrow(_send_counts(packs), _COUNTS)
    totals = counts.repartitionById(packs, F.col("bucket")).mapInArrow(_add_up, _TOTALS)
    kind = dealt.schema["doc_id"].dataType.simpleString()
    scored = in_packs(dealt.unionByName(totals, allowMissingColumns=True)).mapInArrow(
        _score_pack, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("background_loss") - F.col("target_loss"))
