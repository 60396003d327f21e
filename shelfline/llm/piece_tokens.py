"""SentencePiece ids of whole texts, and the texts back from their ids.

Texts are cut into the pieces of a vocabulary whose scores add up to the most.
The search runs along the text once. It keeps the positions that a piece may
still reach and where each was best entered from; as soon as all of these paths go
through one boundary, the ids before it are final and are let go.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.llm.word_cache import CACHED_WORDS, WordCache

BLANK = "▁"
_UNKNOWN_PENALTY = 10.0
_NEVER = float("-inf")
_LOOK_EVERY = 64
_CHUNK = re.compile(r" *[^ ]+| +")


class PieceModel:
    """The pieces of a SentencePiece model with byte fallback."""

    def __init__(self, model_file: str, cached_words: int = CACHED_WORDS) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.pieces: dict[str, tuple[float, int]] = {}
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes_of: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.pieces[piece] = (model.get_score(i), i)
                self.bytes_of.append(piece.replace(BLANK, " ").encode())
        self.longest = max(map(len, self.pieces))
        self.unknown = min(s for s, _ in self.pieces.values()) - _UNKNOWN_PENALTY
        # Beginnings of pieces that are no pieces themselves can never win.
        begun = {p[:k]: (_NEVER, 0) for p in self.pieces for k in range(1, len(p))}
        self.table = begun | {p[0]: (self.unknown, -1 - ord(p[0])) for p in begun} | self.pieces
        if any(BLANK in p.lstrip(BLANK) or "\n" in p[1:] for p in self.pieces):
            raise ValueError("pieces must not go on after a word's end")
        # No piece holds the end of one word and the start of the next, so words have ids of their own.
        self.words = WordCache(lambda words: [self._ids(w if w[0] == "\n" else BLANK + w) for w in words], cached_words)
        self.chunks = WordCache(lambda chunks: [self._ids(c.replace(" ", BLANK)) for c in chunks])

    def segment(self, text: str) -> Iterator[list[int]]:
        """The ids of the best pieces of ``text``, given out as they become final."""
        table, longest, end = self.table, self.longest, len(text)
        # For each position since the last final boundary: its best score, the position before it, the piece between.
        final, at, score, entered, piece = 0, 0, [0.0], [0], [0]
        while at < end:
            stop = min(end, at + _LOOK_EVERY)
            more = min(end, stop + longest) + 1 - final - len(score)
            score += [_NEVER] * more
            entered += [0] * more
            piece += [0] * more
            for at in range(at, stop):
                here = score[at - final]
                if here == _NEVER:
                    continue
                for to in range(at + 1, min(end, at + longest) + 1):
                    found = table.get(text[at:to])
                    if found is None:
                        if to > at + 1:
                            break
                        found = (self.unknown, -1 - ord(text[at]))
                    total = here + found[0]
                    if total > score[to - final]:
                        score[to - final], entered[to - final], piece[to - final] = total, at, found[1]
            at = stop
            live = {p for p in range(at, min(end, at + longest - 1) + 1) if score[p - final] != _NEVER}
            while len(live) > 1:
                last = max(live)
                live.remove(last)
                live.add(entered[last - final])
            boundary = p = live.pop()
            ids = []
            while p > final:
                ids.append(piece[p - final])
                p = entered[p - final]
            yield ids[::-1]
            if boundary > final:
                done = boundary - final
                del score[:done], entered[:done], piece[:done]
                final = boundary

    def _ids(self, text: str) -> bytes:
        ids = [i for some in self.segment(text) for i in some]
        if min(ids) < 0:  # characters without a piece are spelled in bytes
            spelled = [[i] if i >= 0 else self.byte_ids[list(chr(-1 - i).encode())].tolist() for i in ids]
            ids = [i for some in spelled for i in some]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, as if a blank stood before it."""
        if not text:
            return np.empty(0, np.int32)
        if BLANK in text:  # the character that stands for a blank in pieces is spelled in bytes
            parts = [self.chunks.ids_of(_CHUNK.findall(p)) for p in (" " + text).split(BLANK)]
            ids = self.byte_ids[list(BLANK.encode())].tobytes().join(parts)
        elif "  " in text or " \n" in text or text[0] in " \n" or text[-1] == " ":
            ids = self.chunks.ids_of(_CHUNK.findall(" " + text))
        else:
            ids = self.words.ids_of(text.replace("\n", " \n").split(" "))
        return np.frombuffer(ids, "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD, and unknown ids nothing."""
        known = self.bytes_of
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(known):
            ids = ids[(ids >= 0) & (ids < len(known))]
        joined = b"".join(map(known.__getitem__, ids.tolist()))
        return joined.removeprefix(b" ").decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def piece_model(model_file: str, cached_words: int = CACHED_WORDS) -> PieceModel:
    """One model for all tasks of a Python worker, so that they share its known words."""
    return PieceModel(model_file, cached_words)


def _as_lists(ids: list[np.ndarray | None]) -> pa.ListArray:
    """Arrays of ids as an Arrow column, without a Python object for each id."""
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([0 if i is None else len(i) for i in ids], out=offsets[1:])
    flat = np.concatenate([i for i in ids if i is not None] or [np.empty(0, np.int32)])
    return pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()), mask=pa.array([i is None for i in ids]))


def encode_pieces(text: Column, model_file: str) -> Column:
    """Ids (array of int) of each whole text; null stays null, an empty text has no ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = piece_model(model_file)
        return _as_lists([None if t is None else model.encode(t) for t in texts.to_pylist()])

    return encode(text)


def encode_and_restore(text: Column, model_file: str, cached_words: int = 1_000_000) -> Column:
    """``ids`` of each whole text and ``restored``, whether they decode to it; both null for null.

    Each text is encoded once, and its ids are decoded where they are. A worker keeps the ids of up
    to ``cached_words`` words, which take about 250 MB.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(texts: pa.Array) -> pa.Array:
        model, plain = piece_model(model_file, cached_words), texts.to_pylist()
        ids = [None if t is None else model.encode(t) for t in plain]
        restored = [None if t is None else model.decode(i) == t for t, i in zip(plain, ids)]
        return pa.StructArray.from_arrays([_as_lists(ids), pa.array(restored, pa.bool_())], names=["ids", "restored"])

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of each array of ids; null stays null. Restores every text that was encoded. Null ids are left out."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        model = piece_model(model_file)
        return pa.array([model.decode(i.values.drop_null().to_numpy()) if i.is_valid else None for i in arrays], pa.string())

    return decode(ids)
