"""Token ids of words that occur again and again."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

CACHED_WORDS = 400_000
CACHED_LENGTH = 40


class WordCache(dict):
    """Ids of words by their text, as bytes; ``encode`` is asked once for each new word.

    Holds up to ``capacity`` words of up to ``CACHED_LENGTH`` characters. When it is full, the older half goes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], capacity: int = CACHED_WORDS) -> None:
        super().__init__()
        self.encode = encode
        self.capacity = capacity

    def ids_of(self, words: list[str]) -> bytes:
        """The ids of all words in turn."""
        found = list(map(self.get, words))
        if None not in found:
            return b"".join(found)
        new = list({w for w, ids in zip(words, found) if ids is None})
        if len(new) + len(self) > self.capacity:
            for w in list(islice(self, len(self) // 2 + 1)):
                del self[w]
            new = list({w for w in words if w not in self})
        self.update(zip(new, self.encode(new)))
        ids = b"".join(map(self.__getitem__, words))
        for w in new:
            if len(w) > CACHED_LENGTH:
                del self[w]
        return ids
