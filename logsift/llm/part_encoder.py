"""Encode many texts by the parts they share."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import accumulate, chain, compress, pairwise
from operator import not_

import numpy as np


class PartEncoder:
    """Token ids of texts that are cut into parts a tokenizer treats on their own.

    Words repeat, so most parts of a batch have been encoded before.  New ones are encoded
    together by ``encode``.  The cache starts anew when it holds ``limit`` parts, and long
    parts, which rarely repeat, leave it after their batch, so memory stays
    bounded, at about 200 MB.
    """

    LONG = 48

    def __init__(self, encode: Callable[[list], Sequence[Sequence[int]]], limit: int = 1_000_000):
        self.encode = encode
        self.limit = limit
        self.known: dict[Hashable, bytes] = {}

    def __call__(self, texts: list[list]) -> list[np.ndarray]:
        """The ids of each text, given as its parts in order."""
        found = [list(map(self.known.get, parts)) for parts in texts]
        fresh = list({part for parts, ids in zip(texts, found) for part in compress(parts, map(not_, ids))})
        known = self._learn(fresh, chain.from_iterable(texts))
        out = [
            np.frombuffer(b"".join([own or known[part] for own, part in zip(ids, parts)]), np.uint32)
            for parts, ids in zip(texts, found)]
        self._forget(fresh)
        return out

    def each(self, parts: list) -> list[bytes]:
        """The ids of each of these distinct parts, 4 bytes to an id."""
        found = list(map(self.known.get, parts))
        fresh = list(compress(parts, map(not_, found)))
        known = self._learn(fresh, parts)
        out = [own or known[part] for own, part in zip(found, parts)]
        self._forget(fresh)
        return out

    def _learn(self, fresh: list, in_use: Iterable) -> dict[Hashable, bytes]:
        """The cache with new parts added; a full one keeps only the parts in use."""
        if len(self.known) + len(fresh) > self.limit:
            self.known = {part: self.known[part] for part in in_use if part in self.known}
        if fresh:
            encoded = self.encode(fresh)
            data = np.fromiter(chain.from_iterable(encoded), np.uint32).tobytes()
            ends = accumulate((4 * len(ids) for ids in encoded), initial=0)
            self.known.update((part, data[a:b]) for part, (a, b) in zip(fresh, pairwise(ends), strict=True))
        return self.known

    def _forget(self, fresh: list) -> None:
        for part in fresh:
            if len(part) > self.LONG:
                del self.known[part]
