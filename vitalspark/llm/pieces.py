"""Token ids of texts, put together from a cache of the pieces that texts consist of."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, repeat

import numpy as np


class PieceCache:
    """Encodes texts piece by piece and looks up the ids of pieces seen before.

    ``split`` cuts a text where no token can cross, and ``encode`` gives the ids
    of many pieces at once. When the cache holds ``limit`` pieces, the half that was not used for longest is dropped,
    which bounds memory and changes no result. A worker keeps its cache from task to task.
    """

    def __init__(self, split: Callable[[str], list], encode: Callable[[Sequence], Iterable[Sequence[int]]],
                 limit: int = 500_000, chunk_chars: int = 1_000_000) -> None:
        self.split, self.encode, self.limit, self.chunk_chars = split, encode, limit, chunk_chars
        self.chunk = 0
        self.index: dict = {}
        self.ids = np.empty(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)  # ends[i] is where piece i starts and piece i - 1 ends
        self.used = np.zeros(1 << 16, dtype=np.int64)  # the last chunk of texts that had the piece

    def _drop_half(self) -> None:
        """Keep the pieces that were used last."""
        count = len(self.index)
        kept = np.zeros(count, dtype=bool)
        kept[np.argsort(self.used[:count], kind="stable")[count // 2:]] = True
        sizes = np.diff(self.ends[:count + 1])
        ids = self.ids[:self.ends[count]][np.repeat(kept, sizes)]
        self.ids[:len(ids)] = ids
        self.index = {piece: i for i, piece in enumerate(piece for piece, keep in zip(self.index, kept.tolist(), strict=True) if keep)}
        self.ends[1:len(self.index) + 1] = np.cumsum(sizes[kept])
        self.used[:len(self.index)] = self.used[:count][kept]

    def _add(self, pieces: list) -> None:
        count = len(self.index)
        found = list(self.encode(pieces))
        ends = self.ends[count] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        while count + len(pieces) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.used = np.concatenate([self.used, np.zeros_like(self.used)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.ends[count]:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32)
        self.ends[count + 1:count + 1 + len(pieces)] = ends
        self.index.update(zip(pieces, range(count, count + len(pieces)), strict=True))

    def texts(self, texts: Iterable[str]) -> Iterable[np.ndarray]:
        """The ids of each text, in order."""
        held, chars = [], 0
        for text in texts:
            held.append(text)
            chars += len(text)
            if chars >= self.chunk_chars:
                yield from self._some(held)
                held, chars = [], 0
        yield from self._some(held)

    def _some(self, texts: list[str]) -> Iterable[np.ndarray]:
        if len(self.index) >= self.limit:
            self._drop_half()
        self.chunk += 1
        split = [self.split(text) for text in texts]
        counts = np.cumsum([0, *map(len, split)])
        pieces = [piece for part in split for piece in part]
        at = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(at < 0)
        if len(new):
            self._add(list(dict.fromkeys(pieces[i] for i in new)))
            at[new] = [self.index[pieces[i]] for i in new]
        self.used[at] = self.chunk
        del split, pieces
        starts = self.ends[at]
        sizes = self.ends[at + 1] - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        for first, last in zip(ends[counts[:-1]], ends[counts[1:]], strict=True):
            yield ids[first:last]
