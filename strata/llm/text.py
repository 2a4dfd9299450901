"""Small text helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, A-Z lower-cased; null gives none."""
    return text.encode().lower().split() if text else []


def fold_of(id_col: str, folds: int = 5) -> Column:
    """Stable fold of a row: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def fresh_name(wanted: str, taken: list[str]) -> str:
    """``wanted``, lengthened until no existing column has that name (in any case)."""
    used = {c.lower() for c in taken}
    while wanted.lower() in used:
        wanted += "_"
    return wanted


def gram_windows(texts: list[bytes], order: int, size: int = 1 << 19
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every byte of ``texts`` with the ``order`` bytes before it, in windows of bounded size.

    Yields ``(grams, rows, starts)``: ``grams`` packs the preceding bytes and the
    byte itself into one integer (the byte lowest), ``rows`` are the texts that
    have bytes in this window, in order, and ``starts`` where each begins in it.
    A text starts after ``order`` zero bytes, so no context crosses texts, and a
    long text simply spans several windows.  ``order`` is at most 7.
    """
    pad = bytes(order)
    data = np.frombuffer(b"".join(part for t in texts for part in (pad, t)), np.uint8)
    lengths = np.fromiter((len(t) for t in texts), np.int64, len(texts))
    ends = np.cumsum(lengths + order)
    begins = ends - lengths
    for low in range(0, len(data), size):
        high = min(len(data), low + size)
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(begins, high, "left")
        rows = np.arange(first, last)
        from_, to = np.maximum(begins[rows], low), np.minimum(ends[rows], high)
        rows, from_, to = rows[to > from_], from_[to > from_], to[to > from_]
        if not len(rows):
            continue
        left = max(0, low - order)
        piece = data[left:high].astype(np.uint64)
        grams = np.zeros(high - low, np.uint64)
        for back in range(order, -1, -1):
            lag = piece[max(0, low - left - back):high - left - back]
            grams <<= np.uint64(8)
            grams[len(grams) - len(lag):] |= lag
        keep = np.zeros(high - low + 1, np.int8)
        np.add.at(keep, from_ - low, 1)
        np.add.at(keep, to - low, -1)
        inside = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
        starts = np.concatenate([[0], np.cumsum(to - from_)[:-1]])
        yield grams[inside], rows, starts


class GramTable:
    """A fixed hash table from distinct 64-bit keys to their positions, looked up in bulk."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.place = np.full(1 << bits, -1, np.int32)
        todo = np.arange(len(keys))
        slot = self._slot(keys)
        while len(todo):
            free = self.place[slot] < 0
            self.place[slot[free]] = todo[free]  # of several keys for one slot the last stays
            self.keys[slot[free]] = keys[todo[free]]
            left = self.place[slot] != todo
            todo, slot = todo[left], (slot[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 for a key that is not in the table."""
        slot = self._slot(keys)
        found = self.place[slot]
        other = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        slot = slot[other]
        while len(other):
            slot = (slot + 1) & self.mask
            now = self.place[slot]
            found[other] = now
            again = (now >= 0) & (self.keys[slot] != keys[other])
            other, slot = other[again], slot[again]
        return found
