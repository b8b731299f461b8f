"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than ASCII white space, which is also a run of
characters, since UTF-8 never uses those bytes inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21

# Mixed into hashes of words where a second, independent hash is needed.
SECOND_SEED = 0xD1B54A32D192ED03
_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = _SPACE.copy()
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = _PLAIN[128:] = True


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` up to ``last``.

    ``data`` holds their bytes and ``texts`` where each begins, with the end
    added; ``starts`` and ``ends`` hold the bytes of each word, and ``words``
    how many words come before each text, with their number added.
    """

    first: int
    last: int
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.last - self.first), np.diff(self.words))


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in blocks; NULL counts as the empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    every = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield split(first, last, every[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def split(first: int, last: int, data: np.ndarray, texts: np.ndarray) -> Block:
    """A block of texts, of which each ends where the next begins."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = texts[(texts > 0) & (texts < len(data))]  # a word ends with its text
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    starts = np.flatnonzero(begins)
    return Block(first, last, data, texts, starts, np.flatnonzero(ends),
                 np.searchsorted(starts, texts, side="left"))


def plain(block: Block) -> Block:
    """The same texts in lower case and without ASCII punctuation; words of nothing else go.

    Capitals are A-Z and U+00C0 to U+00DE, whose second byte lies 32 below that of the small letter.
    """
    kept = _PLAIN[block.data]
    before = np.concatenate(([0], np.cumsum(kept)))
    data = _LOWER[block.data[kept]]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[accented] += 32
    return split(block.first, block.last, data, before[block.texts])


@cache
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate(
            ([np.uint64(1)], np.full((1 << log_size) - 1, base, dtype=np.uint64))))
            for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(33)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices of ``values`` from each start to its end; equal slices hash alike."""
    powers, inverse = _powers(max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])
