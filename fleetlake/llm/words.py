"""Words of many texts at once, as NumPy arrays over Arrow string buffers.

A word is a maximal run of word bytes.  The classes below keep every byte of a
multi-byte UTF-8 character on the same side, so byte runs are character runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
PIECE_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Letters, digits and everything outside ASCII.
ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A) & (_BYTES < 0x80) | (_BYTES >= 0x80)
#: Everything but ASCII white space.
SPACED = ~((_BYTES == 0x20) | (_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Lower-cases A-Z and keeps all other bytes.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every bit over the word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 16
_POWERS = np.concatenate([[np.uint64(1)], np.full(_BLOCK - 1, _BASE)]).cumprod(dtype=np.uint64)


@dataclass
class Words:
    """Words of a run of texts: byte bounds, and where each text's words begin (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Slices of whole texts with at most `limit` bytes each, or one text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after another, and the bounds of each; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def find_words(texts: pa.Array, kind: np.ndarray = ALNUM) -> Words:
    """Words of each text with 64-bit hashes of their bytes, A-Z lower-cased."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    step = np.diff(inside.view(np.int8))  # 1 where a word begins, -1 where one ended
    cut = bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]  # words that touch across the border of two texts
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    if len(cut):
        cut = np.unique(cut)
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return Words(starts, ends, np.searchsorted(starts, bounds), _hashes(LOWER[data[inside[1:-1]]], ends - starts))


def _hashes(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each word; `letters` are the words' bytes without what stands between."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    value = _BYTE_CODE[letters] * _POWERS[place & (_BLOCK - 1)]
    if sizes.max() > _BLOCK:
        value *= mix((place // _BLOCK).astype(np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(value, first) + sizes.astype(np.uint64))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `n` words of each text, and bounds per text.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    count = words.counts()
    made = np.where(count >= n, count - n + 1, (count > 0).astype(count.dtype))
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], made)
    left = np.repeat(np.minimum(count, n), made)
    out = left.astype(np.uint64)
    hashes = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    short = bool((left < n).any())
    for k in range(n):
        h = hashes[at + k]
        out = out * np.uint64(0x9FB21C651E98DF25) + (np.where(left > k, h, np.uint64(0)) if short else h)
        out ^= out >> np.uint64(29)
    return mix(out), first
