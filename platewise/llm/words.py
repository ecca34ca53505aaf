"""Words and word n-grams of whole text batches as 64-bit hashes, with numpy.

A batch of texts is handled as one byte buffer, so a task spends its time in
array operations instead of on one Python string per word.  Hashes are
polynomials over random byte values modulo 2**64, mixed at the end; two
different words or n-grams get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_EXACT = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


class Words(NamedTuple):
    """The words of a block: their hashes, their byte offsets in ``data``, and
    per text the place of its first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def word_bytes(pattern: str) -> np.ndarray:
    """Which bytes belong to words: ``pattern`` is a regular expression for one
    character; every byte of a character beyond ASCII counts as a word byte."""
    ascii_bytes = [bool(re.fullmatch(pattern, chr(b))) for b in range(128)]
    return np.array(ascii_bytes + [True] * 128)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash, so that its low and high bits both vary."""
    h = (h ^ (h >> np.uint64(32))) * _JOIN
    h = (h ^ (h >> np.uint64(29))) * _BASE
    return h ^ (h >> np.uint64(32))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if n > len(_powers[0]):
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            table = np.cumprod(steps, dtype=np.uint64)
            if n > 4 * BLOCK_BYTES:
                return table, np.cumprod(np.where(np.arange(n) == 0, np.uint64(1), _INVERSE),
                                         dtype=np.uint64)
            _powers[k] = table
    return _powers[0][:n], _powers[1][:n]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of about BLOCK_BYTES: (first row, end
    row, UTF-8 bytes, byte offset of each text and of the end).  A null text is
    an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    raw = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(raw):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(raw))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hashed_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray,
                 fold: bool = True) -> Words:
    """The words of a block's texts; no word reaches over the end of a text.
    ``fold`` reads A-Z as a-z."""
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    power, inverse = _powers_to(len(data))
    values = (_FOLDED if fold else _EXACT)[data]
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(values * power, dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words, by its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    count = len(hashes) - n + 1
    total = hashes[:count].copy()
    for k in range(1, n):
        total *= _BASE
        total += hashes[k:k + count]
    return mix(total + np.uint64(n))
