"""Words, word hashes and word n-gram hashes of many texts at once.

A batch of texts is one flat run of UTF-8 bytes.  Word borders and 64-bit word
hashes come from whole-array operations over those bytes, so the cost per word
is a few nanoseconds and no Python object is made for a word.  Letters A-Z
count as a-z.  Two different words share a hash with a chance near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_P = np.uint64(0x9E3779B97F4A7C1D)
_P_INVERSE = np.uint64(pow(0x9E3779B97F4A7C1D, -1, 1 << 64))

#: Words are runs of anything but spaces, tabs and line ends.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of digits, letters and characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word; no two inputs meet."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def _byte_values(cased: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)) | np.uint64(1)
    if not cased:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_VALUES = {cased: _byte_values(cased) for cased in (False, True)}
_UP, _DOWN = _powers(_P, BLOCK), _powers(_P_INVERSE, BLOCK)


class Words(NamedTuple):
    """Words of a run of texts: those of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray,
                cuts: np.ndarray | None = None, cased: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``, with byte borders.

    ``cuts`` are further places at which a new word begins.  ``cased`` tells
    A-Z from a-z.
    """
    values = _VALUES[cased]
    inside = in_word[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after[:-1] = inside
    for borders in (offsets,) if cuts is None else (offsets, cuts):
        before[borders] = False
        after[borders] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(int(np.searchsorted(ends, base + BLOCK, "right")), done + 1)
        a, b = starts[done:upto] - base, ends[done:upto] - base
        size = int(b[-1])
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_P, size), _powers(_P_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base:base + size]] * up[:size], out=sums[1:])
        hashes[done:upto] = mix((sums[b] - sums[a]) * down[a])
        done = upto
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def text_blocks(texts: pa.Array, limit: int = 4 * BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of whole texts of about ``limit`` bytes.

    Yields the index of the first text, the bytes and the text borders within
    them.  Null texts are empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1, i + 1)
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def row_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of word hashes, given column by column."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total *= _P
        total += column
    return mix(total)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring words; runs may cross text borders."""
    size = max(len(hashes) - n + 1, 0)
    return row_hashes([hashes[i:i + size] for i in range(n)])
