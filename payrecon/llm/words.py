"""Words of many texts at once, as 64-bit hashes in arrays.

A word's hash is a polynomial over its bytes with random coefficients, taken from running
sums, so that a batch of texts costs a few array operations instead of a step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SLAB = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64)
for _upper in range(65, 91):  # A to Z count as lower case
    _BYTES[_upper] = _BYTES[_upper + 32]

# True for bytes between words. Bytes of multi-byte characters always belong to words.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers; different numbers stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def hash_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, and where each text's words begin."""
    hashes, starts, at, end = [], [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + _SLAB, end)
        while stop < end and not between[data[stop]]:  # cut before a separator, or where a text ends
            ahead = np.flatnonzero(between[data[stop : stop + 4096]])
            text_end = int(offsets[np.searchsorted(offsets, stop)])
            stop = min(text_end, stop + (int(ahead[0]) if len(ahead) else 4096), end)
            if stop == text_end:
                break
        own = data[at:stop]
        word = np.zeros(len(own) + 2, bool)
        word[1:-1] = ~between[own]
        first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        cuts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        cuts = cuts[cuts < len(own)]
        first[cuts] = word[1:-1][cuts]
        cuts = cuts[cuts > 0] - 1
        last[cuts] = word[1:-1][cuts]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        size = max(_SLAB + 4096, 1 << (len(own) - 1).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(_BYTES[own] * up[: len(own)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        starts.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def text_slices(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a string column in slices of whole texts: (first row, bytes, offsets). Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        yield row, data, offsets[row : stop + 1]
        row = stop
