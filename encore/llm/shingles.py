"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes of text that are hashed together; a longer text is hashed alone.
_CHUNK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PowerTables:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self):
        self.powers = self.inverses = np.ones(0, dtype=np.uint64)

    def upto(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if length > len(self.powers):
            size = max(length, _CHUNK)
            self.powers, self.inverses = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, dtype=np.uint64)]), dtype=np.uint64)
                for base in (_BASE, _INVERSE)
            )
        return self.powers[:length], self.inverses[:length]


def word_hashes(data: np.ndarray, limits: np.ndarray, tables: PowerTables) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts that lie one after another in ``data``, and the first word of each text.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    upper = (data >= 65) & (data <= 90)
    data = data + np.uint8(32) * upper
    inside = np.ones(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside[1:-1] & ~inside[:-2]
    borders = limits[1:-1][(limits[1:-1] > 0) & (limits[1:-1] < len(data))]
    begins[borders] |= inside[1:-1][borders]
    starts = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    ends[borders - 1] |= inside[1:-1][borders - 1]
    stops = np.flatnonzero(ends) + 1
    powers, inverses = tables.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverses[starts]), np.searchsorted(starts, limits)


def shingle_sets(texts: pa.Array, size: int, tables: PowerTables) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    A text with fewer words has one shingle, all its words; one without words, or null, has none.
    """
    texts = texts.fill_null("")
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CHUNK, side="right")) - 1)
        limits = offsets[at : end + 1]
        words, first = word_hashes(data[limits[0] : limits[-1]], limits - limits[0], tables)
        joined = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for i, factor in enumerate(factors):
            joined += words[i : i + len(joined)] * factor
        joined = mix(joined)
        for start, stop in zip(first[:-1], first[1:], strict=True):
            if stop - start >= size:
                yield np.unique(joined[start : stop - size + 1])
            else:
                count = stop - start
                yield mix((words[start:stop] * factors[:count]).sum(keepdims=True) + np.uint64(count)) if count else words[:0]
        at = end
