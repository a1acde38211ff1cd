"""Hashes of the words and word sequences of texts, computed for many texts at once.

Words are what lies between the bytes 0x09 to 0x0D and 0x20; the letters A to Z count as small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed in one go, unless a single text is longer.
CHUNK = 1 << 18

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, CHUNK + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """The values of ``x`` scattered over all 64 bits, different ones staying different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of texts: the place of the first text, the hashes of all words, and the number of words in each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        body = data[offsets[first] : offsets[last]]
        inside = _IN_WORD[body]
        edges = bounds[:-1][bounds[:-1] < len(body)]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        ends[:-1] &= ~inside[1:]
        before = edges[edges > 0] - 1
        ends[before] = inside[before]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(body) + 1, dtype=np.uint64)
        np.cumsum((_FOLDED[body] + np.uint64(1)) * _powers_of(_BASE, len(body)), out=sums[1:])
        hashes = mixed((sums[end] - sums[start]) * _powers_of(_INVERSE, len(body) + 1)[start])
        counts = np.diff(np.searchsorted(start, bounds))
        yield first, hashes, counts
        first = last


def shingle_sets(texts: pa.Array, size: int, commonness: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one hash, of all its words; one without words has none. ``commonness``
    says how common the words in each of its cells are (0 to 127). Its mean over a run is then the upper
    seven bits of the run's hash, so that runs of rare words come first.
    """
    factors = [np.uint64(pow(_BASE, 2 * i + 3, 1 << 64)) for i in range(size)]
    low = np.uint64(7)
    for _, words, counts in word_hashes(texts):
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for i, factor in enumerate(factors):
            runs += words[i : i + len(runs)] * factor
        runs = mixed(runs) >> low
        if commonness is not None and len(runs):
            common = np.cumsum(np.append(0, commonness[words & np.uint64(len(commonness) - 1)].astype(np.int64)))
            runs |= ((common[size:] - common[:-size]) // size).astype(np.uint64) << np.uint64(57)
        start = 0
        for count in counts.tolist():
            if count >= size:
                yield np.unique(runs[start : start + count - size + 1])
            elif count:
                whole = sum(int(w) * int(f) for w, f in zip(words[start : start + count], factors)) + count
                yield mixed(np.array([whole % (1 << 64)], dtype=np.uint64)) >> low
            else:
                yield np.empty(0, dtype=np.uint64)
            start += count
