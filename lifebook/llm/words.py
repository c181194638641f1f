"""Hashes of words and word shingles, computed on whole byte buffers at once.

A word is a run of bytes other than blank, tab and line separators
(0x20, 0x09-0x0D); A-Z count as a-z.  A word's hash is a polynomial in its
bytes modulo 2^64, taken from one running sum over the buffer, then mixed.
Equal words have equal hashes on every machine; different words share one
with a chance of about 2^-64.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_VALUES = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[ord("A"): ord("Z") + 1] = _VALUES[ord("a"): ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _BLOCK + 1)
_INVERSES = _powers(_INVERSE, _BLOCK + 1)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (with a closing total).

    ``separator`` tells for each byte value whether it stands between words.
    """
    inside = ~separator[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]  # where a row with text begins
    first[filled] = inside[filled]
    last[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each span of ``data``; spans ascend and do not overlap."""
    return mix(word_sums(data, starts, ends) + (ends - starts).astype(np.uint64))


def joined_hashes(sums: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of words given in pieces: each piece's sum and length, and where each word's pieces begin."""
    if not len(first):
        return np.zeros(0, np.uint64)
    ends = np.cumsum(lengths)
    before = ends - lengths
    inside = before - np.repeat(before[first], np.diff(first, append=len(sums)))
    longest = int(inside.max())
    powers = _POWERS if longest < len(_POWERS) else _powers(_BASE, longest + 1)
    sizes = np.diff(before[first], append=ends[-1])
    return mix(np.add.reduceat(sums * powers[inside], first) + sizes.astype(np.uint64))


def word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial of each span's bytes, from which its hash is made."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(int(np.searchsorted(ends, low + _BLOCK, side="right")), at + 1)
        size = int(ends[to - 1] - low)
        powers, inverses = _POWERS, _INVERSES
        if size > _BLOCK:  # one word longer than a block
            powers, inverses = _powers(_BASE, size + 1), _INVERSES
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[data[low: low + size]] * powers[:size], out=sums[1:])
        begin, end = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[end] - sums[begin]) * inverses[begin]
        at = to
    return out


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``width``-word shingles: ascending hashes row after row, and row offsets.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    starts, ends, rows = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    joined = np.zeros(len(hashes), np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        joined[: len(hashes) - k] += hashes[k:] * np.uint64(factor)
    joined = mix(joined)
    parts, sizes = [], np.zeros(len(offsets), np.int64)
    for i in range(len(offsets) - 1):
        a, b = int(rows[i]), int(rows[i + 1])
        if b - a >= width:
            own = np.sort(joined[a: b - width + 1])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            total = b - a
            for h in hashes[a:b].tolist():
                total = (total * _BASE + h) % (1 << 64)
            own = mix(np.array([total], np.uint64))
        else:
            continue
        parts.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.cumsum(sizes)
