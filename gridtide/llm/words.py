"""Words and hashes of whole batches of text, vectorised with numpy.

Texts are handled as UTF-8 bytes. A word's hash is a polynomial over its bytes, taken from prefix
sums, so that one pass hashes every word of a buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums of a byte array; two of them give the hash of any substring."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``[start, end)``; equal strings hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def _hashes_and_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    found, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at = 0
    while at < len(text):
        end = min(at + SLICE_BYTES, len(text))
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        data = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
        found.append(substring_hashes(prefix_sums(data), edges[0::2], edges[1::2]))
        starts.append(edges[0::2] + at)
        at = end
    return np.concatenate(found), np.concatenate(starts)


def spaced_word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Per text, one hash per run of bytes other than ASCII white space, in order."""
    out = []
    for i, j in slices(texts):
        hashes, starts = _hashes_and_starts(b" ".join(texts[i:j]))
        ends = np.cumsum([len(t) + 1 for t in texts[i:j]])
        out += np.split(hashes, np.searchsorted(starts, ends[:-1]))
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (sorting beats hashing here by far)."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows holding about ``most`` bytes each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
