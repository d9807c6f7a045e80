"""Hashes of the words of a text and of runs of neighbouring words.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09 to
0x0D; A-Z count as a-z. Hashes are the same in every process.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Long texts are split in slices of about this many bytes, cut at white space.
SLICE = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def slices(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of bounded size that never cut a word."""
    at = 0
    while len(data) - at > SLICE:
        cut = _SPACE.search(data, at + SLICE)
        if not cut:
            break
        yield data[at : cut.start()]
        at = cut.end()
    yield data[at:] if at else data


def word_hashes(data: bytes | None) -> np.ndarray:
    """One unsigned 64-bit hash per word of UTF-8 ``data``; none for null."""
    parts = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for piece in slices(data or b"")
        for words in [piece.lower().split()]
    ]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring words; a shorter text is one run."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * STEP + hashes[k : len(hashes) - width + 1 + k]
    return mix(total)


def shingles(data: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word runs."""
    return np.unique(runs(word_hashes(data), width))
