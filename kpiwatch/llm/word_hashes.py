"""Hashes of all words of a batch of texts at once, computed over the bytes with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of words, after lower-casing A-Z: letters, digits and everything outside ASCII.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Everything but white space.
NOT_SPACE = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])


@dataclass
class Words:
    """Words of several texts: their 64-bit hashes, and each text's first word (and one end)."""

    hashes: np.ndarray
    bounds: np.ndarray


def hash_words(texts: list[bytes], word_bytes: np.ndarray) -> Words:
    """Hash the runs of ``word_bytes`` in each text, with A-Z lower-cased; equal words have equal hashes."""
    joined = b"\n".join(texts).lower()
    data = np.frombuffer(joined, np.uint8)
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    inside = word_bytes[data]
    change = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = change[::2], change[1::2]
    bounds = np.searchsorted(starts, edges)
    if not len(starts):
        return Words(np.empty(0, np.uint64), bounds)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(lengths.max(), _STEP))
        place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
        h = np.add.reduceat(_BYTE_CODES[data[inside]] * powers[place], firsts)
        h ^= h >> np.uint64(32)
        h *= _STEP
        h ^= h >> np.uint64(29)
    return Words(h, bounds)
