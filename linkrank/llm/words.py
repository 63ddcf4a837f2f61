"""Hashed words and word runs of a text, as numpy arrays.

Words are runs of anything but ASCII white space, with A-Z in lower case. The
hashes are the same in every process, so they may be joined and stored.
"""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character offsets where each of the words starts and ends (exclusive)."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    blank = np.concatenate(([True], (data == 32) | (data >= 9) & (data <= 13), [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    if not text.isascii():
        edges = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[edges]
    return edges[::2], edges[1::2]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads nearby ones."""
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words; a shorter text is one run, an empty one none."""
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    count = len(hashes) - length + 1
    out = mixed(hashes[:count] + np.uint64(length))
    for i in range(1, length):
        out = mixed(out + hashes[i : i + count])
    return out


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The sorted distinct run hashes of a text."""
    return np.unique(run_hashes(hash_words(words_of(text)), length))
