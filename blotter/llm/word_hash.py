"""Hashes of all words of many texts at once, with numpy.

Words are runs of anything but ASCII white space. Arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0e)]] = True

_CYCLE = 1 << 16


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit integers; every seed gives another hash function."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value per byte and a random odd factor per place in a word.
_BYTES = mixed(np.arange(256, dtype="u8"))
_PLACES = mixed(np.arange(_CYCLE, dtype="u8"), 1) | np.uint64(1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, text after text, and the number of words in each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", "u1")
    space = _SPACE[data]
    ends = np.flatnonzero(space & np.append(False, ~space[:-1]))
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(ends, text_ends, "left"), prepend=0)
    if not len(starts):
        return np.zeros(0, "u8"), counts
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    places = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    factors = _PLACES[places % _CYCLE]
    if sizes.max() > _CYCLE:  # very long words get new factors after each cycle
        factors *= np.where(places < _CYCLE, np.uint64(1), mixed((places // _CYCLE).astype("u8"), 2) | np.uint64(1))
    return mixed(np.add.reduceat(_BYTES[data[~space]] * factors, first) + sizes.astype("u8")), counts


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every ``width`` consecutive words of one text.

    Returns the hashes and the index of each window's first word.
    """
    if len(words) < width:
        return np.zeros(0, "u8"), np.zeros(0, "i8")
    rolled, base = np.zeros(len(words) - width + 1, "u8"), np.uint64(0xD6E8FEB86659FD93)
    for k in range(width):
        rolled = rolled * base + words[k:len(words) - width + 1 + k]
    ends = np.cumsum(counts)
    # How many words are left in the text from each word on.
    left = np.repeat(ends, counts) - np.arange(len(words))
    first = np.flatnonzero(left[:len(rolled)] >= width)
    return mixed(rolled[first]), first
