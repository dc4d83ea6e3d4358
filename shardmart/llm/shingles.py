"""Words and word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it loses nothing
SHIFT = np.uint64(31)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their low bits can be used as buckets."""
    values = (values ^ (values >> SHIFT)) * STEP
    return values ^ (values >> SHIFT)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a UTF-8 text; words end at blanks, tabs and line ends (ASCII only)."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` neighbouring words, in text order."""
    runs = max(0, len(words) - width + 1)
    total = np.zeros(runs, np.uint64)
    for i in range(width):
        total = total * STEP + words[i:i + runs]
    return mixed(total)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct shingles, ASCII letters lower-cased; a shorter text is one shingle as a whole."""
    words = word_hashes(text.lower())
    if len(words) < width:
        whole = windows(words, len(words)) if len(words) else words
        return mixed(whole + np.uint64(len(words)))
    return np.unique(windows(words, width))
