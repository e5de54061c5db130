"""Words and word hashes that several corpus operators share.

A word is a run of ASCII digits, ASCII letters or non-ASCII characters, with
A-Z in lower case.  A null text has no words.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

# Everything in ASCII that is neither digit nor letter separates words.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_FOLD = bytes(
    c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
    for c in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """The text's words in order, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit number per word; the same on every machine."""
    return mix(np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that near inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is a single shingle."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mix(total)
