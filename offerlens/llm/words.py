"""Words and word hashes of UTF-8 texts, shared by the text operators.

Texts arrive as bytes (a string column cast to binary), so lower-casing and
splitting touch ASCII only and need no decoding.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
ALPHANUMERIC = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def spaced_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words between ASCII white space; none for a missing text."""
    return (text or b"").lower().split()


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """The lower-cased runs of ASCII letters and digits and of non-ASCII characters."""
    return (text or b"").translate(ALPHANUMERIC).split()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(out)


def byte_grams(text: bytes, size: int, buckets: int) -> np.ndarray:
    """Counts of all runs of ``size`` bytes, hashed to ``buckets`` (a power of two up to 2^24).

    Long texts are counted in pieces of 1 MB, so memory stays bounded.
    """
    counts = np.zeros(buckets, np.int64)
    shift = np.uint32(33 - buckets.bit_length())
    for start in range(0, len(text) - size + 1, 1 << 20):
        piece = np.frombuffer(text, np.uint8, min((1 << 20) + size - 1, len(text) - start), start).astype(np.uint32)
        code = np.zeros(len(piece) - size + 1, np.uint32)
        for i in range(size):
            code = code * np.uint32(0x01000193) + piece[i : len(piece) - size + 1 + i]
        counts += np.bincount((code * np.uint32(0x9E3779B1)) >> shift, minlength=buckets)
    return counts
