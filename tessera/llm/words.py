"""Words of a text, and 64-bit hashes of words and of runs of words, for whole slices of texts at once."""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 500_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Bytes as word characters: digits, letters in lower case, everything beyond ASCII; others separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


class WordHashes(dict):
    """Word (bytes) to 64-bit hash; each spelling is hashed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive word hashes."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * FACTOR + words[i:i + len(total)]
    return mix(total)
