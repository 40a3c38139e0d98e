"""Hashed words, word shingles and MinHash signatures of texts, for use inside tasks.

All hashes are fixed by the text alone: every task and every retry computes the
same values. Work and memory are linear in the text, whatever its length.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
BLOCK = 1 << 20
_BASE = 0x100000001B3
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of a word when texts are compared: letters, digits, the underscore and
#: every character outside ASCII. Punctuation and white space only separate.
LETTERS = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])
#: Bytes of a word when layout is judged: everything but ASCII white space.
VISIBLE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(BLOCK, base, np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def word_spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``data`` start and end."""
    flags = np.zeros(len(data) + 2, bool)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[0::2], edges[1::2]


def hashes_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's bytes, from running sums over blocks of the text."""
    power, inverse = _power_tables()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + BLOCK, "right"))
        if j <= i:  # one word longer than a block
            out[i] = xxhash.xxh3_64_intdigest(data[first:ends[i]].tobytes())
            i += 1
            continue
        part = data[first:ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * power[:len(part)], out=sums[1:])
        at = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[at]) * inverse[at]
        i = j
    return scramble(out)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of each word of ``text`` in lower case, in order."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    return hashes_of_spans(data, *word_spans(data, LETTERS))


def rolling(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``n`` words; a shorter non-empty text has one run, all its words."""
    if len(words) == 0:
        return words
    n = min(n, len(words))
    out = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        out *= np.uint64(_BASE)
        out += words[i:len(words) - n + 1 + i]
    return scramble(out)


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 32-bit shingle hashes of ``text``.

    A text without any word has one shingle, the hash of its visible
    characters; an empty or missing text has none.
    """
    runs = rolling(word_hashes(text), n)
    if len(runs) == 0 and text and text.strip():
        runs = np.array([xxhash.xxh3_64_intdigest(text.strip())], np.uint64)
    return np.unique((runs >> np.uint64(32)).astype(np.uint32))


class MinHasher:
    """Signatures of ``size`` minima; the share of equal positions estimates Jaccard similarity."""

    def __init__(self, size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.factor = (rng.integers(0, 2**31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.shift = rng.integers(0, 2**32, size, dtype=np.uint32)[:, None]

    def signature(self, shingles: np.ndarray, block: int = 1024) -> np.ndarray:
        best = np.full(len(self.factor), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), block):
            part = shingles[start:start + block] * self.factor
            part += self.shift
            np.minimum(best, part.min(axis=1), out=best)
        return best
