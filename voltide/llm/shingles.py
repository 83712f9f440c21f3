"""Word shingles of whole texts as 64-bit hashes, computed in numpy over many texts at once."""

from __future__ import annotations

import numpy as np

_BREAK = np.zeros(256, bool)
_BREAK[[32, *range(9, 14)]] = True  # space, tab, line feed, vertical tab, form feed, return
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2**64
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection of 64-bit numbers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` exponents."""
    size = 1 << max(16, int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        grow = lambda x: np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, x, np.uint64)))
        _POWERS[size] = grow(_BASE), grow(pow(_BASE, -1, 1 << 64))
    return _POWERS[size]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, A-Z in lower case, and the number of words of each text.

    Words are what stands between ASCII white space.
    """
    raw = [(t or "").encode().lower() for t in texts]  # bytes.lower changes A-Z alone
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    gap = _BREAK[data]
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    up, down = powers(len(data))
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)
    words = mix((total[ends - 1] - total[starts - 1]) * down[starts])
    edges = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return words, np.diff(np.searchsorted(starts, edges))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one, the whole sequence; a text without words has none.
    """
    words, counts = word_hashes(texts)
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    runs, out, at = mix(runs), [], 0
    for c in counts.tolist():
        if c >= size:
            out.append(np.unique(runs[at : at + c - size + 1]))
        elif c:
            short = np.uint64(c)
            for w in words[at : at + c]:
                short = mix(np.array([short ^ w]))[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        at += c
    return out
