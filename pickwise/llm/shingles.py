"""Sets of word shingles as 64-bit hashes, for many texts at a time."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_numbers = np.random.default_rng(20240229)
BYTE_VALUES = _numbers.integers(1, 2**63, 256, dtype=np.uint64)
PLACE_VALUES = _numbers.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and for each word the number of its text."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(space, prepend=True))
    first, end = edge[::2], edge[1::2]
    folded = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    # A polynomial in the bytes: prefix sums give every word's, and dividing by its place makes it alike everywhere.
    sums = np.cumsum(BYTE_VALUES[folded] * _powers(BASE, len(data)), dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    hashes = mix((sums[end - 1] - before) * _powers(BASE_INVERSE, len(data))[first])
    ends = np.cumsum([len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(ends, first, side="right")


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each text, and the texts' borders in that array.

    A text of fewer words than a shingle has its whole sequence as its only one;
    a text without words has none.
    """
    words, of = word_hashes(texts)
    n = len(texts)
    counts = np.bincount(of, minlength=n)
    starts = np.cumsum(counts) - counts
    long_starts = np.flatnonzero(of[SHINGLE_WORDS - 1 :] == of[: max(0, len(of) - SHINGLE_WORDS + 1)])
    total = np.zeros(len(long_starts), np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words[long_starts + k] * PLACE_VALUES[k]
    hashes, owners = [mix(total)], [of[long_starts]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        total = np.full(len(short), size, np.uint64)
        for k in range(size):
            total += words[starts[short] + k] * PLACE_VALUES[k]
        hashes.append(mix(total))
        owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes)
    order = order[np.argsort(owners[order].astype(np.uint16 if n <= 1 << 16 else np.int64), kind="stable")]
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n))])
