"""Sets of word shingles, hashed array-wise for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WORDS = 5
# Texts are hashed together up to this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_U64 = np.uint64
_FACTOR = 0x9E3779B97F4A7C15 | 1
_STEP = 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + _U64(32), _BYTES)
_CODES = mix((_FOLDED + _U64(1)) * _U64(_FACTOR))
_IS_SPACE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd factor and of its inverse, modulo 2**64."""
    return _powers(max(1 << 20, 1 << size.bit_length()))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _FACTOR, dtype=np.uint64)
    down = np.full(size, pow(_FACTOR, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; A-Z count as a-z.  ``data`` must end in white space."""
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    up, down = powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[: len(data)])))
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: list[bytes | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has its whole sequence as its only shingle, one
    without words none.
    """
    at = 0
    while at < len(texts):
        block, size = [], 0
        while at < len(texts) and (not block or size + len(texts[at] or b"") < BLOCK_BYTES):
            block.append(texts[at] or b"")
            size += len(block[-1]) + 1
            at += 1
        data = np.frombuffer(b" ".join(block) + b" ", dtype=np.uint8)
        starts, hashes = _word_hashes(data)
        # One step more than any text has words keeps the slices below in range.
        factors = np.array([pow(_STEP, j + 1, 1 << 64) for j in range(words)], dtype=np.uint64)
        long = max(0, len(hashes) - words + 1)
        runs = mix(sum((hashes[j : j + long] * factors[j] for j in range(words)), np.zeros(long, np.uint64)))
        first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in block]))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + _U64(b - a))
            else:
                yield np.zeros(0, np.uint64)
