"""Nearby codewords of the binary Golay code with 23-bit words, for numpy arrays of words.

The code is perfect: each of the 2**23 words has exactly one of the 4,096 codewords within 3 bits. A word at exactly
3 bits from it has five more at 4 bits. So two words that differ in at most one bit always share a
codeword: the nearest one of either is within 4 bits of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, a generator of the code.
GENERATOR = 0b110001110101
CHECK_BITS = 11
NONE = np.uint32(0xFFFFFFFF)


@cache
def _remainders() -> np.ndarray:
    """The check bits of each of the 4,096 codewords."""
    rest = np.arange(1 << 12, dtype=np.uint32) << CHECK_BITS
    for bit in range(22, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest.astype(np.uint32)


def _syndromes(words: np.ndarray) -> np.ndarray:
    return _remainders()[words >> CHECK_BITS] ^ (words & 0x7FF)


@cache
def _errors() -> np.ndarray:
    """For each syndrome, the errors of up to 4 bits that cause it, fewest bits first; unused places hold ``NONE``."""
    table = np.full((1 << CHECK_BITS, 6), NONE, dtype=np.uint32)
    used = np.zeros(1 << CHECK_BITS, dtype=int)
    for size in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), size)], dtype=np.uint32)
        for error, syndrome in zip(errors, _syndromes(errors)):
            table[syndrome, used[syndrome]] = error
            used[syndrome] += 1
    return table


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word, the 12-bit indices of the codewords within 4 bits (6 places, nearest first), and which places are used."""
    errors = _errors()[_syndromes(words.astype(np.uint32))]
    return ((words.astype(np.uint32)[:, None] ^ errors) >> CHECK_BITS & 0xFFF).astype(np.int64), errors != NONE
