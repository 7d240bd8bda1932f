"""Fuzzy hashing with the binary Golay code.

This is a perfect code: each 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. A word's hash keys are the indices of the one or six codewords within distance 4. Two
words that differ in at most two bits always share a key: some word is within distance 1 of both,
so its nearest codeword is within distance 4 of both.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_KEYS = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return `MAX_KEYS` codeword indices per word, nearest first. A single match is repeated."""
    return (
        words[:, None] ^ _build_error_patterns()[_compute_syndromes(words)]
    ) >> _CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


@cache
def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight up to 4, sorted by weight."""
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    syndromes = _compute_syndromes(patterns)
    cosets = (patterns[syndromes == syndrome] for syndrome in range(1 << _CHECK_BITS))
    return np.array([np.resize(coset, MAX_KEYS) for coset in cosets])
