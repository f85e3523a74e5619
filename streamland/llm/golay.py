"""The perfect binary Golay code of 23 bits, 12 of them data, on numpy arrays.

Every 23-bit word lies within three bits of exactly one codeword.  Two words at
most two bits apart have a word between them that is one bit or less from
both, so they share at least one of the codewords that :func:`near_codewords`
gives.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainders(words: np.ndarray) -> np.ndarray:
    """Each word modulo the generator polynomial: 0 for codewords."""
    words = words.astype(np.int64)
    for bit in range(LENGTH - 1, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


def _error_patterns() -> np.ndarray:
    """The error of at most three bits that causes each of the 2048 remainders."""
    errors = np.array([sum(1 << bit for bit in bits) for weight in range(4)
                       for bits in combinations(range(LENGTH), weight)], np.int64)
    patterns = np.empty(1 << 11, np.int64)
    patterns[_remainders(errors)] = errors
    return patterns


ERRORS = _error_patterns()
FLIPS = np.array([0] + [1 << bit for bit in range(LENGTH)], np.int64)
FLIP_REMAINDERS = _remainders(FLIPS)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Data bits of the codewords that each word, or the word with one bit flipped, decodes to.

    One row per word and one column per flip, sorted, so repeats are neighbours.
    A word has one or six different ones.
    """
    words = words.astype(np.int64)
    remainders = _remainders(words)[:, None] ^ FLIP_REMAINDERS
    return np.sort((words[:, None] ^ FLIPS ^ ERRORS[remainders]) >> 11, axis=1)
