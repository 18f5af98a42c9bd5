"""Fuzzy match keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword and decodes to its 12-bit
index. A word and its 23 one-bit neighbours decode to either one or six distinct indices.
"""

from itertools import combinations

import numpy as np

# Fingerprints that differ in at most this many bits always share a key.
MAX_HAMMING_DISTANCE = 2

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_NEAR_CODEWORDS = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101

# (bit offset, width) of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for codewords)."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS)))
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, by ascending Hamming weight.

    A syndrome with only one pattern repeats it to fill the row.
    """
    flips = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in flips])
    syndromes = _compute_syndromes(errors)
    cosets = (errors[syndromes == syndrome] for syndrome in range(1 << _CHECK_BITS))
    return np.array([np.resize(coset, _NEAR_CODEWORDS) for coset in cosets])


_SYNDROME_TABLE = _build_syndrome_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the indices of codewords within 4 bits, nearest first."""
    return (words[:, None] ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row of 33 keys per fingerprint, which may include duplicates.

    Two differing bits leave at least one of the three segments unchanged, so each key combines one
    exact segment with codeword indices of the other two. Two such fingerprints have a midpoint at
    most one bit from each, and varying one index at a time gives both of them the midpoint's key.

    Each key constrains at least 45 bits, so collisions between unrelated fingerprints are rare even
    among billions.
    """
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    indices = [nearby_indices(segment) for segment in segments]
    keys = []
    for segment_id, segment in enumerate(segments):
        prefix = ((segment_id << _WORD_BITS | segment) << (2 * _INDEX_BITS))[:, None]
        high = indices[segment_id - 1] << _INDEX_BITS
        low = indices[segment_id - 2]
        keys += [prefix | high | low[:, :1], prefix | high[:, :1] | low[:, 1:]]
    return np.hstack(keys)
