"""Fuzzy join keys for 64-bit fingerprints, based on the binary Golay code.

The code has 4,096 codewords of 23 bits, and every 23-bit word is within Hamming distance 3 of
exactly one. Flipping one bit of the word leaves that codeword within distance 4, so two words that
differ in one bit share a codeword within distance 4. Each word has one or six such codewords.

A fingerprint is split into three segments in cyclic order. If two fingerprints differ in at most
two bits, some segment matches exactly and the next differs in at most one bit. Each key therefore
concatenates one exact segment with the index of a codeword near the next segment. This gives 33 or
34 bits per key, compared with 21 or 22 for a segment alone.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

MAX_DISTANCE = 2

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within Hamming distance 4 of each word.

    Each row has six columns, ordered nearest first and padded with -1.
    """
    corrections = _build_correction_table()[_compute_syndromes(words)]
    return np.where(corrections < 0, -1, words[:, None] >> _CHECK_BITS ^ corrections)


def fuzzy_keys(fingerprints: pa.Array) -> pa.ListArray:
    """Return 3 to 18 join keys per fingerprint.

    Fingerprints that differ in at most ``MAX_DISTANCE`` bits share at least one key.
    """
    values = fingerprints.to_numpy()
    segments = [values >> shift & (1 << width) - 1 for shift, width in _SEGMENTS]
    keys = []
    for index, segment in enumerate(segments):
        prefix = (index << _WORD_BITS | segment) << _INDEX_BITS
        keys.append(
            prefix[:, None]
            | find_nearby_codewords(segments[(index + 1) % len(segments)])
        )
    keys = np.hstack(keys)
    offsets = np.concatenate([[0], np.cumsum((keys >= 0).sum(axis=1))])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), keys[keys >= 0])


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for codewords)."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> shift + _CHECK_BITS & 1) * (_GENERATOR << shift)
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the codeword index XOR masks for its errors of up to four bits."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(range(_WORD_BITS), weight)
        ]
    )
    table = np.full((1 << _CHECK_BITS, 6), -1)
    counts = [0] * (1 << _CHECK_BITS)
    for error, syndrome in zip(errors.tolist(), _compute_syndromes(errors).tolist()):
        table[syndrome, counts[syndrome]] = error >> _CHECK_BITS
        counts[syndrome] += 1
    return table
