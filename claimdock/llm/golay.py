"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its
4096 codewords. Decoding a word and its 23 neighbors yields one or six nearby codewords. Two words within
Hamming distance 2 have a common neighbor, so they share one of these codewords.

A fingerprint is split into three segments. Two bit errors leave at least one segment intact and affect at
most two of the 23 bits that follow it. Each fingerprint gets up to 18 blocking keys (segment, its exact
bits, a codeword near the next 23 bits), so every pair within `MAX_DISTANCE` shares a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from claimdock.llm.batches import lengths_to_offsets

MAX_DISTANCE = 2

_LENGTH, _INDEX_BITS = 23, 12
_CHECK_BITS = _LENGTH - _INDEX_BITS
#: The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
#: The start bit and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayCode:
    """A syndrome decoder. The index of a codeword is its upper twelve bits."""

    def __init__(self):
        bit_masks = [1 << bit for bit in range(_LENGTH)]
        patterns = np.array(
            [
                sum(masks)
                for weight in range(4)
                for masks in combinations(bit_masks, weight)
            ]
        )
        error_table = patterns[np.argsort(_compute_syndromes(patterns))]
        # The code is linear, so the XOR deltas from a word to its nearby codewords depend only on its syndrome.
        flips = np.array([0, *bit_masks])
        deltas = (
            flips
            ^ error_table[
                np.arange(len(error_table))[:, None] ^ _compute_syndromes(flips)
            ]
        ) >> _CHECK_BITS
        self._ways = np.array([np.resize(np.unique(row), 6) for row in deltas])

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return six nearby codeword indices per 23-bit word, repeating the index if there is only one."""
        return (words >> _CHECK_BITS)[:, None] ^ self._ways[_compute_syndromes(words)]

    def keys(self, fingerprints: pa.Array) -> pa.ListArray:
        """Return the distinct blocking keys of each fingerprint."""
        values = fingerprints.to_numpy().view(np.uint64)
        segment_keys = []
        for segment_index, (start, width) in enumerate(_SEGMENTS):
            rotated = ((values >> start) | (values << (-start % 64))).view(np.int64)
            key_prefix = (rotated & ((1 << width) - 1)) * len(_SEGMENTS) + segment_index
            next_bits = (rotated >> width) & ((1 << _LENGTH) - 1)
            segment_keys.append(
                (key_prefix << _INDEX_BITS)[:, None] | self.nearby(next_bits)
            )
        keys = np.hstack(segment_keys)
        is_distinct = np.diff(keys, prepend=-1) != 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_distinct.sum(axis=1)), keys[is_distinct]
        )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial over GF(2)."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (
            (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR_POLYNOMIAL << shift)
        )
    return words
