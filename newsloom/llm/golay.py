"""Blocking keys for 64-bit fingerprints: any two within Hamming distance 4 share a key.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one codeword.
Two words at distance 2 have a common neighbor, whose codeword is therefore within distance 4 of
both. Each word has either one or six codewords within that distance, and their indices are its keys.

A fingerprint is split into three segments. Four bit errors can be distributed in only two ways:

* One segment has no errors, so one of the others has at most two. Six tables pair an exact
  segment with the codeword indices of another.
* Every segment has errors, so none has more than two. A seventh table combines the indices of all.

This gives about 180 keys of 33 to 36 bits each, so unrelated fingerprints rarely collide.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4
# The low-order bits of a key hold its table ID.
TABLE_BITS = 3

# The generator polynomial of the code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS = 23
_INDEX_BITS = 12
_CHECK_BITS = 11
_MOST_NEAR = 6
# (bit offset, length) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_EXACT_AND_FUZZY = tuple(permutations(range(len(_SEGMENTS)), 2))
_ALL_FUZZY = len(_EXACT_AND_FUZZY)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (1 << length) - 1 for offset, length in _SEGMENTS]


def first_matching_table(xor_diff: np.ndarray) -> np.ndarray:
    """Return the first table where two fingerprints with this XOR are guaranteed to share a key."""
    errors = [np.bitwise_count(segment) for segment in _segments(xor_diff)]
    matches = [
        (errors[exact] == 0) & (errors[fuzzy] <= 2) for exact, fuzzy in _EXACT_AND_FUZZY
    ]
    return np.select(matches, range(_ALL_FUZZY), _ALL_FUZZY)


class GolayKeys:
    """Generates keys by syndrome decoding, using a table of all error patterns up to four bits."""

    def __init__(self):
        bit_masks = [1 << bit for bit in range(_WORD_BITS)]
        errors = np.array(
            [sum(bits) for n in range(5) for bits in combinations(bit_masks, n)]
        )
        errors = errors[np.argsort(_syndromes(errors), kind="stable")]
        syndromes = _syndromes(errors)
        rank_in_syndrome = np.arange(len(errors)) - np.searchsorted(
            syndromes, syndromes
        )
        self._errors = np.full((2**_CHECK_BITS, _MOST_NEAR), -1)
        self._errors[syndromes, rank_in_syndrome] = errors

    def near_indices(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of codewords within distance 4, one row per word, padded with -1."""
        errors = self._errors[_syndromes(words)]
        return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all blocking keys and the index of the fingerprint each belongs to."""
        segments = _segments(fingerprints)
        a, b, c = indices = [self.near_indices(segment) for segment in segments]
        # The -1 padding has all bits set, so any key built from it is also negative.
        tables = [
            segments[i][:, None] << _INDEX_BITS | indices[j]
            for i, j in _EXACT_AND_FUZZY
        ]
        pairs = a[:, :, None] << _INDEX_BITS | b[:, None, :]
        triples = pairs[..., None] << _INDEX_BITS | c[:, None, None, :]
        tables.append(triples.reshape(len(fingerprints), _MOST_NEAR**3))
        keys = np.hstack(
            [table << TABLE_BITS | table_id for table_id, table in enumerate(tables)]
        )
        is_valid = keys >= 0
        return keys[is_valid], np.repeat(np.arange(len(keys)), is_valid.sum(axis=1))
