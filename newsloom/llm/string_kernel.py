"""A gap-weighted subsequence kernel between words and a fixed set of landmark words.

Based on Lodhi et al., "Text Classification using String Kernels", JMLR 2002. A word is padded with
boundary markers and represented as a vector of its three-character subsequences. Each character a
subsequence skips multiplies its weight by ``decay``, so inserted characters weaken a match instead
of breaking it. The cosine similarity of two vectors is raised to ``degree``, which keeps the
kernel positive definite and separates near matches from words that only share a syllable.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.batches import Texts, run_start_mask
from newsloom.operators.kernels import expand_ranges

# A sort key packs a subsequence (16 bits per character) with its word index and gap count.
_WORD_BITS, _GAP_BITS = 11, 3
MAX_LANDMARKS = 2**_WORD_BITS
_BLOCK_WORDS = 512
_BLOCK_CHARACTERS = 2**17


@dataclass(frozen=True)
class KernelShape:
    decay: float = 0.7
    max_gaps: int = 2
    degree: int = 3


def _add_up(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of the sorted ``keys`` and the total weight of each."""
    is_run_start = run_start_mask(keys)
    return keys[is_run_start], np.bincount(np.cumsum(is_run_start) - 1, weights)


def _subsequences(
    code_points: np.ndarray, word: np.ndarray, shape: KernelShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word keys and weights for subsequences starting in the first character block."""
    max_chars = _BLOCK_CHARACTERS + shape.max_gaps + 2
    keys = []
    code_points, word = code_points[:max_chars].astype(np.int64), word[:max_chars]
    for gaps in range(shape.max_gaps + 1):
        span = gaps + 2
        starts = np.flatnonzero((word[:-span] == word[span:])[:_BLOCK_CHARACTERS])
        base_keys = (
            (code_points[starts] << 32 | code_points[starts + span]) << _WORD_BITS
            | word[starts]
        ) << _GAP_BITS
        middle_bits = (
            code_points[starts + i] << 16 + _WORD_BITS + _GAP_BITS
            for i in range(1, span)
        )
        keys += [base_keys | middle | gaps for middle in middle_bits]
    keys = np.sort(np.concatenate(keys))
    weights = (shape.decay ** np.arange(2**_GAP_BITS))[keys & 2**_GAP_BITS - 1]
    return _add_up(keys >> _GAP_BITS, weights)


def _vectorize_words(
    words: pa.Array, shape: KernelShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors as (subsequence, word index, weight), sorted by subsequence.

    Character blocks are aggregated in turn, so a long word stores only its distinct subsequences.
    """
    padded = pc.binary_join_element_wise("^", words, "$", "")
    code_points = np.frombuffer(
        Texts.of(padded).raw.decode().encode("utf-32-le"), "<u2"
    )[::2]
    word_idx = np.repeat(
        np.arange(len(words), dtype=np.int16), pc.utf8_length(padded).to_numpy()
    )
    keys, weights = _subsequences(code_points, word_idx, shape)
    for start in range(_BLOCK_CHARACTERS, len(code_points), _BLOCK_CHARACTERS):
        block_keys, block_weights = _subsequences(
            code_points[start:], word_idx[start:], shape
        )
        idx = np.searchsorted(keys, block_keys)
        is_new = keys.take(idx, mode="clip") != block_keys
        weights[idx[~is_new]] += block_weights[~is_new]
        keys = np.insert(keys, idx[is_new], block_keys[is_new])
        weights = np.insert(weights, idx[is_new], block_weights[is_new])
    word_idx = keys & MAX_LANDMARKS - 1
    return (
        keys >> _WORD_BITS,
        word_idx,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )


class LandmarkKernel:
    """Compares words with the landmarks through an index of the landmarks' subsequences."""

    def __init__(self, landmarks: pa.Array, shape: KernelShape):
        if len(landmarks) > MAX_LANDMARKS or shape.max_gaps >= 2**_GAP_BITS:
            raise ValueError(
                f"At most {MAX_LANDMARKS} landmarks and {2**_GAP_BITS - 1} gaps fit."
            )
        self.landmarks, self._shape = landmarks, shape
        self._subsequence, self._landmark, self._weight = _vectorize_words(
            landmarks, shape
        )

    def blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in row blocks, with a row per word and a column per landmark."""
        n_landmarks = len(self.landmarks)
        for start in range(0, max(len(words), 1), _BLOCK_WORDS):
            block = words[start : start + _BLOCK_WORDS]
            subsequences, word_idx, weights = _vectorize_words(block, self._shape)
            match_starts = np.searchsorted(subsequences, self._subsequence)
            match_ends = np.searchsorted(subsequences, self._subsequence, "right")
            landmark_entries, word_entries = expand_ranges(
                match_starts, match_ends - match_starts
            )
            flat_idx = (
                word_idx[landmark_entries] * n_landmarks + self._landmark[word_entries]
            )
            cosines = np.bincount(
                flat_idx,
                weights[landmark_entries] * self._weight[word_entries],
                len(block) * n_landmarks,
            )
            cosines = cosines.astype(np.float32).reshape(len(block), n_landmarks)
            values = cosines.copy()
            for _ in range(self._shape.degree - 1):
                values *= cosines
            yield values

    def matrix(self, words: pa.Array) -> np.ndarray:
        return np.vstack(list(self.blocks(words)))

    def nystrom_map(self) -> np.ndarray:
        """Return the map from kernel rows to features whose dot products approximate the kernel.

        It is the inverse square root of the landmarks' own kernel matrix (Williams and Seeger,
        NIPS 2000), omitting directions with near-zero eigenvalues.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.landmarks).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)
