"""Subword unigram language model and its segmentation lattices.

See Kudo, "Subword Regularization", ACL 2018. Lattice computations are vectorized across words, one
byte position per step, and all path sums are computed in log space. Very long words are processed
individually in blocks, so lattice memory does not grow with word length.
"""

import math
from collections.abc import Iterator, Mapping
from copy import copy

import numpy as np
import pyarrow as pa
import sentencepiece

from newsloom.llm.batches import Texts, run_start_mask, owners

# SentencePiece's marker for the space before a word.
_WORD_START = "▁"
_BLOCK_BYTES = 2**17
_LONG_WORD_BYTES = 2**12


def read_piece_scores(path: str) -> dict[bytes, float]:
    """Load the pieces of a SentencePiece model with their natural-log scores.

    Unigram model scores are used as is. BPE scores only encode rank, so they are converted to log
    frequencies using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        scores[np.argsort(-scores, kind="stable")] = -np.log(np.arange(len(ids)) + 1)
    pieces = (
        piece.replace(_WORD_START, " ").encode() for piece in model.id_to_piece(ids)
    )
    return dict(zip(pieces, scores.tolist()))


def _log_sum_paths(
    start_nodes, source, target, weight, step, n_nodes: int
) -> np.ndarray:
    """Return the log of the total weight of all paths from ``start_nodes`` to each node.

    ``step`` defines a topological order: an arc's step must be less than those of its successors.
    """
    log_sums = np.full(n_nodes, -np.inf)
    log_sums[start_nodes] = 0.0
    order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
    source = source[order]
    target = target[order]
    weight = weight[order]
    bounds = np.append(np.flatnonzero(run_start_mask(step[order])), len(order)).tolist()
    for start, end in zip(bounds, bounds[1:]):
        np.logaddexp.at(
            log_sums, target[start:end], log_sums[source[start:end]] + weight[start:end]
        )
    return log_sums


class _Lattice:
    """Lattice for a batch of words, with byte boundaries as nodes and piece matches as arcs."""

    def __init__(self, words: Texts, model: "PieceModel"):
        data = np.insert(words.data, words.offsets[:-1], ord(" "))
        offsets = words.offsets + np.arange(len(words.offsets))
        word_idx = owners(offsets)
        start, end, self.piece = model.occurrences(data, offsets[1:][word_idx])
        self.word, self.weight = word_idx[start], model.log_probs[self.piece]
        # A word of n bytes has n + 1 nodes.
        self.source, self.target = start + self.word, end + self.word
        self.first, self.last = (
            bounds + np.arange(len(words)) for bounds in (offsets[:-1], offsets[1:])
        )
        self.nodes = len(data) + len(words)

    def forward(self) -> np.ndarray:
        step = self.target - self.first[self.word]
        return _log_sum_paths(
            self.first, self.source, self.target, self.weight, step, self.nodes
        )

    def backward(self) -> np.ndarray:
        step = self.last[self.word] - self.source
        return _log_sum_paths(
            self.last, self.target, self.source, self.weight, step, self.nodes
        )

    def log_probs(self) -> np.ndarray:
        return self.forward()[self.last]

    def add_uses(self, uses: np.ndarray, counts: np.ndarray) -> None:
        log_alpha = self.forward()
        log_beta = self.backward()
        arc_log_probs = log_alpha[self.source] + self.weight + log_beta[self.target]
        posteriors = np.exp(arc_log_probs - log_alpha[self.last][self.word])
        uses += np.bincount(self.piece, posteriors * counts[self.word], len(uses))


def _propagate_log_sums(log_sums: list[float], *arcs: np.ndarray) -> list[float]:
    """Update ``log_sums`` in place along ``arcs`` (sources, targets, weights), in input order."""
    for source, target, weight in zip(*(array.tolist() for array in arcs)):
        larger = log_sums[source] + weight
        smaller = log_sums[target]
        if larger < smaller:
            larger, smaller = smaller, larger
        log_sums[target] = larger + math.log1p(math.exp(smaller - larger))
    return log_sums


class _BlockwiseLattice:
    """Lattice for a single long word that materializes one block of arcs at a time.

    Arcs that start in a block can end a few nodes into the next, so those nodes' sums carry over.
    """

    def __init__(self, word: Texts, model: "PieceModel"):
        self._data = np.frombuffer(b" " + word.raw, np.uint8)
        self._model = model
        self._carried, carry = {}, [0.0]
        for start in range(0, len(self._data), _BLOCK_BYTES):
            self._carried[start] = carry
            log_alpha, _ = self._forward(start)
            carry = log_alpha[_BLOCK_BYTES:]
        self._total = log_alpha[-1]

    def _forward(self, start: int) -> tuple[list[float], tuple[np.ndarray, ...]]:
        """Return a block's forward log sums and its arcs as (source, target, weight, piece)."""
        data = self._data[start:][: _BLOCK_BYTES + self._model.longest]
        carry = self._carried[start]
        matches = self._model.occurrences(data, np.full(len(data), len(data)))
        block_arc_idx = np.argsort(matches[0], kind="stable")[
            : np.count_nonzero(matches[0] < _BLOCK_BYTES)
        ]
        source, target, piece = (array[block_arc_idx] for array in matches)
        arcs = source, target, self._model.log_probs[piece]
        return _propagate_log_sums(
            carry + [-math.inf] * (len(data) + 1 - len(carry)), *arcs
        ), (*arcs, piece)

    def log_probs(self) -> float:
        return self._total

    def add_uses(self, uses: np.ndarray, counts: np.ndarray) -> None:
        log_beta = [0.0]
        for start in reversed(self._carried):
            log_alpha, (source, target, weight, piece) = self._forward(start)
            padding = [-math.inf] * min(_BLOCK_BYTES, len(log_alpha) - 1)
            reversed_arcs = target[::-1], source[::-1], weight[::-1]
            log_beta = _propagate_log_sums(
                (padding + log_beta)[: len(log_alpha)], *reversed_arcs
            )
            arc_log_probs = (
                np.take(log_alpha, source) + weight + np.take(log_beta, target)
            )
            uses += np.bincount(
                piece, np.exp(arc_log_probs - self._total) * counts, len(uses)
            )


class PieceModel:
    """Unigram model that samples pieces independently until it emits the end-of-text token.

    The last entry of ``log_probs`` is for that token. Every single byte is also a piece (byte
    fallback), so any text has a nonzero probability.
    """

    def __init__(self, scores: Mapping[bytes, float]):
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        self.pieces = pa.array(scores, pa.binary())
        self.longest = max(map(len, scores))
        weights = np.array([*scores.values(), min_score])
        self.log_probs = weights - np.logaddexp.reduce(weights)
        # Number trie nodes breadth-first, so edges are sorted and edge i leads to node i + 1.
        prefixes = {piece[:n] for piece in scores for n in range(len(piece) + 1)}
        node_ids = {
            p: i for i, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._edges = np.array([node_ids[p[:-1]] << 8 | p[-1] for p in node_ids if p])
        self._piece_at = np.full(len(node_ids), -1)
        self._piece_at[[node_ids[piece] for piece in scores]] = np.arange(len(scores))

    def occurrences(
        self, data: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return start, end and piece ID for each match in ``data`` with ``end <= limit[start]``."""
        start = np.arange(len(data))
        node = data.astype(np.int64) + 1
        matches = []
        end = start + 1
        while len(start):
            piece = self._piece_at[node]
            terminal = np.flatnonzero(piece >= 0)
            matches.append((start[terminal], end[terminal], piece[terminal]))
            active = np.flatnonzero(end < limit[start])
            edge = node[active] << 8 | data[end[active]]
            edge_idx = np.searchsorted(self._edges[:-1], edge)
            has_edge = self._edges[edge_idx] == edge
            start = start[active[has_edge]]
            end = end[active[has_edge]] + 1
            node = edge_idx[has_edge] + 1
        return tuple(map(np.concatenate, zip(*matches)))

    def _lattices(
        self, words: Texts
    ) -> Iterator[tuple[slice, _Lattice | _BlockwiseLattice]]:
        is_long = np.diff(words.offsets) > _LONG_WORD_BYTES
        is_block_start = (
            run_start_mask(words.offsets[:-1] // _BLOCK_BYTES)
            | is_long
            | np.roll(is_long, 1)
        )
        block_starts = np.flatnonzero(is_block_start).tolist()
        for start, end in zip(block_starts, [*block_starts[1:], len(words)]):
            offsets = words.offsets[start : end + 1]
            block = Texts(words.raw[offsets[0] : offsets[-1]], offsets - offsets[0])
            yield slice(start, end), (
                _BlockwiseLattice if is_long[start] else _Lattice
            )(block, self)

    def word_log_probs(self, words: Texts) -> np.ndarray:
        """Return each space-prefixed word's log probability, marginalized over segmentations."""
        result = np.empty(len(words))
        for block, lattice in self._lattices(words):
            result[block] = lattice.log_probs()
        return result

    def expected_uses(self, words: Texts, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in ``words``, weighted by ``counts``."""
        piece_counts = np.zeros(len(self.pieces))
        for block, lattice in self._lattices(words):
            lattice.add_uses(piece_counts, counts[block])
        return piece_counts

    def reweighted(
        self, uses: np.ndarray, n_texts: int, prior_draws: float
    ) -> "PieceModel":
        """Return a copy with probabilities re-estimated from the piece counts in ``uses``.

        The current probabilities act as a prior worth ``prior_draws`` pseudo-counts.
        """
        counts = np.append(uses, n_texts) + prior_draws * np.exp(self.log_probs)
        model = copy(self)
        model.log_probs = np.log(counts / counts.sum())
        return model
