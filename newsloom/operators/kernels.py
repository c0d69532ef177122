"""NumPy kernels for term weighting, the similarity join and connected components.

Spark groups the rows into chunks of bounded size. These functions process one chunk at a time.
"""

from collections.abc import Callable, Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK_ROWS = 40
_BLOCK_TARGETS = 400
_BLOCK_CELLS = 2**18
_EPSILON = 1e-7

# Probe row indices, target row indices and their similarity matrix.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges, along with the index of its range."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_idx))
        + np.repeat(starts - np.cumsum(lengths) + lengths, lengths),
        range_idx,
    )


def group_into_lists(
    sorted_keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return the distinct ``sorted_keys`` and each column grouped into one list per key."""
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    offsets = np.append(starts, len(sorted_keys)).astype(np.int32)
    return sorted_keys[starts], {
        k: pa.ListArray.from_arrays(offsets, v) for k, v in columns.items()
    }


def compute_normalized_weights(
    doc: np.ndarray, term: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert term occurrences to sorted, L2-normalized TF-IDF entries (document, term, weight)."""
    flat_idx, term_freq = np.unique(
        doc.astype(np.int64) * len(idf) + term, return_counts=True
    )
    doc, term = np.divmod(flat_idx, len(idf))
    tfidf = term_freq * idf[term]
    return doc, term, tfidf / np.sqrt(np.bincount(doc, tfidf * tfidf))[doc]


def find_terms(
    tokens: pa.ChunkedArray, vocabulary: pa.ChunkedArray, shortest: int, longest: int
) -> list[np.ndarray]:
    """Return the document index and term index of every n-gram found in ``vocabulary``."""
    tokens = tokens.combine_chunks()
    vocabulary = vocabulary.combine_chunks()
    matches = []
    words = tokens.flatten()
    doc_idx = tokens.value_parent_indices().to_numpy()
    for length in range(shortest, longest + 1):
        n_ngrams = max(len(words) - length + 1, 0)
        parts = (words[offset : offset + n_ngrams] for offset in range(length))
        ngrams = pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type))
        term = pc.index_in(ngrams, vocabulary).fill_null(-1).to_numpy()
        positions = np.flatnonzero(
            (term >= 0) & (doc_idx[:n_ngrams] == doc_idx[length - 1 :])
        )
        matches.append((doc_idx[positions], term[positions]))
    return [np.concatenate(column) for column in zip(*matches)]


class TermWeights:
    """L2-normalized TF-IDF weights for one group of tokenized documents.

    ``doc_freq`` and ``idf`` describe the vocabulary. ``doc``, ``term`` and ``weight`` hold the
    sparse entries, sorted by document and then by ascending document frequency.
    """

    def __init__(
        self, tokens: pa.ChunkedArray, min_df: int, shortest: int, longest: int
    ):
        tokens, n_docs = tokens.combine_chunks(), len(tokens)
        self._words = tokens.flatten()
        word_ids = self._words.dictionary_encode().indices.to_numpy().astype(np.int64)
        doc_idx = np.append(tokens.value_parent_indices().to_numpy(), -1)
        starts = np.arange(len(word_ids))
        ngram_ids = word_ids
        n_terms = 0
        chunks = []
        for length in range(1, longest + 1):
            flat_idx, occurrences = np.unique(
                ngram_ids * n_docs + doc_idx[starts], return_counts=True
            )
            term, doc = np.divmod(flat_idx, n_docs)
            doc_freq = np.bincount(term)
            is_frequent = doc_freq >= min_df
            if length >= shortest:
                example_starts = np.empty(len(is_frequent), np.int64)
                example_starts[ngram_ids] = starts
                vocab_ids = n_terms + np.cumsum(is_frequent) - 1
                entry_mask = is_frequent[term]
                vocabulary = np.stack(
                    np.broadcast_arrays(example_starts, length, doc_freq)
                )[:, is_frequent]
                chunks.append(
                    (
                        vocabulary,
                        np.stack([doc, vocab_ids[term], occurrences])[:, entry_mask],
                    )
                )
                n_terms += is_frequent.sum()
            # Apriori pruning: an n-gram can only be frequent if its prefix is frequent.
            can_extend = is_frequent[ngram_ids] & (
                doc_idx[starts + length] == doc_idx[starts]
            )
            starts = starts[can_extend]
            extended_ngrams = pa.array(
                ngram_ids[can_extend] * len(word_ids) + word_ids[starts + length]
            )
            ngram_ids = (
                extended_ngrams.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        vocabulary, entries = map(np.hstack, zip(*chunks))
        self._example, self._length, self.doc_freq = vocabulary
        self.idf = np.log((1 + n_docs) / (1 + self.doc_freq)) + 1
        doc_freq_rank = np.argsort(np.argsort(self.doc_freq, kind="stable"))
        order = np.argsort(entries[0] * n_terms + doc_freq_rank[entries[1]])
        self.doc, self.term, term_freq = entries[:, order]
        tfidf = term_freq * self.idf[self.term]
        self.weight = tfidf / np.sqrt(np.bincount(self.doc, tfidf * tfidf))[self.doc]

    def names(self) -> pa.Array:
        """Return the vocabulary terms as strings."""
        words = self._words.take(expand_ranges(self._example, self._length)[0])
        ngrams = pa.ListArray.from_arrays(np.append(0, np.cumsum(self._length)), words)
        return pc.binary_join(ngrams, pa.scalar(" ", words.type))


class SparseMatrix(NamedTuple):
    """A sparse matrix of ``size`` rows in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    size: int


def to_sparse_matrices(*tables: pa.Table) -> list[SparseMatrix]:
    """Convert tables of ``terms`` and ``weights`` lists to matrices sharing 0-based term IDs."""
    term_lists = [table["terms"].combine_chunks() for table in tables]
    rows = [terms.value_parent_indices().to_numpy() for terms in term_lists]
    encoded = pa.concat_arrays(
        [terms.flatten() for terms in term_lists]
    ).dictionary_encode()
    terms = np.split(encoded.indices.to_numpy(), np.cumsum([len(row) for row in rows]))
    weights = (pc.list_flatten(table["weights"]).to_numpy() for table in tables)
    return list(map(SparseMatrix, rows, terms, weights, map(len, tables)))


def sparse_products(
    left: SparseMatrix, right: SparseMatrix
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``left`` and their dot products with every row of ``right``."""
    term_order = np.argsort(right.term, kind="stable")
    right_rows = right.row[term_order]
    right_weights = right.weight[term_order]
    lengths = np.bincount(right.term, minlength=left.term.max(initial=-1) + 1)
    starts = np.cumsum(lengths) - lengths
    cumulative_cost = np.cumsum(
        np.bincount(left.row, lengths[left.term], left.size) + right.size
    )
    block_starts = np.flatnonzero(np.diff(cumulative_cost // _BLOCK_CELLS, prepend=-1))
    for start, stop in zip(block_starts, [*block_starts[1:], left.size]):
        entries = slice(*np.searchsorted(left.row, [start, stop]))
        row, term, weight = (column[entries] for column in left[:3])
        right_idx, left_idx = expand_ranges(starts[term], lengths[term])
        flat_idx = ((row - start) * right.size)[left_idx] + right_rows[right_idx]
        products = np.bincount(
            flat_idx,
            weight[left_idx] * right_weights[right_idx],
            (stop - start) * right.size,
        )
        yield slice(start, stop), products.astype(float, copy=False).reshape(
            stop - start, right.size
        )


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]`` in place. ``root`` gives each set's minimum."""
    while True:
        a, b = root[a], root[b]
        is_disjoint = a != b
        if not is_disjoint.any():
            return
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


class Tile:
    """The sparse unit vectors for one task, which compares ``probe`` rows with ``target`` rows.

    ``row``, ``term`` and ``weight`` hold the entries, sorted by row with the rarest term first.
    ``owned`` marks the terms assigned to this task; other tasks handle the rest.
    """

    def __init__(
        self, ids, row, term, weight, owned=True, probe=True, target=True, copies=1
    ):
        self.ids, self.size = ids, len(ids)
        self.probe, self.target, self.copies = (
            np.broadcast_to(column, self.size) for column in (probe, target, copies)
        )
        self._row = row
        self._term = term
        self._weight = weight
        self._owned = np.broadcast_to(owned, len(term))
        self._n_terms = term.max(initial=-1) + 1
        self._starts = np.searchsorted(row, np.arange(self.size + 1))

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry positions for ``rows``, along with each entry's index into ``rows``."""
        return expand_ranges(
            self._starts[rows], self._starts[rows + 1] - self._starts[rows]
        )

    def _keys(self, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row, term and suffix norm of owned entries that pass the prefix filter."""
        cumulative_squares = np.append(0, np.cumsum(self._weight**2))
        suffix_norm = np.sqrt(
            cumulative_squares[self._starts[self._row + 1]] - cumulative_squares[:-1]
        )
        is_key = self._owned & (suffix_norm >= threshold - _EPSILON)
        return self._row[is_key], self._term[is_key], suffix_norm[is_key]

    def _arrange(self, key_row: np.ndarray, key_term: np.ndarray) -> np.ndarray:
        """Order rows as target-only, both, then probe-only, grouping similar rows within each.

        Comparing each probe with the preceding targets then visits every pair once, and blocks of
        consecutive rows have few distinct terms.
        """
        first_row_by_term = np.full(self._n_terms, self.size)
        locality_key = np.full(self.size, self.size)
        np.minimum.at(first_row_by_term, key_term, key_row)
        np.minimum.at(locality_key, key_row, first_row_by_term[key_term])
        return np.lexsort((locality_key, ~self.target, self.probe))

    def _dense(
        self, rows: np.ndarray, term_to_col: np.ndarray, width: int
    ) -> np.ndarray:
        """Build a dense matrix of ``rows``, omitting terms that ``term_to_col`` maps to 0."""
        positions, row_idx = self._entries(rows)
        matrix = np.zeros((len(rows), width))
        matrix.ravel()[row_idx * width + term_to_col[self._term[positions]]] = (
            self._weight[positions]
        )
        matrix[:, 0] = 0
        return matrix

    def _owns(
        self, a: np.ndarray, b: np.ndarray, dense: np.ndarray, term_to_col: np.ndarray
    ):
        """Check whether this task owns the rarest term shared by row ``a[i]`` and ``dense[b[i]]``."""
        is_owned = np.empty(len(a), bool)
        pending = np.arange(len(a))
        positions = self._starts[a]
        while len(pending):
            is_shared = dense[b[pending], term_to_col[self._term[positions]]] > 0
            is_owned[pending[is_shared]] = self._owned[positions[is_shared]]
            pending = pending[~is_shared]
            positions = positions[~is_shared] + 1
        return is_owned

    def _candidates(self, threshold: float, key_threshold: float):
        """Yield each probe block, the preceding targets sharing a key with it, and row ranks."""
        key_row, key_term, key_norm = self._keys(key_threshold)
        rows = self._arrange(key_row, key_term)
        row_rank = np.argsort(rows)
        key_order = np.argsort(row_rank[key_row], kind="stable")
        key_rank, key_term, key_norm = (
            c[key_order] for c in (row_rank[key_row], key_term, key_norm)
        )
        n_targets = self.target.sum()
        max_norm = np.zeros(self._n_terms)
        for start in range(self.size - self.probe.sum(), self.size, _BLOCK_ROWS):
            stop = min(start + _BLOCK_ROWS, self.size)
            first, last, limit = np.searchsorted(
                key_rank, (start, stop, min(stop, n_targets))
            )
            np.maximum.at(max_norm, key_term[first:last], key_norm[first:last])
            upper_bound = max_norm[key_term[:limit]] * key_norm[:limit]
            max_norm[key_term[first:last]] = 0
            candidate_ranks = key_rank[:limit][
                upper_bound > max(threshold - _EPSILON, 0)
            ]
            yield rows[start:stop], rows[
                np.flatnonzero(np.bincount(candidate_ranks))
            ], row_rank

    def blocks(
        self,
        threshold: float,
        key_threshold: float | None = None,
        owned_only: bool = False,
        needless: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[Block]:
        """Yield blocks covering each probe-target pair at or above ``threshold`` exactly once.

        Several tasks may compare the same pair; with ``owned_only``, all but one report a
        similarity of 0. After each block, the ``needless`` callback may prune the targets still
        pending for its probes.
        """
        owned_only = owned_only and not self._owned.all()
        is_shared = np.bincount(self._term) > 1
        term_to_col = np.zeros(self._n_terms, np.int64)
        for probes, pending, row_rank in self._candidates(
            threshold, key_threshold or threshold
        ):
            terms = np.sort(self._term[self._entries(probes)[0]])
            terms = terms[is_shared[terms] & (np.diff(terms, prepend=-1) > 0)]
            width = len(terms) + 1
            term_to_col[terms] = np.arange(1, width)
            left = self._dense(probes, term_to_col, width)
            batch_size = np.clip(_BLOCK_CELLS // width, 1, _BLOCK_TARGETS)
            while len(pending):
                targets = pending[-batch_size:]
                pending = pending[:-batch_size]
                right = self._dense(targets, term_to_col, width)
                similarity = (left @ right.T) * (
                    row_rank[targets] < row_rank[probes][:, None]
                )
                if owned_only:
                    i, j = np.nonzero(similarity >= threshold)
                    similarity[i, j] *= self._owns(probes[i], j, right, term_to_col)
                yield probes, targets, similarity
                if needless and len(pending):
                    pending = pending[~needless(probes, pending)]
            term_to_col[terms] = 0


class Density:
    """Reduces a tile's pairs to the compact state needed for density-based clustering.

    A row with at least ``min_samples`` documents in its neighborhood is a core point regardless of
    later pairs. An edge between two core points only implies a shared cluster, so it is merged into
    a union-find structure. All other edges have an endpoint with few neighbors so far, so there are
    few of them, and they are stored as unresolved edges (``_loose``).
    """

    def __init__(self, tile: Tile, min_samples: int):
        self._tile, self._min_samples = tile, min_samples
        self._reach = tile.copies.astype(np.float64)
        self._root = np.arange(tile.size)
        self._loose = [np.empty((2, 0), np.int64)]

    def is_core(self) -> np.ndarray:
        return self._reach >= self._min_samples

    def add(self, a: np.ndarray, b: np.ndarray, adjacency: np.ndarray) -> None:
        """Add an edge between rows ``a[i]`` and ``b[j]`` wherever ``adjacency[i, j]`` is true."""
        has_neighbor = adjacency.any(axis=0)
        if not has_neighbor.any():
            return
        b, adjacency, root, copies = (
            b[has_neighbor],
            adjacency[:, has_neighbor],
            self._root,
            self._tile.copies,
        )
        self._reach[a] += adjacency @ copies[b]
        self._reach[b] += copies[a] @ adjacency
        is_core_a, is_core_b = (
            self._reach[rows] >= self._min_samples for rows in (a, b)
        )
        is_core_edge = adjacency & is_core_a[:, None] & is_core_b
        # Union one edge per row first to avoid enumerating most pairs of near-duplicates.
        has_core_edge = is_core_edge.any(axis=1)
        union_sets(
            root, a[has_core_edge], b[is_core_edge.argmax(axis=1)[has_core_edge]]
        )
        i, j = np.nonzero(is_core_edge & (root[a][:, None] != root[b]))
        union_sets(root, a[i], b[j])
        i, j = np.nonzero(adjacency & ~is_core_edge)
        self._loose.append(np.stack([a[i], b[j]]))

    def relaxed(self, min_samples: int) -> "Density":
        """Derive the final state for an equal or lower ``min_samples`` from unresolved edges."""
        if min_samples == self._min_samples:
            return self
        result = copy(self)
        result._min_samples, result._root = min_samples, self._root.copy()
        edges = np.hstack(self._loose)
        is_core_edge = result.is_core()[edges].all(axis=0)
        union_sets(result._root, *edges[:, is_core_edge])
        result._loose = [edges[:, ~is_core_edge]]
        return result

    def joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the rows in ``b`` already in the same set as every row in ``a``."""
        roots = self._root[a]
        return (self._root[b] == roots[0]) & (roots == roots[0]).all()

    def _smallest_ids(self) -> np.ndarray:
        min_ids = self._tile.ids.copy()
        np.minimum.at(min_ids, self._root, self._tile.ids)
        return min_ids[self._root]

    def links(self) -> dict[str, np.ndarray]:
        """Return edges to merge across tiles: each core point to its set, plus unresolved edges."""
        ids = self._tile.ids
        copies = self._tile.copies
        core_rows = np.flatnonzero(self.is_core())
        a, b = np.hstack([[core_rows, core_rows], *self._loose])
        is_core_edge = np.arange(len(a)) < len(core_rows)
        return {
            "src": ids[a],
            "dst": np.where(is_core_edge, self._smallest_ids()[b], ids[b]),
            "src_copies": copies[a],
            "dst_copies": copies[b],
            "dense": is_core_edge,
        }

    def clusters(self) -> np.ndarray:
        """Return each row's cluster label, or -1 for noise. The tile must hold a whole group."""
        is_core, (a, b) = self.is_core(), np.hstack(self._loose)
        union_sets(self._root, a[is_core[a] & is_core[b]], b[is_core[a] & is_core[b]])
        labels = np.full(self._tile.size, self._tile.size, np.int32)
        labels[is_core] = np.unique(self._smallest_ids()[is_core], return_inverse=True)[
            1
        ]
        for border, neighbor in ((a, b), (b, a)):
            is_border_edge = is_core[neighbor] & ~is_core[border]
            np.minimum.at(
                labels, border[is_border_edge], labels[neighbor[is_border_edge]]
            )
        return np.where(labels < self._tile.size, labels, -1)


def top_k_matches(
    tile: Tile, threshold: float, k: int, decimals: int, bidirectional: bool
) -> dict:
    """Return each probe's top ``k`` targets, ranked by rounded similarity, then by smallest ID.

    If ``bidirectional`` is true, also return each target's top probes.
    """
    min_similarity = np.full(tile.size, threshold)
    tolerance = 10.0**-decimals
    candidates, n_pending = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ], 0

    def prune_to_top_k() -> tuple[tuple, np.ndarray]:
        a, b, similarity = map(np.concatenate, zip(*candidates))
        order = np.lexsort((tile.ids[b], -similarity.round(decimals), a))
        rank = np.arange(len(order)) - np.searchsorted(a[order], a[order]) + 1
        kth, top_k = order[rank == k], order[rank <= k]
        min_similarity[a[kth]] = np.maximum(similarity[kth] - tolerance, threshold)
        return (a[top_k], b[top_k], similarity[top_k]), rank[rank <= k]

    def select_candidates(
        a: np.ndarray, b: np.ndarray, similarity: np.ndarray
    ) -> tuple:
        has_candidate = similarity.max(axis=1) >= min_similarity[a]
        id_order = np.argsort(tile.ids[b])
        a = a[has_candidate]
        b = b[id_order]
        similarity = similarity[has_candidate][:, id_order]
        score = similarity.round(decimals) * (similarity >= threshold)
        row_idx = np.arange(len(a))
        for _ in range(k):
            score[row_idx, score.argmax(axis=1)] = -1
        i, j = np.nonzero((score < 0) & (similarity >= min_similarity[a][:, None]))
        return a[i], b[j], similarity[i, j]

    for probes, targets, block in tile.blocks(threshold):
        for view in ((probes, targets, block), (targets, probes, block.T))[
            : 1 + bidirectional
        ]:
            candidates.append(select_candidates(*view))
            n_pending += len(candidates[-1][0])
        if n_pending > 2 * k * tile.size:
            candidates, n_pending = [prune_to_top_k()[0]], 0
    (a, b, similarity), rank = prune_to_top_k()
    ids = tile.ids
    return {
        "id": ids[a],
        "other_id": ids[b],
        "similarity": similarity,
        "match_rank": rank,
    }
