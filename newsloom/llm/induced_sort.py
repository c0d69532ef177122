"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

Based on Nong, Zhang and Chan (SA-IS, DCC 2009) and Bingmann, Fischer and Osipov (eSAIS, ALENEX
2013).

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An *LMS*
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending pass induces the order of the L-type suffixes, and a descending pass then
induces the order of all suffixes. The LMS suffixes are sorted by naming each LMS substring with its
rank and recursively sorting the reduced string of names.

Each pass pops suffixes from a disk-backed priority queue, one band (a range of first symbols) at a
time, and pushes their predecessors. Each entry packs a position and its LCP with the previous
entry, so LCP values are induced along with the order at every level. Only a bounded block of
entries is held in memory; the text and all other large arrays are memory-mapped.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from newsloom.llm.batches import run_start_mask
from newsloom.llm.spill import SpillQueue, allocate, blocks

_LCP_BITS = 15
MAX_LCP = 2**_LCP_BITS - 2

# Approximate working memory per block entry.
_BYTES_PER_ENTRY = 128
# Narrow bands keep most induction in the queue, where it is cheapest.
_LEAST_BANDS, _LEAST_BAND_SIZE = 32, 4096


def _pack(positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
    return positions << _LCP_BITS | lcp


def unpack(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack entries into suffix positions and each suffix's LCP with the previous entry."""
    return entries >> _LCP_BITS, entries & 2**_LCP_BITS - 1


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort a block of keys, returning the sorted keys and their original indices."""
    index_bits = len(keys).bit_length()
    packed = np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & 2**index_bits - 1


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[first : last + 1]`` for each range, using a sparse table."""
    level = np.frexp(last - first + 1)[1] - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), np.int16)
    table[0] = values
    for k in range(1, len(table)):
        half = 2 ** (k - 1)
        np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
    offset = level.astype(np.int64) * len(values)
    return np.minimum(
        table.take(offset + first), table.take(offset + last + 1 - (1 << level))
    )


class _RecursionLevel:
    """One recursion level's text, suffix types (``rises`` marks S-type) and alphabet bands."""

    def __init__(self, text: np.ndarray, alphabet_size: int, memory_bytes: int):
        self.text = text
        self.size = len(text)
        self.memory_bytes = memory_bytes
        self.block = max(memory_bytes // _BYTES_PER_ENTRY, 1)
        self.band_size = min(
            self.block, max(self.size // _LEAST_BANDS, _LEAST_BAND_SIZE)
        )
        self.rises = self.array(self.size, bool)
        for block in reversed(list(blocks(self.size - 1, self.block))):
            curr = text[block]
            following = text[block.start + 1 : block.stop + 1]
            # A run of equal symbols takes the type of its end, which may be in the next block.
            ends = np.flatnonzero(curr != following)
            types = np.append(curr[ends] < following[ends], self.rises[block.stop])
            self.rises[block] = np.repeat(
                types, np.diff(ends, prepend=-1, append=len(curr) - 1)
            )
        self.band_edges = self._band_edges(alphabet_size)

    def array(self, length: int, dtype: type = np.int64) -> np.ndarray:
        return allocate(length, dtype, self.memory_bytes)

    def _band_edges(self, alphabet_size: int) -> np.ndarray:
        """Partition the alphabet into bands of one symbol or at most ``2 * band_size`` suffixes."""
        counts = self.array(alphabet_size)
        for block in blocks(self.size, self.block):
            np.add.at(counts, self.text[block], 1)
        edges, offset = [[0, alphabet_size]], 0
        for block in blocks(alphabet_size, self.block):
            cum_counts = offset + np.cumsum(counts[block])
            is_full = (
                np.diff(cum_counts // self.band_size, prepend=offset // self.band_size)
                > 0
            )
            edges.append(block.start + np.flatnonzero(is_full) + 1)
            edges.append(block.start + np.flatnonzero(counts[block] > self.band_size))
            offset = cum_counts[-1]
        return np.unique(np.concatenate(edges))

    def valleys(self) -> Iterator[np.ndarray]:
        """Yield blocks of LMS positions in text order."""
        for block in blocks(self.size - 1, self.block):
            next_is_s_type = self.rises[block.start + 1 : block.stop + 1]
            yield block.start + 1 + np.flatnonzero(next_is_s_type & ~self.rises[block])

    def common_prefix(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison, up to ``limit`` symbols."""
        limit = np.minimum(limit, self.size - np.maximum(a, b))
        lcp, active, width = np.zeros(len(a), np.int64), np.flatnonzero(limit > 0), 2
        while len(active):
            width = min(2 * width, max(4 * self.block // len(active), 1), 256)
            offsets = lcp[active] + np.arange(width)[:, None]
            left, right = (
                self.text.take(pos[active] + offsets, mode="clip") for pos in (a, b)
            )
            n_matched = np.logical_and.accumulate(left == right).sum(axis=0)
            lcp[active] += n_matched
            active = active[(n_matched == width) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)


class _InductionPass:
    """One pass over the alphabet that merges sorted seeds with the suffixes induced from them."""

    def __init__(self, level: _RecursionLevel, downward: bool, max_lcp: int):
        self.level = level
        self.downward = downward
        self.max_lcp = max_lcp
        # Sort keys are symbols, inverted for a descending pass so that keys always increase.
        self.top = int(level.band_edges[-1]) - 1
        self.edges = (
            self.top + 1 - level.band_edges[::-1] if downward else level.band_edges
        )
        self.last_position = self.last_key = -1

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.level.text.take(positions).astype(np.int64)
        return self.top - symbols if self.downward else symbols

    def _inducing(self, positions: np.ndarray) -> np.ndarray:
        """Return the indices of the suffixes whose predecessors are induced in this pass."""
        prev_is_s_type = self.level.rises.take(positions - 1)
        return np.flatnonzero((prev_is_s_type == self.downward) & (positions > 0))

    def _distribute(
        self, queue: SpillQueue, sorted_keys: np.ndarray, entries: np.ndarray
    ) -> None:
        bounds = np.searchsorted(sorted_keys, self.edges)
        for band in np.flatnonzero(np.diff(bounds)).tolist():
            queue.push(band, entries[bounds[band] : bounds[band + 1]])

    def _push_predecessors(
        self, queue: SpillQueue, positions, lcp, min_key: int
    ) -> None:
        """Enqueue the induced predecessors whose key is at least ``min_key``.

        The LCP of two suffixes with the same first symbol is one more than the minimum LCP in the
        range between their successors.
        """
        source_idx = self._inducing(positions)
        keys, order = _stable_sort(self._keys(positions[source_idx] - 1))
        n_skipped = np.searchsorted(keys, min_key)
        keys = keys[n_skipped:]
        source_idx = source_idx[order[n_skipped:]]
        induced_lcp = 0
        if self.max_lcp:
            # Across blocks, the LCP is 1 if this block starts a new key and unknown (0) otherwise.
            induced_lcp = np.full(len(source_idx), int(lcp[0] == 0))
            repeat_idx = np.flatnonzero(~run_start_mask(keys))
            min_lcp = _range_minima(
                lcp, source_idx[repeat_idx - 1] + 1, source_idx[repeat_idx]
            )
            induced_lcp[repeat_idx] = np.minimum(min_lcp + 1, self.max_lcp)
        self._distribute(queue, keys, _pack(positions[source_idx] - 1, induced_lcp))

    def _settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a fully sorted block and compute any LCP values that were not induced."""
        positions, lcp = unpack(entries)
        if self.max_lcp:
            keys = self._keys(positions)
            same_key = keys == np.append(self.last_key, keys[:-1])
            lcp *= same_key
            unknown = np.flatnonzero(same_key & (lcp == 0))
            prev_pos = np.where(unknown > 0, positions[unknown - 1], self.last_position)
            lcp[unknown] = self.level.common_prefix(
                prev_pos, positions[unknown], self.max_lcp
            )
            self.last_position, self.last_key = positions[-1], keys[-1]
        return positions, lcp

    def _order_band(
        self, queued: np.ndarray, seeds: np.ndarray, end_key: int
    ) -> np.ndarray:
        """Sort a multi-key band, including the predecessor chains that stay within it.

        Within a key, queued suffixes come first, then chained suffixes, then seeds. Chained
        suffixes are ordered by their successors, which are resolved by pointer doubling.
        """
        frontiers = [np.concatenate([queued, seeds])]
        successors = []
        n_input = total = len(frontiers[0])
        while len(frontiers[-1]):
            positions = frontiers[-1] >> _LCP_BITS
            source_idx = self._inducing(positions)
            source_idx = source_idx[self._keys(positions[source_idx] - 1) < end_key]
            successors.append(total - len(positions) + source_idx)
            frontiers.append(_pack(positions[source_idx] - 1, 0))
            total += len(source_idx)
        entries = np.concatenate(frontiers)
        jump = np.concatenate([np.arange(n_input), *successors])
        priority = np.repeat([0, 2, 1], [len(queued), len(seeds), total - n_input])
        keys, order = _stable_sort(3 * self._keys(entries >> _LCP_BITS) + priority)
        rank = np.empty(total, np.int64)
        rank[order] = np.arange(total)
        slots = np.flatnonzero(order >= n_input)
        tied, keys = order[slots], keys[slots]
        while len(tied):
            is_run_start = run_start_mask(keys)
            order[slots], rank[tied] = tied, np.maximum.accumulate(slots * is_run_start)
            still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
            tied, slots = tied[still_tied], slots[still_tied]
            keys = rank[tied] * total + rank[jump[tied]]
            jump[tied] = jump[jump[tied]]
            key_order = np.argsort(keys)
            tied, keys = tied[key_order], keys[key_order]
        return entries[order]

    def _blocks(
        self, queue: SpillQueue, seeds: SpillQueue
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield sorted blocks, each with the minimum predecessor key still to be enqueued."""
        for band, (first_key, end_key) in enumerate(zip(self.edges, self.edges[1:])):
            if end_key - first_key == 1:
                for source in (queue, seeds):
                    while len(entries := source.pop(band, self.level.band_size)):
                        for block in blocks(len(entries), 2 * self.level.block):
                            yield entries[block], first_key
            elif len(
                entries := self._order_band(queue.pop(band), seeds.pop(band), end_key)
            ):
                yield entries, end_key

    def run(
        self, seed_blocks: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (positions, LCP values) blocks for the seeds and all suffixes induced from them."""
        memory_bytes = self.level.memory_bytes
        with SpillQueue(memory_bytes) as queue, SpillQueue(memory_bytes) as seeds:
            for entries in seed_blocks:
                keys, order = _stable_sort(self._keys(entries >> _LCP_BITS))
                self._distribute(seeds, keys, entries[order])
            if not self.downward:
                last_suffix = np.array([self.level.size - 1])
                self._distribute(queue, self._keys(last_suffix), _pack(last_suffix, 0))
            for entries, min_key in self._blocks(queue, seeds):
                positions, lcp = self._settle(entries)
                self._push_predecessors(queue, positions, lcp, min_key)
                yield positions, lcp


def _reverse_into(
    out: np.ndarray, chunks: Iterable[tuple[np.ndarray, np.ndarray]]
) -> None:
    """Fill ``out`` in reverse, shifting each LCP so that it still refers to the previous entry."""
    end = len(out)
    for positions, lcp in chunks:
        if len(positions):
            out[end : end + 1] |= lcp[0]
            out[end - len(positions) : end] = _pack(positions, np.append(lcp[1:], 0))[
                ::-1
            ]
            end -= len(positions)


def _induce(
    level: _RecursionLevel,
    lms_blocks: Iterable[np.ndarray],
    max_lcp: int,
    out: np.ndarray,
) -> None:
    """Run both passes, writing all suffixes to ``out`` in the order induced by the LMS suffixes."""

    def induce_l_type() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for positions, lcp in _InductionPass(level, False, max_lcp).run(lms_blocks):
            is_l_type = ~level.rises.take(positions)
            yield positions[is_l_type], lcp[is_l_type]

    # A pass enqueues all its seeds before yielding, so its input and output can share an array.
    seeds = out[: level.size - np.count_nonzero(level.rises)]
    _reverse_into(seeds, induce_l_type())
    seed_blocks = (seeds[block] for block in blocks(len(seeds), level.block))
    _reverse_into(out, _InductionPass(level, True, max_lcp).run(seed_blocks))


def _name_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray, partially_sorted: np.ndarray
) -> tuple[np.ndarray, int]:
    """Name each LMS substring by its rank, and return the reduced string and its alphabet size."""
    index_dtype = np.min_scalar_type(len(lms_positions))
    names = level.array(len(lms_positions) - 1, index_dtype)
    ordinal_by_position = level.array(level.size, index_dtype)
    for block in blocks(len(names), level.block):
        ordinal_by_position[lms_positions[block]] = (
            np.arange(block.start, block.stop) + 1
        )
    # The last LMS substring runs past the end of the text and is unique, so it serves as a
    # sentinel for the first comparison.
    n_names, prev_idx = 0, len(names) - 1
    for block in blocks(level.size, level.block):
        lms_idx = ordinal_by_position.take(partially_sorted[block] >> _LCP_BITS)
        lms_idx = np.append(prev_idx, lms_idx[lms_idx > 0].astype(np.int64) - 1)
        starts = lms_positions[lms_idx]
        lengths = lms_positions[lms_idx + 1] - starts + 1
        limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
        is_new = level.common_prefix(starts[:-1], starts[1:], limits) < lengths[1:]
        names[lms_idx[1:]] = n_names + np.cumsum(is_new) - 1
        n_names = n_names + np.count_nonzero(is_new)
        prev_idx = lms_idx[-1]
    return names, n_names


def _sort_lms_suffixes(
    level: _RecursionLevel, max_lcp: int, scratch: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the LMS suffix entries in sorted order, recursing on the reduced string if needed."""
    lms_positions = level.array(sum(map(len, level.valleys())) + 1)
    n_lms = 0
    for positions in level.valleys():
        lms_positions[n_lms : n_lms + len(positions)] = positions
        n_lms += len(positions)
    lms_positions[n_lms] = level.size
    if not n_lms:
        return
    _induce(level, (_pack(positions, 0) for positions in level.valleys()), 0, scratch)
    names, alphabet_size = _name_lms_substrings(level, lms_positions, scratch)
    order = scratch[:n_lms]
    if alphabet_size < n_lms:
        # LMS positions are at least two symbols apart, so half the LCP limit is sufficient.
        _sort_into(order, names, alphabet_size, (max_lcp + 1) // 2, level.memory_bytes)
    else:
        for block in blocks(n_lms, level.block):
            order[names[block]] = _pack(np.arange(block.start, block.stop), 0)
    last_start = level.size
    for block in blocks(n_lms, level.block):
        lms_idx, reduced_lcp = unpack(order[block])
        starts = lms_positions[lms_idx]
        min_lcp = np.minimum(lms_positions[lms_idx + reduced_lcp] - starts, max_lcp)
        prev_starts = np.append(last_start, starts[:-1])
        last_start = starts[-1]
        extra_lcp = level.common_prefix(
            prev_starts + min_lcp, starts + min_lcp, max_lcp - min_lcp
        )
        yield _pack(starts, min_lcp + extra_lcp)


def _sort_into(
    out, text: np.ndarray, alphabet_size: int, max_lcp: int, memory_bytes: int
) -> None:
    level = _RecursionLevel(text, alphabet_size, memory_bytes)
    _induce(level, _sort_lms_suffixes(level, max_lcp, out), max_lcp, out)


def sort_suffixes(text: np.ndarray, max_lcp: int, memory_bytes: int) -> np.ndarray:
    """Return the suffix array of a byte array as packed (position, LCP) entries; see `unpack`.

    LCP values are capped at ``max_lcp`` and exact below it. Each queue, block and array holds at
    most about ``memory_bytes`` in memory, regardless of the text length.
    """
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(f"max_lcp must be from 1 to {MAX_LCP}.")
    result = allocate(len(text), np.int64, memory_bytes)
    if len(text):
        _sort_into(result, text, 256, max_lcp, memory_bytes)
    return result
