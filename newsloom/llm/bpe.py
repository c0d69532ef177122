"""Byte-level BPE encoding and decoding using the merge ranks of a pretrained vocabulary.

Both operations are row-wise and require no shuffle.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from newsloom.llm.batches import (
    BoundedCache,
    Texts,
    annotate,
    cut,
    run_start_mask,
    lists,
    lengths_to_offsets,
    owners,
)
from newsloom.llm.expressions import valid_text
from newsloom.llm.pretokenizer import Pretokenizer

# Pieces up to this length use vectorized merging (one pair each per round). Longer ones use a heap.
_SHORT_BYTES = 64
# Block size for heap-based merging of long pieces.
_HEAP_BYTES = 2**12
_NO_MERGE = 2**31 - 1


class ByteBpe:
    """A byte-level BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_id.get, range(max(by_id) + 1)), pa.large_binary()
        )
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_MERGE)]).T.copy()
        self._ranks = dict(ranks)
        self._pretokenizer = Pretokenizer()

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._merged[idx], _NO_MERGE)

    def _merge_short(self, pieces: Texts) -> pa.Array:
        ids, piece_idx = self._byte_ids[pieces.data], owners(pieces.offsets)
        # Store each final token at its starting byte offset to preserve token order.
        byte_offsets, final_ids = np.arange(len(ids)), np.full(len(ids), -1, np.int32)
        ranks, is_stale = np.full(len(ids), _NO_MERGE), np.ones(len(ids), bool)
        while len(ids):
            is_piece_start = run_start_mask(piece_idx)
            pair_idx = np.flatnonzero(is_stale[:-1] & ~is_piece_start[1:])
            ranks[pair_idx] = self._pair_ranks(ids[pair_idx], ids[pair_idx + 1])
            starts = np.flatnonzero(is_piece_start)
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_pairs >> 32 != _NO_MERGE
            active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            final_ids[byte_offsets[~active]] = ids[~active]
            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[left], ranks[left], active[left + 1] = ranks[left], _NO_MERGE, False
            is_stale[:] = False
            is_stale[left] = is_stale[left - 1] = True
            active = np.flatnonzero(active)
            ids, piece_idx, byte_offsets, ranks, is_stale = (
                values[active]
                for values in (ids, piece_idx, byte_offsets, ranks, is_stale)
            )
        starts = np.flatnonzero(final_ids >= 0)
        return lists(np.searchsorted(starts, pieces.offsets), final_ids[starts])

    def _merge_on_heap(self, piece: bytes) -> list[int]:
        size, heap = len(piece), []
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < size:
                end = token_ends[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Merge a long piece in blocks, overlapping each block with the preceding tokens.

        A token sequence is a valid encoding if and only if every adjacent pair is (Berglund and
        van der Merwe, NCMA 2023). A block boundary is therefore correct once re-encoding leaves
        the first token of the overlap unchanged.
        """
        ids = array("i", self._merge_on_heap(piece[:_HEAP_BYTES]))
        for block_start in range(_HEAP_BYTES, len(piece), _HEAP_BYTES):
            overlap = ids[-2:]
            while True:
                start = block_start - self._lengths[overlap].sum()
                merged = self._merge_on_heap(piece[start : block_start + _HEAP_BYTES])
                if not start or merged[0] == overlap[0]:
                    break
                overlap = ids[-2 * len(overlap) :]
            ids[-len(overlap) :] = array("i", merged)
        return np.asarray(ids)

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece by exact vocabulary match, or else by merging lowest ranks first."""
        ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_short = pc.binary_length(pieces).to_numpy() <= _SHORT_BYTES
        exact, short, long = (
            np.flatnonzero(mask)
            for mask in (ids >= 0, (ids < 0) & is_short, (ids < 0) & ~is_short)
        )
        merged = [
            lists(np.arange(len(exact) + 1), ids[exact]),
            self._merge_short(Texts.of(pieces.take(short))),
            pa.array(
                map(self._merge_long, pieces.take(long).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(merged).take(
            np.argsort(np.concatenate([exact, short, long]))
        )

    def encode(
        self, texts: Texts, cached_merge: BoundedCache
    ) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and their starting byte offsets within that text."""
        boundaries = self._pretokenizer.boundaries(texts)
        pieces = cut(texts.raw, boundaries).dictionary_encode()
        ids = cached_merge(pieces.dictionary).take(pieces.indices).flatten().to_numpy()
        starts = lengths_to_offsets(self._lengths[ids])
        row_offsets = np.searchsorted(starts, texts.offsets)
        token_offsets = starts[:-1] - np.repeat(
            texts.offsets[:-1], np.diff(row_offsets)
        )
        return lists(row_offsets, ids), lists(
            row_offsets, token_offsets.astype(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError(
                "Cannot decode a null id, or one that the vocabulary lacks."
            )
        tokens = Texts.of(tokens)
        return cut(tokens.raw, tokens.offsets[_list_offsets(id_lists)]).cast(
            pa.binary()
        )


def _list_offsets(id_lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())


def encode(docs: DataFrame, vocabulary: ByteBpe, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting byte offset of each token in the text.

    If ``verify`` is set, the ids are decoded in the same pass and ``round_trips`` indicates
    whether the result matches the text.

    There are no special tokens. Pairs of equal rank are merged leftmost first. Null and empty
    texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated,
    duplicate rows are encoded independently, and existing columns with these names are overwritten.
    """
    cached_merge = BoundedCache(vocabulary.merge)

    def encode_batch(texts: Texts) -> dict:
        ids, offsets = vocabulary.encode(texts, cached_merge)
        matches = (
            pc.equal(vocabulary.decode(ids), cut(texts.raw, texts.offsets))
            if verify
            else None
        )
        return {"token_ids": ids, "token_offsets": offsets, "round_trips": matches}

    schema = "token_ids ARRAY<INT>, token_offsets ARRAY<INT>"
    if verify:
        schema += ", round_trips BOOLEAN"
    return annotate(docs, encode_batch, [valid_text()], schema)


def decode(token_ids: Column, vocabulary: ByteBpe) -> Column:
    """Decode token ids to bytes. A null array returns empty bytes; an unknown id raises an error.

    Any slice of the array decodes to the bytes between the corresponding ``token_offsets``.
    """

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_udf(token_ids)


def pack(token_ids: Column) -> Column:
    """Pack token ids as little-endian uint32, the format that training data loaders memory-map."""

    @arrow_udf("binary")
    def pack_udf(id_lists: pa.Array) -> pa.Array:
        raw = id_lists.flatten().to_numpy().astype("<u4").tobytes()
        return cut(raw, 4 * _list_offsets(id_lists)).cast(pa.binary())

    return pack_udf(token_ids)
