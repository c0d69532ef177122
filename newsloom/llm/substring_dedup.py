"""Word-level substring deduplication based on Rabin-Karp hashes of sliding windows."""

from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, floor, shiftright

from newsloom.llm.batches import Texts, Words, annotate, run_start_mask, flat_map
from newsloom.llm.expressions import (
    total_span_length,
    merge_spans,
    span,
    spans_or_empty,
    text_bytes,
)
from newsloom.llm.rows import KEY, join_on_row_key, with_row_key, store
from newsloom.llm.windows import BASES, rolling_hash, sliding_window_starts
from newsloom.scratch import release

# The shuffle has one row per word, so keep rows narrow. From high to low bits, ``rest`` packs 32
# extra hash bits, the window's start, and a flag that is set if its task has seen it twice.
_WINDOW_SCHEMA = "hash BIGINT, rest BIGINT, _row_id BIGINT, _row_hash BIGINT"
_TAIL_SHIFT = 32
_SLOT_BITS = 20


class _RecentWindowCache:
    """A fixed-size, direct-mapped cache in which a new window evicts the entry in its slot.

    Slots are indexed by the high bits of the hash, so sorted hashes access memory sequentially.
    """

    @cached_property
    def _slots(self) -> np.ndarray:
        # The sentinel is larger than any hash tail, so an empty slot never matches.
        return np.full((2, 2**_SLOT_BITS), 2**_TAIL_SHIFT)

    def holds(self, hashes: np.ndarray, tails: np.ndarray) -> np.ndarray:
        slot = hashes >> 64 - _SLOT_BITS
        return (self._slots[0][slot] == hashes) & (self._slots[1][slot] == tails)

    def add(self, hashes: np.ndarray, tails: np.ndarray) -> None:
        slot = hashes >> 64 - _SLOT_BITS
        self._slots[0][slot], self._slots[1][slot] = hashes, tails


class PartialCount:
    """Map-side window counts, capped at two and shared across all batches of a task.

    Two rows are enough to detect a duplicate, so further copies need not go to the same partition.
    A cache eviction costs one extra row but never changes the result, and hot windows are quickly
    cached again.
    """

    def __init__(self):
        self._once = _RecentWindowCache()
        self._twice = _RecentWindowCache()
        self._n_met = 0

    def add(
        self, hashes: np.ndarray, tails: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count windows and return their known-duplicate flags and salts (0 if Spark must count)."""
        order = np.argsort(hashes)
        hashes, tails = hashes[order], tails[order]
        run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(tails))
        counts = np.diff(run_starts, append=len(order))
        first_idx = order[run_starts]
        hashes = hashes[run_starts]
        tails = tails[run_starts]
        seen_twice = self._twice.holds(hashes, tails)
        is_repeated = seen_twice | self._once.holds(hashes, tails) | (counts > 1)
        self._once.add(hashes, tails)
        self._twice.add(hashes[is_repeated], tails[is_repeated])

        repeat_mask = np.empty(len(order), bool)
        salt = self._n_met + 1 + np.arange(len(order))
        repeat_mask[order], salt[first_idx[~seen_twice]] = (
            np.repeat(is_repeated, counts),
            0,
        )
        self._n_met += len(order)
        return repeat_mask, salt


def _hashed_windows(docs: DataFrame, width: int, bucket: int, shares: int) -> DataFrame:
    """Return the windows in one of ``shares`` hash buckets, pre-aggregated by `PartialCount`.

    To limit skew, a hot window keeps its hash in only two rows per task. Its other copies each get
    a unique salt, or are dropped if neighbouring windows cover their words.
    """
    partial_count = PartialCount()

    def hash_batch(texts: Texts, *key_arrays: pa.Array) -> dict:
        words = Words(texts)
        positions, doc_idx = sliding_window_starts(words.offsets, width)
        hashes, tails = (
            rolling_hash(values, width, base).view(np.int64)
            for values, base in zip(words.hashes(), BASES)
        )
        tails = tails[positions] >> _TAIL_SHIFT
        selected = np.flatnonzero(tails.astype(np.uint32) % shares == bucket)
        positions, doc_idx, tails = (
            positions[selected],
            doc_idx[selected],
            tails[selected],
        )
        hashes = hashes[positions]
        start = positions - words.offsets[doc_idx]

        is_repeated, salt = partial_count.add(hashes, tails)
        repeat_idx = np.flatnonzero(is_repeated)
        emit_mask = salt == 0
        is_first = run_start_mask(doc_idx[repeat_idx]) | run_start_mask(
            start[repeat_idx] // width
        )
        emit_mask[repeat_idx[is_first | np.roll(is_first, -1)]] = True
        rest = tails << _TAIL_SHIFT | start << 1 | is_repeated
        keys = {
            name: array.take(doc_idx[emit_mask]) for name, array in zip(KEY, key_arrays)
        }
        return {"hash": (hashes + salt)[emit_mask], "rest": rest[emit_mask], **keys}

    # Each task starts with empty counts. Sort so that a retried task sees texts in the same order.
    texts = with_row_key(docs).select("text", *KEY).sortWithinPartitions(*KEY)
    return flat_map(texts, hash_batch, [text_bytes(), *KEY], _WINDOW_SCHEMA)


def _find_repeated_spans(windows: DataFrame, width: int) -> DataFrame:
    """Count windows in a single shuffle and merge nearby duplicates into spans."""
    rest = col("rest")
    # The first count sorts on one numeric key, which is fast and leaves few rows for the second.
    for key in (["hash"], ["hash", shiftright(rest, _TAIL_SHIFT)]):
        with_counts = windows.withColumn(
            "rows", count("*").over(Window.partitionBy(*key))
        )
        windows = with_counts.filter(col("rows") + rest.bitwiseAND(1) > 1).drop("rows")
    start = shiftright(rest.bitwiseAND(2**_TAIL_SHIFT - 1), 1)
    return windows.groupBy(*KEY, floor(start / width).alias("stretch")).agg(
        F.min(start).alias("start"), (F.max(start) + width).alias("end")
    )


def _remove_word_spans(texts: Texts, removed: pa.Array) -> dict:
    word_counts, kept_texts = [], []
    for text, spans in zip(texts, removed.to_pylist()):
        words, kept_words, cursor = text.split(), [], 0
        for removed_span in spans:
            kept_words += words[cursor : removed_span["start"]]
            cursor = removed_span["end"]
        word_counts.append(len(words))
        kept_texts.append(b" ".join(kept_words + words[cursor:]))
    return {"n_words": word_counts, "kept_text": kept_texts}


def remove_repeated_words(
    docs: DataFrame, width: int = 35, passes: int = 3
) -> DataFrame:
    """Remove duplicate sequences of at least ``width`` words.

    Adds ``n_words``, ``removed_spans`` and ``n_removed``, all measured in words, and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a window of ``width`` words that also occurs elsewhere in the input, including in the same
    document. All occurrences are removed. Windows are compared by a 96-bit hash. The remaining
    words are joined with single spaces.

    Hashes are split into ``passes`` buckets that are counted sequentially. This reduces shuffle
    disk usage at the cost of one scan per bucket, and does not affect the result.

    Null, empty and short texts have no windows; long texts are not truncated. Duplicate rows match
    each other regardless of their ids. Empty input gives empty output, and existing output columns
    are overwritten.
    """
    if width < 1 or passes < 1:
        raise ValueError("width and passes must be at least 1.")
    bucket_spans = [
        store(_find_repeated_spans(_hashed_windows(docs, width, bucket, passes), width))
        for bucket in range(passes)
    ]
    spans = collect_list(span(col("start"), col("end")))
    by_document = reduce(DataFrame.unionByName, bucket_spans).groupBy(*KEY)
    with_spans = join_on_row_key(
        docs, by_document.agg(merge_spans(spans).alias("removed_spans"))
    )
    release(*bucket_spans)
    with_spans = with_spans.withColumn("removed_spans", spans_or_empty("removed_spans"))
    inputs = [text_bytes(), "removed_spans"]
    return annotate(
        with_spans, _remove_word_spans, inputs, "n_words BIGINT, kept_text BINARY"
    ).withColumns(
        {
            "kept_text": col("kept_text").cast("string"),
            "n_removed": total_span_length(col("removed_spans")),
        }
    )
