"""Byte-level exact substring deduplication with suffix arrays (Lee et al., ACL 2022).

A single suffix array cannot be shared across a cluster, so the corpus is sharded by content:

1. Each byte window has an *anchor*, or minimizer: its substring with the smallest hash. Equal
   windows have equal anchors. Consecutive windows with the same anchor form a *piece* of the text.
2. A piece whose anchor occurs only once contains no duplicates. For any other anchor, the distinct
   pieces go to one shard, as do two representative occurrences of each duplicated piece. Adjacent
   pieces shared by two texts are merged into a *passage* to avoid shuffling their overlap twice.
3. Each shard is suffix-sorted on its task's disk (`newsloom.llm.induced_sort`). Windows grouped
   into one run by their longest common prefix (LCP) lengths are equal. Only this step marks bytes
   as duplicates.

A hot anchor with many distinct pieces, such as the boundary of a passage quoted by a third of the
corpus, would skew its shard. Its pieces are resharded by longer anchors and finally by whole
windows, which no two distinct pieces share.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    bitwise_not,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from newsloom import settings
from newsloom.llm.batches import Texts, run_start_mask, flat_map
from newsloom.llm.expressions import (
    total_span_length,
    let,
    merge_spans,
    span,
    spans_or_empty,
    text_bytes,
)
from newsloom.llm.induced_sort import MAX_LCP, sort_suffixes, unpack
from newsloom.llm.rows import (
    KEY,
    join_on_row_key,
    with_row_key,
    materialize_lookup,
    store,
)
from newsloom.llm.spill import SpillFile, allocate, blocks
from newsloom.llm.windows import (
    BASES,
    rolling_hash,
    window_minima,
    sliding_window_starts,
)
from newsloom.scratch import release

_PIECE_KEY = ["anchor", "digest"]
_PIECE_SCHEMA = """anchor BIGINT, digest BIGINT, _row_id BIGINT, _row_hash BIGINT, offset INT, size INT,
    sightings INT"""
# Anchor length as a fraction of the window width, for each successive round of sharding.
_ANCHOR_SHARES = (0.36, 0.92, 1.0)
_BLOCK = 2**15
_PASSAGE_BYTES = 4096


@dataclass(frozen=True)
class ShardLimits:
    """Per-task resource limits. They do not affect the result.

    ``memory_bytes`` is how much each queue or array in the sort may hold before spilling to disk.
    ``max_pieces`` is how many distinct pieces an anchor may have before it is resharded.
    ``shard_bytes`` is an upper bound on the mean shard size.
    """

    memory_bytes: int = 16 * 2**20
    max_pieces: int = 4096
    shard_bytes: int = 64 * 2**20


def _digests(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    parts = map(raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(starts)
    ).view(np.int64)


def _anchor_changes(texts: Texts, width: int, anchor: int) -> np.ndarray:
    """Return the window and anchor offsets wherever a text starts or the anchor position changes."""
    is_doc_start = np.zeros(len(texts.raw) + 1, bool)
    is_doc_start[texts.offsets] = True
    results = [np.empty((2, 0), np.int64)]
    previous = -1
    for block in blocks(len(texts.raw) - width + 1, _BLOCK):
        data = texts.data[block.start : block.stop + width - 1] * np.uint64(BASES[1])
        anchor_pos = block.start + window_minima(
            rolling_hash(data, anchor), width - anchor + 1
        )
        changes = np.flatnonzero(
            (np.diff(anchor_pos, prepend=previous) != 0) | is_doc_start[block]
        )
        results.append([block.start + changes, anchor_pos[changes]])
        previous = anchor_pos[-1]
    return np.hstack(results)


def _split_into_pieces(texts: DataFrame, width: int, anchor: int) -> DataFrame:
    """Return the location of each piece. ``sightings`` counts its anchor's occurrences within it."""

    def split_batch(batch: Texts, *key_arrays: pa.Array) -> dict:
        starts, anchor_pos = _anchor_changes(batch, width, anchor)
        doc_idx = np.searchsorted(batch.offsets, starts, "right") - 1
        next_starts = np.append(starts, len(batch.raw))[1:]
        ends = np.minimum(next_starts + width - 1, batch.offsets[doc_idx + 1])
        is_valid = ends - starts >= width
        starts, ends, anchor_pos, doc_idx = (
            array[is_valid] for array in (starts, ends, anchor_pos, doc_idx)
        )
        anchors = _digests(batch.raw, anchor_pos, anchor_pos + anchor)
        # Periodic text repeats its anchor in every period. Merge those pieces, one width at a time.
        is_run_start = run_start_mask(anchors) | run_start_mask(doc_idx)
        segment = (starts - np.maximum.accumulate(starts * is_run_start)) // width
        first_idx = np.flatnonzero(is_run_start | run_start_mask(segment))
        counts = np.diff(first_idx, append=len(starts))
        starts, ends, doc_idx = (
            starts[first_idx],
            ends[first_idx + counts - 1],
            doc_idx[first_idx],
        )
        return {
            "anchor": anchors[first_idx],
            "digest": _digests(batch.raw, starts, ends),
            "offset": starts - batch.offsets[doc_idx],
            "size": ends - starts,
            "sightings": counts,
        } | {name: array.take(doc_idx) for name, array in zip(KEY, key_arrays)}

    return flat_map(texts, split_batch, ["bytes", *KEY], _PIECE_SCHEMA)


def _shared_pieces(texts: DataFrame, width: int, anchor: int) -> DataFrame:
    pieces = store(_split_into_pieces(texts, width, anchor))
    anchor_counts = pieces.groupBy("anchor").agg(F.sum("sightings").alias("total"))
    anchors = store(anchor_counts.filter("total > 1").select("anchor"))
    shared = store(
        pieces.drop("sightings").join(
            materialize_lookup(anchors), "anchor", "left_semi"
        )
    )
    release(pieces, anchors)
    return shared


def _with_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the ``bytes`` of each piece from its source text."""
    piece_list = collect_list(struct(*_PIECE_KEY, "crowded", "offset", "size"))
    doc_pieces = pieces.groupBy(*KEY).agg(piece_list.alias("pieces"))

    def extract_bytes(doc_bytes: Column) -> Column:
        return transform(
            "pieces",
            lambda p: p.withField(
                "bytes", doc_bytes.substr(p["offset"] + 1, p["size"])
            ),
        )

    pieces = texts.join(materialize_lookup(doc_pieces), KEY).select(
        inline(let(col("bytes"), extract_bytes))
    )
    return pieces.select(*_PIECE_KEY, "crowded", "size", "bytes").dropDuplicates(
        _PIECE_KEY
    )


def _mark_repeats(
    text: np.ndarray, is_window: np.ndarray, width: int, memory_bytes: int
) -> np.ndarray:
    """Flag the shard offsets at which a duplicate window starts. No window spans two pieces."""
    entries = sort_suffixes(text, width, memory_bytes)
    is_repeated = allocate(len(text), bool, memory_bytes)
    last_position, last_run_id, n_runs = 0, -1, 0
    for block in blocks(len(entries), _BLOCK):
        positions, lcp = unpack(entries[block])
        run_ids = n_runs + np.cumsum(lcp < width)
        window_mask = is_window.take(positions)
        n_runs = run_ids[-1]
        positions = np.append(last_position, positions[window_mask])
        run_ids = np.append(last_run_id, run_ids[window_mask])
        same_run = run_ids[1:] == run_ids[:-1]
        is_repeated[positions[1:][same_run]] = is_repeated[positions[:-1][same_run]] = (
            True
        )
        last_position = positions[-1]
        last_run_id = run_ids[-1]
    return is_repeated


def _sort_shards(pieces: DataFrame, width: int, limits: ShardLimits) -> DataFrame:
    """Suffix-sort the materialized pieces and return the spans covered by duplicate windows."""
    memory_bytes = limits.memory_bytes

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spill_files = [
            SpillFile(np.uint8),
            SpillFile(bool),
            *(SpillFile(np.int64) for _ in range(3)),
        ]
        size = 0
        for batch in batches:
            texts = Texts.of(batch["bytes"])
            is_window = np.zeros(len(texts.raw), bool)
            is_window[sliding_window_starts(texts.offsets, width)[0]] = True
            metadata = [
                size + texts.offsets[:-1],
                *(batch[name].to_numpy() for name in _PIECE_KEY),
            ]
            for spill_file, values in zip(
                spill_files, [texts.data, is_window, *metadata]
            ):
                spill_file.append(values)
            size += len(texts.raw)
        text, is_window, offsets, anchors, digests = (
            spill_file.finish() for spill_file in spill_files
        )
        is_repeated = _mark_repeats(text, is_window, width, memory_bytes)
        for block in blocks(size, memory_bytes):
            edges = np.flatnonzero(
                np.diff(is_repeated[block], prepend=False, append=False)
            )
            piece_idx = np.searchsorted(offsets, block.start + edges[::2], "right") - 1
            start, end = (
                block.start + edges.reshape(-1, 2).T - offsets[piece_idx]
            ).astype(np.int32)
            arrays = [anchors[piece_idx], digests[piece_idx], start, end + (width - 1)]
            yield pa.record_batch(arrays, names=[*_PIECE_KEY, "start", "end"])

    min_shards = (
        pieces.select(F.sum("size")).first()[0] or 0
    ) // limits.shard_bytes + 1
    shards = pieces.repartition(
        max(min_shards, settings.cpu_bound_task_count(pieces.sparkSession)), "anchor"
    )
    return shards.mapInArrow(
        sort_shard, "anchor BIGINT, digest BIGINT, start INT, end INT"
    )


def _merge_into_passages(duplicates: DataFrame, width: int) -> DataFrame:
    """Merge pieces that are adjacent in both of their occurrences, ``at`` and ``again``.

    A passage never spans a gap. Windows in a gap belong to other pieces, so one of them could
    reach a shard twice and be flagged as a duplicate of itself.
    """
    offset = col("at.offset")
    n_windows = col("at.size") - (width - 1)
    doc_keys = (col(side)[name] for side in ("at", "again") for name in KEY)
    group_key = struct(
        *doc_keys, col("again.offset") - offset, floor(offset / _PASSAGE_BYTES)
    )
    # Gaps and islands: the count of preceding windows outside these pieces increases at each gap.
    n_skipped = (
        offset
        + n_windows
        - F.sum(n_windows).over(Window.partitionBy("place").orderBy(offset))
    )
    runs = duplicates.withColumn("place", group_key).withColumn("skipped", n_skipped)
    passages = runs.groupBy("place", "skipped").agg(
        *(F.min(side).alias(side) for side in ("at", "again")),
        (F.max(offset + col("at.size")) - F.min(offset)).alias("size"),
        collect_list(struct(*_PIECE_KEY, offset, "at.size")).alias("pieces"),
    )
    key_cols = (
        xxhash64(lit(name), "place", "skipped").alias(name) for name in _PIECE_KEY
    )
    return passages.select(*key_cols, "at", "again", "size", "pieces")


def _passages_to_piece_pairs(passages: DataFrame) -> DataFrame:
    """Expand each passage into two pieces with the same anchor. The first keeps the passage key."""
    first = passages.select(*_PIECE_KEY, "size", "at")
    occurrences = first.union(
        passages.select("anchor", bitwise_not("digest"), "size", "again")
    )
    location_cols = (f"at.{name}" for name in (*KEY, "offset"))
    return occurrences.select(
        *_PIECE_KEY, *location_cols, "size", lit(False).alias("crowded")
    )


def _map_spans_to_pieces(
    spans: DataFrame, passages: DataFrame, width: int
) -> DataFrame:
    """Map the duplicate spans of each passage back to the pieces that contain them."""
    shift = col("at.offset") - col("piece.offset")
    start = greatest(col("start") + shift, lit(0))
    end = least(col("end") + shift, "piece.size")
    exploded = passages.join(spans.hint("merge"), _PIECE_KEY).withColumn(
        "piece", explode("pieces")
    )
    return exploded.filter(end - start >= width).select(
        "piece.anchor", "piece.digest", start, end
    )


def _repeated_spans(
    texts: DataFrame, width: int, anchor_lengths: Sequence[int], limits: ShardLimits
) -> DataFrame:
    """Return `KEY`, ``start`` and ``end`` for spans covering duplicates in the ``bytes`` column."""
    shared = _shared_pieces(texts, width, anchor_lengths[0])
    location = struct(*KEY, "offset", "size")
    distinct = store(
        shared.groupBy(*_PIECE_KEY).agg(
            F.min(location).alias("at"),
            F.max(location).alias("again"),
            count("*").alias("copies"),
        )
    )
    anchors_with_singletons = (
        distinct.groupBy("anchor")
        .agg(
            F.min("copies").alias("fewest"),
            (count("*") > limits.max_pieces).alias("crowded"),
        )
        .filter("fewest = 1")
    )
    passages = store(_merge_into_passages(distinct.filter("copies > 1"), width))
    candidates = distinct.join(
        materialize_lookup(anchors_with_singletons), "anchor"
    ).select(*_PIECE_KEY, "at.*", "crowded")
    pieces = store(
        _with_bytes(candidates.unionByName(_passages_to_piece_pairs(passages)), texts)
    )
    hot_pieces = pieces.filter("crowded").withColumnsRenamed(dict(zip(_PIECE_KEY, KEY)))
    if len(anchor_lengths) > 1 and not hot_pieces.isEmpty():
        matches = _sort_shards(pieces.filter("NOT crowded"), width, limits)
        matches = store(
            matches.union(
                _repeated_spans(hot_pieces, width, anchor_lengths[1:], limits)
            )
        )
    else:
        matches = store(_sort_shards(pieces, width, limits))
    spans = materialize_lookup(
        matches.union(_map_spans_to_pieces(matches, passages, width))
    )
    release(pieces, distinct, passages, matches)
    absolute_bounds = [
        (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return shared.join(spans, _PIECE_KEY).select(*KEY, *absolute_bounds)


def _remove_spans(doc_bytes: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(doc_bytes))
    parts = zip_with(
        starts, ends, lambda a, b: doc_bytes.substr(a + 1, b - a).cast("string")
    )
    return concat_ws("", parts).cast("binary")


def remove_repeated_bytes(
    docs: DataFrame, width: int = 400, limits: ShardLimits = ShardLimits()
) -> DataFrame:
    """Remove duplicate substrings of at least ``width`` bytes.

    Adds ``n_bytes``, the maximal ``removed_spans``, ``n_removed`` and ``kept_bytes``.

    Texts are read as UTF-8. A byte is removed if it is in a substring of ``width`` bytes that also
    occurs elsewhere in the input, including in the same document, with or without overlap. All
    occurrences are removed, and substrings never cross documents. A span boundary may fall inside
    a multi-byte character, so the remaining content is returned as bytes.

    Nothing is removed from null, empty or short texts; long texts are not truncated. Duplicate rows
    match each other regardless of their ids. Existing output columns are overwritten.
    """
    if not 2 <= width <= MAX_LCP:
        raise ValueError(f"width must be from 2 to {MAX_LCP}.")
    texts = with_row_key(docs).select(*KEY, text_bytes().alias("bytes"))
    anchor_lengths = [round(fraction * width) for fraction in _ANCHOR_SHARES]
    span_set = collect_set(span(col("start"), col("end")))
    by_document = _repeated_spans(texts, width, anchor_lengths, limits).groupBy(*KEY)
    spans = spans_or_empty("removed_spans")
    return join_on_row_key(
        docs, by_document.agg(merge_spans(span_set).alias("removed_spans"))
    ).withColumns(
        {
            "n_bytes": length(text_bytes()).cast("bigint"),
            "removed_spans": spans,
            "n_removed": total_span_length(spans),
            "kept_bytes": let(
                text_bytes(), lambda doc_bytes: _remove_spans(doc_bytes, spans)
            ),
        }
    )
