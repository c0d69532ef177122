"""Group near-duplicates by SimHash fingerprints (Charikar, STOC 2002) and Golay-code keys.

Only distinct fingerprints are compared, so any number of exact duplicates costs one row. They are
joined on the keys of `newsloom.llm.golay` and verified by Hamming distance. A hot key is split
into tiles, and each tile emits a spanning forest rather than all of its edges.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from newsloom import settings
from newsloom.llm.batches import Texts, flat_map
from newsloom.llm.expressions import text_bytes
from newsloom.llm.golay import MAX_DISTANCE, TABLE_BITS, GolayKeys, first_matching_table
from newsloom.llm.rows import (
    KEY,
    join_on_row_key,
    with_row_key,
    materialize_lookup,
    store,
    unique_column_name,
)
from newsloom.operators.components import connected_components
from newsloom.operators.kernels import union_sets

_SEED = 42
_TABLE_MASK = 2**TABLE_BITS - 1
# Number of shingles, fingerprints and edges that a task processes at once.
_SHINGLE_BLOCK = 2**15
_KEY_BLOCK = 2**11
_LINK_BLOCK = 2**20


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    passthrough_cols = [*KEY, "doc_id"]

    def fingerprint_batch(texts: Texts, *arrays: pa.Array) -> dict:
        fingerprints = [simhash(text, shingle_words) for text in texts]
        return dict(zip(passthrough_cols, arrays), fingerprint=fingerprints)

    schema = ", ".join(f"{name} BIGINT" for name in [*passthrough_cols, "fingerprint"])
    return flat_map(
        with_row_key(docs), fingerprint_batch, [text_bytes(), *passthrough_cols], schema
    )


def _buckets(distinct_fingerprints: DataFrame, tile_size: int) -> DataFrame:
    """Bucket each fingerprint by each of its keys, up to about ``2 * tile_size`` per bucket."""
    golay = GolayKeys()

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _KEY_BLOCK):
                fingerprints = batch["fingerprint"][
                    start : start + _KEY_BLOCK
                ].to_numpy()
                keys, row_idx = golay.keys(fingerprints)
                yield pa.record_batch(
                    {"key": keys, "fingerprint": fingerprints[row_idx]}
                )

    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        settings.cpu_bound_task_count(distinct_fingerprints.sparkSession)
    )
    entries = repartitioned.mapInArrow(generate_keys, "key BIGINT, fingerprint BIGINT")
    hot_keys = (
        entries.groupBy("key")
        .agg(ceil(count("*") / tile_size).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    key = col("key")
    n_blocks = coalesce("blocks", lit(1))
    other_block = col("other")
    block = pmod(xxhash64("fingerprint"), n_blocks)
    tile = xxhash64(key, least(block, other_block), greatest(block, other_block))
    tile = shiftleft(tile, TABLE_BITS).bitwiseOR(key.bitwiseAND(_TABLE_MASK))
    return (
        entries.join(materialize_lookup(hot_keys), "key", "left")
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(when(n_blocks > 1, tile).otherwise(key).alias("bucket"), "fingerprint")
    )


def _spanning_edges(
    buckets: np.ndarray, values: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify all pairs within sorted buckets, and link each fingerprint to its component's root."""
    fingerprints, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(fingerprints))
    pending_edges = []
    n_pending = 0
    left = np.flatnonzero(buckets[:-1] == buckets[1:])
    step = 1
    ends = np.searchsorted(buckets, buckets[left], "right")
    while len(left):
        diff_bits = values[left] ^ values[left + step]
        within_distance = np.flatnonzero(
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        )
        if len(within_distance):
            matches = left[within_distance]
            matches = matches[
                first_matching_table(diff_bits[within_distance])
                == buckets[matches] & _TABLE_MASK
            ]
            pending_edges.append(np.stack([nodes[matches], nodes[matches + step]]))
            n_pending += len(matches)
        step += 1
        left, ends = left[left + step < ends], ends[left + step < ends]
        if pending_edges and (n_pending > _LINK_BLOCK or not len(left)):
            union_sets(roots, *np.hstack(pending_edges))
            pending_edges, n_pending = [], 0
    non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"src": fingerprints[roots[non_root]], "dst": fingerprints[non_root]}
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return ``(src, dst)`` edges connecting all ``fingerprint`` values within ``max_distance``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The keys guarantee distances from 0 to {MAX_DISTANCE} only.")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [carryover, [column.to_numpy() for column in batch.columns]]
            )
            complete, carryover = np.hsplit(
                rows, [np.searchsorted(rows[0], rows[0, -1])]
            )
            yield _spanning_edges(*complete, max_distance)
        yield _spanning_edges(*carryover, max_distance)

    buckets = (
        _buckets(distinct_fingerprints, tile_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(verify_candidates, "src BIGINT, dst BIGINT").distinct()


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each `KEY` with its ``fingerprint`` and its group's canonical id and key (``first``)."""
    doc_fingerprints = store(_fingerprints(docs, shingle_words).distinct())
    first_doc = F.min(struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY))
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc.alias("first"))
    )
    edges = store(link_fingerprints(distinct_fingerprints, max_distance, tile_size))
    components = store(
        connected_components(edges, []).withColumnRenamed("id", "fingerprint")
    )
    canonical_docs = (
        distinct_fingerprints.join(materialize_lookup(components), "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("linked_to"))
    )
    linked = components.join(materialize_lookup(canonical_docs), "component")
    canonical_lookup = distinct_fingerprints.join(
        materialize_lookup(linked), "fingerprint", "left"
    ).select("fingerprint", coalesce("linked_to", "first").alias("first"))
    return doc_fingerprints.join(
        materialize_lookup(canonical_lookup), "fingerprint"
    ).select(*KEY, "fingerprint", "first")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Add the signed ``fingerprint`` and ``component_id``, the connected component's minimum id.

    Texts are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time,
    a text shorter than a shingle is one shingle, and a tied bit is 0. Documents are linked if their
    fingerprints differ in at most ``max_distance`` bits. No match is missed at any ``tile_size``.

    Null and empty texts have fingerprint 0 and match like any other; long texts are not truncated.
    Duplicate rows get identical results. Rows with null ids match too, and a group with only null
    ids has a null ``component_id``. Existing columns with the output names are replaced.
    """
    groups = _find_duplicate_groups(docs, shingle_words, max_distance, tile_size)
    return join_on_row_key(
        docs, groups.withColumn("component_id", col("first.doc_id")).drop("first")
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Deduplicate each `group_near_duplicates` group to the row with the lowest id, nulls last.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    groups = _find_duplicate_groups(docs, shingle_words, max_distance, tile_size)
    canonical_docs = groups.filter(
        struct(*KEY) == struct(*(f"first.{name}" for name in KEY))
    )
    key_cols = [unique_column_name(docs, name) for name in KEY]
    retained_docs = with_row_key(docs, key_cols).join(
        materialize_lookup(canonical_docs.select(*KEY)).toDF(*key_cols),
        key_cols,
        "left_semi",
    )
    return retained_docs.dropDuplicates(key_cols).drop(*key_cols)
