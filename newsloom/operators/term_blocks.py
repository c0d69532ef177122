"""TF-IDF vectors for groups of any size, without shuffling one row per term occurrence.

A group's documents are hash-partitioned into *blocks* of bounded size, and its terms into *buckets*.
Each block emits one row per bucket with its terms and their partial document frequencies. Each
bucket sums these counts and returns only the terms that meet ``min_df``, which the block then uses
to compute its TF-IDF weights. Terms are shuffled as 64-bit hashes; unigrams use ``xxhash64``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, transform, xxhash64

from newsloom import settings
from newsloom.operators.groups import (
    group_key,
    map_groups,
    map_groups_with_lookup,
    union_with_lookup,
)
from newsloom.operators.kernels import group_into_lists, compute_normalized_weights
from newsloom.operators.tfidf import (
    DEDICATED_SHARD_TERM_LENGTH,
    TermRule,
    document_key,
    dedicated_shard_threshold,
    token_load,
)
from newsloom.scratch import broadcast_if_small, materialize

# Vectors are replicated to several shards, so each shard targets 1 / SHARDS_PER_TILE of a tile.
SHARDS_PER_TILE = 16
VECTOR_SCHEMA = "terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>, shards ARRAY<INT>"

_BLOCK_TOKENS_PER_TILE_ROW = 32
_COUNTS_SCHEMA = "terms ARRAY<BIGINT>, counts ARRAY<BIGINT>, hubs ARRAY<INT>"


def _mix64(value: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> np.uint64(shift)) * np.uint64(factor)
    return value ^ value >> np.uint64(31)


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _occurrences(block: pa.Table, rule: TermRule) -> list[np.ndarray]:
    """Return the document index, hash and length of every n-gram occurrence."""
    words = block["_words"].combine_chunks()
    word_hashes = words.flatten().to_numpy().view(np.uint64)
    doc_ids = words.value_parent_indices().to_numpy()
    ngram_hashes = word_hashes
    chunks = []
    for length in range(1, rule.longest + 1):
        if length >= rule.shortest:
            starts = np.flatnonzero(
                doc_ids[: len(ngram_hashes)] == doc_ids[length - 1 :]
            )
            chunks.append(
                (
                    doc_ids[starts],
                    ngram_hashes[starts].view(np.int64),
                    np.full(len(starts), length, np.int32),
                )
            )
        ngram_hashes = _mix64(ngram_hashes[:-1]) + word_hashes[length:]
    return [np.concatenate(column) for column in zip(*chunks)]


def _count_block_terms(block: pa.Table, rule: TermRule) -> Iterator[dict]:
    doc_ids, hashes, _ = _occurrences(block, rule)
    if not len(doc_ids):
        return
    encoded = pa.array(hashes).dictionary_encode()
    pair_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(block) + doc_ids
    )
    term_ids, doc_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(block)
    )
    starts = np.flatnonzero(np.diff(term_ids, prepend=-1))
    terms = encoded.dictionary.to_numpy()
    counts = np.add.reduceat(block["_copies"].to_numpy()[doc_ids], starts)
    min_hashes = np.minimum.reduceat(block["_hub"].to_numpy()[doc_ids], starts)
    bucket_ids = terms % block["_n_blocks"][0].as_py()
    # A stable sort keeps terms in first-document order, so ``hubs`` has runs that compress well.
    order = np.argsort(bucket_ids, kind="stable")
    buckets, list_cols = group_into_lists(
        bucket_ids[order],
        terms=terms[order],
        counts=counts[order],
        hubs=min_hashes[order],
    )
    yield {"_bucket": buckets, **list_cols}


def _add_up(bucket: pa.Table, rule: TermRule) -> Iterator[dict]:
    terms, counts, block_min_hashes = _flatten_columns(
        bucket, "terms", "counts", "hubs"
    )
    term_ids = pa.array(terms).dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(term_ids, counts).astype(np.int64)
    is_frequent = doc_freq[term_ids] >= rule.min_df
    term_ids = term_ids[is_frequent]
    min_hashes = np.full(len(doc_freq), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(min_hashes, term_ids, block_min_hashes[is_frequent])
    source_rows = (
        bucket["terms"].combine_chunks().value_parent_indices().to_numpy()[is_frequent]
    )
    row_ids, list_cols = group_into_lists(
        source_rows,
        terms=terms[is_frequent],
        counts=doc_freq[term_ids],
        hubs=min_hashes[term_ids],
    )
    yield {"row": row_ids, **list_cols}


def _compute_block_weights(
    block: pa.Table, term_stats: pa.Table, rule: TermRule, tile_size: int
) -> Iterator[dict]:
    terms, doc_freq, min_hashes = _flatten_columns(
        term_stats, "terms", "counts", "hubs"
    )
    freq_order = np.lexsort((terms, doc_freq))
    n_docs = block["_n_docs"][0].as_py()
    terms = terms[freq_order]
    doc_freq = doc_freq[freq_order]
    min_hashes = min_hashes[freq_order]
    doc_ids, hashes, lengths = _occurrences(block, rule)
    term_ids = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    in_vocab = term_ids >= 0
    shards = np.zeros(len(terms), np.int32)
    if n_docs > tile_size:
        shards[:] = min_hashes % -(-n_docs * SHARDS_PER_TILE // tile_size)
        short_term_ids = term_ids[in_vocab & (lengths <= DEDICATED_SHARD_TERM_LENGTH)]
        hot_term_ids = short_term_ids[
            doc_freq[short_term_ids] > dedicated_shard_threshold(tile_size)
        ]
        shards[hot_term_ids] = -1 - terms[hot_term_ids] % 2**31
    idf = np.log((1 + n_docs) / (1 + doc_freq)) + 1
    doc_ids, term_ids, weights = compute_normalized_weights(
        doc_ids[in_vocab], term_ids[in_vocab], idf
    )
    row_ids, list_cols = group_into_lists(
        doc_ids, terms=terms[term_ids], weights=weights, shards=shards[term_ids]
    )
    yield {"row": row_ids, **list_cols}


def fit_vectors(
    tokens: DataFrame, group_cols: Sequence[str], rule: TermRule
) -> DataFrame:
    """Compute a TF-IDF vector for each document with at least one term in its group's vocabulary.

    If a ``copies`` column is present, each row counts as that many documents.
    """
    tokens, spark = materialize(tokens), tokens.sparkSession
    key = document_key(tokens)
    tile_size = settings.tile_size(spark)
    copies = (col("copies") if "copies" in key else lit(1)).cast("bigint")
    n_blocks = ceil(F.sum(token_load()) / (tile_size * _BLOCK_TOKENS_PER_TILE_ROW))
    grouped = tokens.select("*", group_key(group_cols))
    sizes = materialize(
        grouped.groupBy("_group").agg(
            F.sum(copies).alias("_n_docs"), n_blocks.alias("_n_blocks")
        )
    )
    n_tasks = min(
        sizes.select(F.sum("_n_blocks")).first()[0] or 1,
        settings.cpu_bound_task_count(spark),
    )
    documents = grouped.join(broadcast_if_small(sizes), "_group").select(
        *key,
        *("_n_docs", "_n_blocks"),
        pmod(xxhash64(*key, "tokens"), "_n_blocks").alias("_block"),
        transform("tokens", lambda token: xxhash64(token)).alias("_words"),
        F.hash("tokens").alias("_hub"),
        copies.alias("_copies"),
    )
    block_key = [*group_cols, "_block"]
    bucket_key = [*group_cols, "_bucket"]
    partial_counts = map_groups(
        documents.drop(*(name for name in key if name not in group_cols)).repartition(
            n_tasks, *block_key
        ),
        block_key,
        lambda rows: _count_block_terms(rows, rule),
        f"_bucket BIGINT, {_COUNTS_SCHEMA}",
    ).repartition(n_tasks, *bucket_key)
    term_stats = map_groups(
        partial_counts,
        bucket_key,
        lambda rows: _add_up(rows, rule),
        _COUNTS_SCHEMA,
        ["_block"],
    )
    return map_groups_with_lookup(
        union_with_lookup(documents, term_stats).repartition(n_tasks, *block_key),
        block_key,
        lambda rows, stats: _compute_block_weights(rows, stats, rule, tile_size),
        VECTOR_SCHEMA,
        [name for name in key if name not in group_cols],
    ).drop("_block")
