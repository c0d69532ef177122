"""Sparse unit vectors, stored one per row as input to the similarity join.

A *vector table* has grouping columns, a ``bigint`` ``id`` and three parallel arrays ordered from
the rarest term to the most common: ``terms`` (64-bit hashes), ``weights`` and ``shards``.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom import settings
from newsloom.operators.groups import map_groups_with_lookup
from newsloom.operators.kernels import group_into_lists
from newsloom.operators.term_blocks import SHARDS_PER_TILE, VECTOR_SCHEMA, fit_vectors
from newsloom.operators.tfidf import (
    TermRule,
    count_terms,
    document_key,
    split_with_vocabulary,
)

VECTOR_COLUMNS = ("terms", "weights", "shards")


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of ``columns`` to use as a compact join key for long values."""
    halves = (xxhash64(lit(seed), *columns).alias(f"half{seed}") for seed in (1, 2))
    return struct(*halves).alias("fingerprint")


def collapse_duplicates(
    df: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate groups on ``value_cols``, keeping the minimum ``id`` and a ``copies`` count."""
    return df.groupBy(*by, *value_cols).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )


def assign_shard(shard_key: Column, n_vectors: Column, tile_size: int) -> Column:
    """Return a term's shard. Small groups get one; large groups get enough for each to fit a tile."""
    n_shards = ceil(n_vectors * SHARDS_PER_TILE / tile_size)
    return (
        when(n_vectors <= tile_size, 0).otherwise(pmod(shard_key, n_shards)).cast("int")
    )


def pack_vectors(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate ``(rarity, term_id, shard, weight)`` rows into one unit vector per ``key``.

    ``rarity`` and ``shard`` must depend only on the group and term, and weights must be positive.
    """
    entry = struct("rarity", "term_id", "shard", "weight")
    packed = entries.groupBy(*key).agg(sort_array(collect_list(entry)).alias("entries"))
    weights = col("entries.weight")
    normalized_weights = aggregate(
        weights,
        lit(0.0),
        lambda acc, weight: acc + weight * weight,
        lambda sq_norm: transform(weights, lambda weight: weight / sqrt(sq_norm)),
    )
    arrays = (col("entries.term_id"), normalized_weights, col("entries.shard"))
    return packed.select(
        *key, *(array.alias(name) for array, name in zip(arrays, VECTOR_COLUMNS))
    )


def _assign_term_shards(vocabulary: DataFrame) -> DataFrame:
    """Add ``rarity``, ``term_id`` and ``shard``. Terms with a null ``hub`` get a dedicated shard."""
    tile_size = settings.tile_size(vocabulary.sparkSession)
    term_id = xxhash64("term")
    dedicated_shard = (-1 - pmod(term_id, 2**31)).cast("int")
    shard = coalesce(
        assign_shard(col("hub"), col("n_docs"), tile_size), dedicated_shard
    )
    return vocabulary.withColumns(
        {"rarity": col("doc_freq"), "term_id": term_id, "shard": shard}
    )


def document_vectors(
    tokens: DataFrame,
    by: Sequence[str],
    rule: TermRule,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Build a TF-IDF vector for each document that contains a vocabulary term.

    If ``vocabulary`` is None, it is fitted on the input documents.
    """
    if vocabulary is None:
        return fit_vectors(tokens, by, rule)

    def vectorize_group(group: pa.Table, group_vocab: pa.Table) -> Iterator[dict]:
        group_vocab = group_vocab.sort_by(
            [("rarity", "ascending"), ("term_id", "ascending")]
        )
        doc, term, weights = rule.weigh_by(group, group_vocab)
        terms, shards = (
            group_vocab[name].to_numpy()[term] for name in ("term_id", "shard")
        )
        row, list_columns = group_into_lists(
            doc, terms=terms, weights=weights, shards=shards
        )
        yield {"row": row, **list_columns}

    key = document_key(tokens)
    term_cols = ["rarity", "term_id", "shard", "idf"]
    vocabulary = vocabulary.select(*by, "term", "idf", "doc_freq", "n_docs", "hub")
    small, large = split_with_vocabulary(tokens, vocabulary, by)
    keep_cols = [name for name in key if name not in by]
    vectors = map_groups_with_lookup(
        _assign_term_shards(small), by, vectorize_group, VECTOR_SCHEMA, keep_cols
    )
    if large is None:
        return vectors
    tokens, vocabulary = large
    sharded_vocab = _assign_term_shards(vocabulary).select(*by, "term", *term_cols)
    counts = count_terms(tokens, sharded_vocab, by, term_cols, rule)
    entries = counts.withColumn("weight", col("occurrences") * col("idf"))
    return vectors.unionByName(pack_vectors(entries, key))
