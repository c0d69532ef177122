"""Shared helpers for theme and topic centres, stored as one ``weights`` array per ``term``.

The array has one weight per theme or topic. The table is only joined and aggregated, so there is
no limit on vocabulary size and every term keeps its own weights.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from newsloom.operators.ordering import top_n
from newsloom.scratch import broadcast_if_small, materialize

_CANDIDATES_PER_SEED = 25

# Document frequency penalty used when ranking terms as labels (Sievert and Shirley, 2014).
_COMMONNESS_PENALTY = 0.4


def per_centre_array(sql_template: str, n_centres: int) -> Column:
    """Build an array with one SQL expression per centre, substituting its index for ``{0}``."""
    return expr(f"array({', '.join(map(sql_template.format, range(n_centres)))})")


def _select_medoids(similarity: np.ndarray, n_medoids: int) -> list[int]:
    """Greedily select medoids to maximize the total similarity of rows to their nearest medoid."""
    medoids = []
    best_similarity = np.zeros(len(similarity))
    while len(medoids) < min(n_medoids, len(similarity)):
        gains = np.maximum(similarity - best_similarity, 0).sum(axis=1).round(9)
        gains[medoids] = -1
        medoids.append(int(gains.argmax()))
        best_similarity = np.maximum(best_similarity, similarity[medoids[-1]])
    return medoids


def seed_centres(
    weights: DataFrame, key_cols: Sequence[str], n_centres: int
) -> DataFrame:
    """Initialize centres from the vectors of representative, mutually dissimilar documents.

    ``weights`` holds one unit vector per key as ``term`` and ``weight`` rows. Only initialization
    uses a sample of the documents; later iterations train on all of them.
    """
    signature = bit_xor(xxhash64("term", F.round("weight", 9))).alias("signature")
    candidates = (
        weights.groupBy(*key_cols)
        .agg(signature)
        .dropDuplicates(["signature"])
        .orderBy("signature")
        .limit(n_centres * _CANDIDATES_PER_SEED)
    )
    vectors = materialize(weights.join(broadcast_if_small(candidates), list(key_cols)))
    others = vectors.select(
        "term", col("signature").alias("other"), col("weight").alias("by")
    )
    dot_products = (
        vectors.join(others, "term")
        .groupBy("signature", "other")
        .agg(F.sum(col("weight") * col("by")))
        .toArrow()
    )
    left, right, scores = (column.to_numpy() for column in dot_products.columns)
    signatures = np.unique(left)
    similarity = np.zeros((len(signatures), len(signatures)))
    similarity[signatures.searchsorted(left), signatures.searchsorted(right)] = scores
    seeds = signatures[_select_medoids(similarity, n_centres)].tolist()
    centre_index = (
        array_position(lit(seeds).cast("array<bigint>"), col("signature")) - 1
    )
    return (
        vectors.withColumn("centre", centre_index)
        .filter("centre >= 0")
        .groupBy("term")
        .agg(
            per_centre_array("sum(if(centre = {0}, weight, 0))", n_centres).alias(
                "weights"
            )
        )
    )


def leading_terms(
    centres: DataFrame, vocabulary: DataFrame, id_col: str, n_terms: int
) -> DataFrame:
    """Return the most relevant terms for each centre, with the centre's index in ``id_col``."""
    weights = (
        centres.join(vocabulary.select("term", "doc_freq"), "term")
        .select("term", "doc_freq", posexplode("weights").alias(id_col, "weight"))
        .filter("weight > 0")
    )
    relevance = col("weight") / F.pow("doc_freq", _COMMONNESS_PENALTY)
    top_terms = top_n(weights, [id_col], [relevance.desc(), "term"], n_terms, "place")
    sorted_terms = sort_array(collect_list(struct("place", "term")))
    return top_terms.groupBy(id_col).agg(sorted_terms["term"].alias("leading_terms"))
