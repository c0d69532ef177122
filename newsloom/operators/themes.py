"""Archive-wide themes from k-means clustering of L2-normalized unigram TF-IDF vectors.

Standard k-means assigns nearly all short texts to the cluster whose centroid is closest to zero.
Themes are therefore fitted with cosine distance first, then refined with Euclidean distance.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    zip_with,
)

from newsloom.operators.centres import leading_terms, seed_centres
from newsloom.operators.components import NotConvergedError
from newsloom.operators.tfidf import SINGLE_WORDS, aggregate_doc_frequencies, tokenize
from newsloom.operators.word_blocks import (
    WordBlocks,
    from_matrix,
    sum_by_term,
    to_matrix,
    unit_vectors,
)
from newsloom.scratch import materialize, release

DOCUMENT_KEY = ["spec_id", "seq"]

_COSINE_STEPS = 12

# Clustering has converged once an iteration would reassign at most this fraction of the documents.
_CONVERGENCE_THRESHOLD = 0.05


class ThemeModel(NamedTuple):
    """A fitted model holding each word's ``idf`` and its mean weight per theme (``weights``)."""

    vocabulary: DataFrame
    centres: DataFrame


def _kmeans_step(
    blocks: WordBlocks, centroids: DataFrame, use_cosine: bool = False
) -> DataFrame:
    """Assign each document to its nearest centroid.

    The result is consumed by `_labels` and `_compute_centroids`. With cosine distance, a document
    that shares no word with any centroid gets a null ``theme_id``.
    """
    entries = centroids.select(posexplode("weights")).filter("col > 0")
    active = sorted(entries.groupBy("pos").agg(F.sum(F.pow("col", 2))).collect()) or [
        (0, 1.0)
    ]
    theme_ids, sq_norms = map(np.array, zip(*active))
    n_themes = int(theme_ids[-1]) + 1

    def assign_block(documents: pa.ListArray, words: pa.Table) -> Iterator[dict]:
        means = to_matrix(words["weights"]).take(theme_ids, 1)
        sums = np.zeros((len(words), n_themes))
        for doc, word, weight in unit_vectors(documents, words):
            row, starts, lengths = np.unique(doc, return_index=True, return_counts=True)
            dot = np.add.reduceat(means[word] * weight[:, None], starts)
            distance = (
                -dot / np.sqrt(sq_norms) if use_cosine else sq_norms - 2 * dot
            ).round(12)
            labels = theme_ids[distance.argmin(axis=1)]
            unassigned = (distance.min(axis=1) >= 0) & use_cosine
            flat_index = word * n_themes + np.repeat(labels, lengths)
            np.add.at(
                sums.ravel(), flat_index, weight * np.repeat(~unassigned, lengths)
            )
            dtypes = {"term": words["term"].type, "weights": pa.list_(pa.float64())}
            padding = {
                name: pa.nulls(len(row), dtype) for name, dtype in dtypes.items()
            }
            yield {
                "row": row,
                "theme_id": pa.array(labels, pa.int32(), mask=unassigned),
                **padding,
            }
        padding = {
            "row": np.zeros(len(words), int),
            "theme_id": pa.nulls(len(words), pa.int32()),
        }
        yield {"term": words["term"], "weights": from_matrix(sums), **padding}

    schema = "theme_id INT, term STRING, weights ARRAY<DOUBLE>"
    return blocks.map(
        blocks.words(centroids, n_themes), assign_block, schema, DOCUMENT_KEY
    )


def _labels(step_result: DataFrame) -> DataFrame:
    return step_result.filter("term IS NULL").select(*DOCUMENT_KEY, "theme_id")


def _compute_centroids(step_result: DataFrame, sizes: Sequence[int]) -> DataFrame:
    counts = lit([max(size, 1) for size in sizes])
    padded = concat("weights", array_repeat(lit(0.0), len(sizes) - F.size("weights")))
    totals = sum_by_term(
        step_result.filter("term IS NOT NULL").withColumn("weights", padded), len(sizes)
    )
    return totals.withColumn(
        "weights", zip_with("weights", counts, lambda total, n: total / n)
    )


def _check_convergence(
    prev_labels: DataFrame, labels: DataFrame, n_themes: int
) -> tuple[list[int], bool]:
    """Return the theme sizes after an iteration and whether the assignments have converged."""
    n_reassigned = count_if(~col("theme_id").eqNullSafe(col("before"))).alias("moved")
    joined = labels.join(
        prev_labels.toDF(*DOCUMENT_KEY, "before"), DOCUMENT_KEY, "left"
    )
    stats = (
        joined.groupBy("theme_id").agg(count("*").alias("size"), n_reassigned).collect()
    )
    sizes = {row.theme_id: row.size for row in stats}
    converged = sum(row.moved for row in stats) <= _CONVERGENCE_THRESHOLD * sum(
        sizes.values()
    )
    return [sizes.get(theme_id, 0) for theme_id in range(n_themes)], converged


def fit_themes(
    documents: DataFrame, n_themes: int = 20, max_steps: int = 60
) -> tuple[DataFrame, ThemeModel]:
    """Return the ``theme_id`` of each document containing a vocabulary word, and the fitted model.

    On convergence, at least 95% of the documents are nearest to their own theme's centroid.
    Raises `NotConvergedError` if this is not reached within ``max_steps`` iterations.
    """
    tokens = materialize(tokenize(documents, *DOCUMENT_KEY))
    vocabulary = materialize(
        aggregate_doc_frequencies(tokens, [], SINGLE_WORDS).select(
            "term", "doc_freq", "idf"
        )
    )
    blocks = WordBlocks(tokens, vocabulary)
    weights = materialize(blocks.weights(DOCUMENT_KEY))
    centroids = materialize(seed_centres(weights, DOCUMENT_KEY, n_themes))
    labels = prev_result = materialize(
        weights.select(*DOCUMENT_KEY, lit(0).alias("theme_id")).limit(0)
    )
    release(tokens, weights)
    use_cosine = True
    for step in range(1, max_steps + 1):
        result = materialize(_kmeans_step(blocks, centroids, use_cosine))
        sizes, converged = _check_convergence(labels, _labels(result), n_themes)
        if converged and not use_cosine and labels.filter("theme_id IS NULL").isEmpty():
            release(result)
            blocks.release()
            return labels, ThemeModel(vocabulary, centroids)
        use_cosine = use_cosine and not converged and step < _COSINE_STEPS
        release(prev_result, centroids)
        prev_result = result
        labels = _labels(result)
        centroids = materialize(_compute_centroids(result, sizes))
    raise NotConvergedError(f"The themes have not settled after {max_steps} steps.")


def assign_themes(documents: DataFrame, model: ThemeModel) -> DataFrame:
    """Assign new documents to their nearest theme, dropping those with no vocabulary word."""
    blocks = WordBlocks(tokenize(documents, *DOCUMENT_KEY), model.vocabulary)
    return _labels(_kmeans_step(blocks, model.centres))


def describe_themes(labels: DataFrame, model: ThemeModel, top: int = 10) -> DataFrame:
    """Return each theme's article count and top terms."""
    sizes = labels.groupBy("theme_id").agg(count("*").alias("n_articles"))
    return sizes.join(
        leading_terms(model.centres, model.vocabulary, "theme_id", top), "theme_id"
    )
