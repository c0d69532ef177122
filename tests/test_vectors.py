"""Test each TF-IDF vectorization path against a brute-force reference. All texts are synthetic."""

import random

import numpy as np
import pytest

from newsloom.operators import tfidf, tiling
from newsloom.operators.vectors import document_vectors
from newsloom.scratch import materialize
from tests.support import brute_force
from tests.support.builders import generate_duplicate_stories
from tests.support.traffic import get_shuffled_columns, written_frames


def tokenize_groups(spark, *groups: list[list]):
    rows = [
        (g, n, nouns) for g, group in enumerate(groups) for n, nouns in enumerate(group)
    ]
    documents = spark.createDataFrame(rows, "grp INT, id BIGINT, nouns ARRAY<STRING>")
    return tfidf.tokenize(documents, "grp", "id")


def compute_pairwise_cosines(vectors: list[dict]) -> np.ndarray:
    return np.array(
        [sum(w * b.get(t, 0) for t, w in a.items()) for a in vectors for b in vectors]
    )


def assert_cosines_match_reference(vectors, groups: list[list]) -> None:
    vectors_by_key = {
        (row.grp, row.id): dict(zip(row.terms, row.weights))
        for row in vectors.collect()
    }
    for g, group in enumerate(groups):
        actual = [vectors_by_key.get((g, n), {}) for n in range(len(group))]
        assert compute_pairwise_cosines(actual) == pytest.approx(
            compute_pairwise_cosines(brute_force.compute_unit_vectors(group))
        )


def test_large_groups_are_vectorized_without_term_level_shuffle(spark, limits):
    limits(tile_size=16)
    groups = [
        generate_duplicate_stories(1, 120),
        generate_duplicate_stories(2, 40),
        [["a"]],
        [["alone"]],
    ]
    with written_frames() as frames:
        vectors = document_vectors(
            tokenize_groups(spark, *groups), ["grp"], tfidf.STORY_TERMS
        )
    assert not any(
        "term" in columns for columns in get_shuffled_columns(vectors, *frames)
    )
    assert_cosines_match_reference(vectors, groups)


def test_common_terms_in_unrelated_documents_cause_no_oversized_shards(spark, limits):
    limits(tile_size=256)
    rng = random.Random(1)
    words = [f"word{n}" for n in range(600)]
    tokens = tokenize_groups(spark, [rng.sample(words, 20) for _ in range(4000)])
    routed = tiling.route(document_vectors(tokens, [], tfidf.STORY_TERMS), [], 0.7)
    assert tiling.find_oversized_shards(routed, []) is None


def test_vectors_join_materialized_vocabulary_only_for_large_groups(spark, limits):
    groups = [
        generate_duplicate_stories(3, 120),
        generate_duplicate_stories(4, 30),
        [["alone"]],
    ]
    tokens = tokenize_groups(spark, *groups)
    for tile_size, expect_join in ((8192, False), (16, True)):
        limits(tile_size=tile_size, broadcast_bytes=-1)
        vocabulary = materialize(tfidf.fit_vocabulary(tokens, ["grp"]))
        vectors = document_vectors(tokens, ["grp"], tfidf.STORY_TERMS, vocabulary)
        assert ({"grp", "id", "term"} in get_shuffled_columns(vectors)) == expect_join
        assert_cosines_match_reference(vectors, groups)


def test_tfidf_joins_materialized_vocabulary_only_for_large_groups(spark, limits):
    groups = [
        generate_duplicate_stories(5, 120),
        generate_duplicate_stories(6, 30),
        [["alone"]],
    ]
    tokens = tokenize_groups(spark, *groups)
    vocabulary = materialize(tfidf.fit_vocabulary(tokens, ["grp"]))
    expected = {
        (g, n, term): weight
        for g, group in enumerate(groups)
        for n, vector in enumerate(brute_force.compute_unit_vectors(group))
        for term, weight in vector.items()
    }
    for tile_size, expect_join in ((8192, False), (16, True)):
        limits(tile_size=tile_size, broadcast_bytes=-1)
        weights = tfidf.tfidf(tokens, vocabulary, ["grp"])
        assert ({"grp", "id", "term"} in get_shuffled_columns(weights)) == expect_join
        assert {row[:3]: row.weight for row in weights.collect()} == pytest.approx(
            expected
        )
