"""Test TF-IDF weights, neighbours and clusters against brute force, with and without tiling."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsloom.operators import clustering, tfidf
from newsloom.operators.clustering import ClusteringConfig
from newsloom.operators.density import density_links, measure_density
from newsloom.operators.tiling import group_tile
from newsloom.scratch import materialize
from tests.support import brute_force
from tests.support.builders import generate_duplicate_stories
from tests.support.tables import assert_rows

GROUPS = {
    1: generate_duplicate_stories(1, 260),
    2: generate_duplicate_stories(2, 14),
    3: [["은행", "횡령"]] * 4,
}
GROUP_KEY = ["spec_id"]


@pytest.fixture(scope="module")
def tokens(spark):
    rows = [
        (spec_id, doc_id, nouns)
        for spec_id, group in GROUPS.items()
        for doc_id, nouns in enumerate(group)
    ]
    documents_df = spark.createDataFrame(
        rows, "spec_id BIGINT, id BIGINT, nouns ARRAY<STRING>"
    )
    return materialize(tfidf.tokenize(documents_df, "spec_id", "id"))


@pytest.fixture(params=["whole", "tiled"])
def either_way(request, limits):
    """Run with and without tiling.

    With a tile size of 16, the first group is sharded and its near-duplicates skew the shards.
    """
    if request.param == "tiled":
        limits(tile_size=16)


def expected_labels(eps: float, min_samples: int) -> list[tuple]:
    return [
        (spec_id, doc_id, *label)
        for spec_id, group in GROUPS.items()
        for doc_id, label in enumerate(
            brute_force.dbscan(
                len(group), brute_force.similar_pairs(group, 1 - eps), min_samples
            )
        )
    ]


@given(
    st.integers(0, 9999), st.integers(4, 90), st.floats(0.05, 0.8), st.integers(2, 7)
)
def test_tile_clusters_match_sequential_dbscan(seed, size, eps, min_samples):
    documents = [
        [noun for noun in nouns if noun and noun[0] == "w"]
        for nouns in generate_duplicate_stories(seed, size)
    ]
    group = pa.table({"tokens": pa.array(documents, pa.list_(pa.string()))})
    tile = group_tile(group, tfidf.STORY_TERMS, np.arange(size))
    (density,) = measure_density(tile, [(eps, min_samples)])
    expected = brute_force.dbscan(
        size, brute_force.similar_pairs(documents, 1 - eps), min_samples
    )
    assert density.clusters().tolist() == [cluster_id for cluster_id, _ in expected]


def test_tfidf_weights_match_brute_force(tokens, either_way):
    expected = [
        (spec_id, doc_id, term, weight)
        for spec_id, group in GROUPS.items()
        for doc_id, vector in enumerate(brute_force.compute_unit_vectors(group))
        for term, weight in vector.items()
    ]
    assert_rows(tfidf.fit_tfidf(tokens, GROUP_KEY), expected)


def test_aggregated_vocabulary_matches_untiled_vocabulary(tokens, limits):
    rule = tfidf.TermRule(min_df=2, shortest=2, longest=3)
    expected = tfidf.fit_vocabulary(tokens, GROUP_KEY, rule).drop("hub").collect()
    assert {row.term.count(" ") for row in expected} == {1, 2}
    limits(tile_size=16, broadcast_bytes=-1)
    assert_rows(tfidf.fit_vocabulary(tokens, GROUP_KEY, rule).drop("hub"), expected)


@pytest.mark.parametrize("min_samples", [2, 6])
def test_clusters_match_brute_force(tokens, either_way, min_samples):
    expected = expected_labels(0.3, min_samples)
    assert min_samples == 2 or {point_type for *_, point_type in expected} == {
        "core",
        "border",
        "noise",
    }
    # Ordering by two columns also covers row numbering for large groups with no single id column.
    order_cols = ["id"] if min_samples == 2 else ["spec_id", "id"]
    config = ClusteringConfig(min_samples=min_samples)
    assert_rows(
        clustering.cluster_tokens(tokens, GROUP_KEY, order_cols, config), expected
    )


@pytest.mark.parametrize("tile_size", [32, 256])
def test_approximate_links_preserve_small_clusters_in_oversized_shard(
    spark, limits, tile_size
):
    limits(tile_size=tile_size)
    rows = [(1, n, [n // 2, -1 - n], [0.96, 0.28], [0, 0]) for n in range(400)]
    vector_schema = "terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>, shards ARRAY<INT>"
    points_df = spark.createDataFrame(
        rows, f"spec_id BIGINT, id BIGINT, {vector_schema}"
    )
    links = density_links(
        points_df, GROUP_KEY, clustering.LOOSE.grid(), approximate=True
    ).collect()
    actual = {frozenset((link.src, link.dst)) for link in links if link.src != link.dst}
    assert actual == {frozenset((n, n + 1)) for n in range(0, 400, 2)}


def test_tiled_sweep_matches_untiled_sweep(tokens, limits):
    args = (tokens, GROUP_KEY, [0.2, 0.4], [2, 6])
    expected = clustering.sweep_settings(*args).collect()
    limits(tile_size=16)
    assert_rows(clustering.sweep_settings(*args), expected)


def test_dbscan_does_not_merge_clusters_through_border_point(spark):
    clique_edges = [
        (a, b)
        for base in (0, 10)
        for a in range(base, base + 4)
        for b in range(base, a)
    ]
    rng = random.Random(5)
    pairs = clique_edges + [(3, 7), (7, 10), (7, 3), (9, 9)]
    pairs += [(rng.randrange(20, 80), rng.randrange(20, 80)) for _ in range(70)]
    edges_df = spark.createDataFrame(
        [(1, *pair) for pair in pairs], ["spec_id", "src", "dst"]
    )
    nodes_df = spark.createDataFrame(
        [(1, n) for n in range(80)], "spec_id BIGINT, id BIGINT"
    )
    labels_df = clustering.attach_clusters(
        nodes_df, clustering.dbscan(edges_df, GROUP_KEY, 4), nodes_df.columns
    )
    expected = brute_force.dbscan(80, pairs, 4)
    assert expected[7] == (0, "border") and expected[10] == (1, "core")
    assert_rows(labels_df, [(1, n, *label) for n, label in enumerate(expected)])


@pytest.mark.parametrize("settings", [{"eps": 1.0}, {"eps": -0.1}, {"min_samples": 1}])
def test_rejects_invalid_clustering_config(settings):
    with pytest.raises(ValueError):
        ClusteringConfig(**settings)
