"""Tests for story aggregation.

Small searches must not shuffle weights and must return the same rows as the large-search path.
"""

import pytest

from newsloom.operators import silhouette
from newsloom.operators.clustering import cluster_documents
from newsloom.scratch import materialize
from tests.support.builders import generate_duplicate_stories
from tests.support.tables import assert_rows
from tests.support.traffic import get_shuffled_columns, written_frames


@pytest.fixture(scope="module")
def clustered(spark):
    searches = [
        generate_duplicate_stories(1, 150),
        generate_duplicate_stories(2, 40),
        [["alone"]],
    ]
    searches.append([["only", "story"]] * 70)
    rows = [
        (n, seq, nouns)
        for n, texts in enumerate(searches)
        for seq, nouns in enumerate(texts)
    ]
    documents = spark.createDataFrame(
        rows, "spec_id BIGINT, seq BIGINT, nouns ARRAY<STRING>"
    )
    return materialize(cluster_documents(documents, keep_nouns=True))


def assert_aggregated_locally(aggregate, clustered, limits) -> None:
    with written_frames() as frames:
        result_df = aggregate(clustered)
    for columns in get_shuffled_columns(result_df, *frames):
        assert not ("term" in columns and columns & {"weight", "sum"})
    expected = result_df.collect()
    assert len(expected) > 5
    limits(tile_size=4)
    assert_rows(aggregate(clustered), expected)


def test_story_quality_is_aggregated_locally(clustered, limits):
    assert_aggregated_locally(silhouette.story_quality, clustered, limits)
