"""Tests for duplicate neighbour edges emitted by multiple shards."""

import pytest

from newsloom.operators.density import resolve_links

LINKS_SCHEMA = """
    eps DOUBLE, min_samples BIGINT, src BIGINT, dst BIGINT, src_copies BIGINT, dst_copies BIGINT,
    dense BOOLEAN"""


@pytest.mark.parametrize("min_samples", [2, 6])
def test_duplicate_edges_do_not_count_towards_graph_size_limit(
    spark, limits, min_samples
):
    limits(group_rows=30)
    rows = [
        (0.3, min_samples, node, node - node % 5, 1, 1, True) for node in range(10)
    ] * 8
    components_df = resolve_links(
        spark.createDataFrame(rows, LINKS_SCHEMA), [], min_samples, max_contractions=0
    )
    assert sorted((r.id, r.component) for r in components_df.collect()) == [
        r[2:4] for r in rows[:10]
    ]
