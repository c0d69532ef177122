"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from newsloom.plans import sql, stories, trends
from tests.support.tables import run_sql


@pytest.fixture(params=["whole", "tiled"])
def either_way(request, limits):
    if request.param == "tiled":
        limits(tile_size=32)


def test_approx_neighbors_have_high_recall_and_no_false_positives(
    spark, sample_dir, either_way
):
    exact = {
        row[:3]: row[3]
        for row in run_sql(sample_dir, sql.load_definition("cosine_neighbors"))[1]
    }
    rows = stories.approx_cosine_neighbors(spark, sample_dir).collect()
    actual = {tuple(row[:3]): row.similarity for row in rows}
    assert len(actual) == len(rows) >= 0.95 * len(exact)
    assert actual == pytest.approx({pair: exact[pair] for pair in actual})
    assert all(
        pair in actual for pair, similarity in exact.items() if similarity >= 0.84
    )


def test_approx_story_clusters_may_split_but_never_merge(spark, sample_dir, either_way):
    exact = {
        row[:2]: row[2]
        for row in run_sql(sample_dir, sql.load_definition("story_clusters"))[1]
    }
    rows = stories.approx_story_clusters(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    approx_clusters = defaultdict(list)
    max_fragment_sizes = Counter()
    for spec_id, seq, cluster_id in rows:
        if cluster_id >= 0:
            approx_clusters[spec_id, cluster_id].append((spec_id, exact[spec_id, seq]))
    for members in approx_clusters.values():
        (exact_cluster,) = set(members)
        assert len(members) >= 2 and exact_cluster[1] >= 0
        max_fragment_sizes[exact_cluster] = max(
            max_fragment_sizes[exact_cluster], len(members)
        )
    assert max_fragment_sizes.total() >= 0.9 * sum(
        cluster_id >= 0 for cluster_id in exact.values()
    )


def test_approx_distinct_links_and_totals_are_within_error_bounds(spark, sample_dir):
    query = """
        SELECT keyword, date_trunc('month', crawled_at)::DATE AS month, count(DISTINCT link)
        FROM articles WHERE link <> '' GROUP BY CUBE (keyword, month)"""
    exact = {row[:2]: row[2] for row in run_sql(sample_dir, query)[1]}
    estimates = {
        row[:2]: row[2]
        for row in trends.approx_distinct_links(spark, sample_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_top_terms_are_within_error_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = """
        SELECT month, term, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM (SELECT date_trunc('month', crawled_at)::DATE AS month, unnest(nouns) AS term
              FROM (SELECT DISTINCT * FROM noun_docs))
        WHERE term IS NOT NULL GROUP BY month, term"""
    estimates = {
        row[:2]: row[2] for row in trends.approx_top_terms(spark, data_dir).collect()
    }
    assert estimates
    for month, term, count, total in run_sql(data_dir, query)[1]:
        if (month, term) in estimates:
            assert count >= 0.001 * total >= abs(estimates.pop((month, term)) - count)
        else:
            assert count <= 0.002 * total
    assert not estimates


def test_approx_age_quantiles_are_within_rank_error(spark, sample_dir):
    query = f"""
        SELECT keyword, list_sort(list(crawled_at::DATE - pub_date))
        FROM ({sql.load_definition("dated_articles")}) GROUP BY keyword"""
    ages = dict(run_sql(sample_dir, query)[1])
    rows = trends.approx_article_age(spark, sample_dir).collect()
    assert {row.keyword: row.n_articles for row in rows} == {
        k: len(v) for k, v in ages.items()
    }
    for keyword, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert estimate in ages[keyword][min_rank - 1 : max_rank]
