"""Tests that results are unchanged for skewed groups and join sides too large to broadcast."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, row_number

from newsloom.operators import ordering, term_graph
from newsloom.operators.components import NotConvergedError, connected_components
from newsloom.operators.cooccurrence import count_pairs
from newsloom.operators.groups import split_by_size
from newsloom.scratch import broadcast_if_small, materialize
from tests.support.builders import generate_duplicate_stories
from tests.support.tables import assert_rows, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Rows with two hot keys (one null) and many small groups; the sort key has ties and nulls."""
    rng = random.Random(1)
    groups = ["hot"] * 400 + [None] * 200 + [f"cold{n % 40}" for n in range(400)]
    rows = [
        (group, rng.choice([None, "a", "B", "😀", "￿"]), n)
        for n, group in enumerate(groups)
    ]
    rng.shuffle(rows)
    return materialize(
        spark.createDataFrame(rows, "grp STRING, label STRING, id BIGINT")
    )


def test_only_oversized_groups_are_split_off(skewed, limits):
    assert split_by_size(skewed, ["grp"])[1] is None
    limits(group_rows=50)
    small_df, large_df = split_by_size(skewed, ["grp"])
    assert_rows(large_df.groupBy("grp").count(), [("hot", 400), (None, 200)])
    assert small_df.count() == 400


@pytest.mark.parametrize("by", [["grp"], []])
def test_distributed_row_numbers_match_window_function(skewed, limits, by):
    limits(group_rows=50)
    orders = {"up": [asc_nulls_last("label"), "id"], "down": [desc("id")]}
    window = Window.partitionBy(*by)
    columns = {
        name: row_number().over(window.orderBy(*order))
        for name, order in orders.items()
    }
    assert_rows(
        ordering.number_rows(skewed, by, **orders),
        skewed.withColumns(columns).collect(),
    )


@pytest.mark.parametrize("offset", [-1, 1])
def test_distributed_lag_and_lead_match_window_function(skewed, limits, offset):
    args = (
        skewed,
        ["grp"],
        ["id"],
        "nth",
        {"other": "label", "other_nth": "nth"},
        offset,
    )
    expected = ordering.with_adjacent_row(*args).collect()
    assert all(row.other_nth in (None, row.nth + offset) for row in expected)
    limits(group_rows=50)
    assert_rows(ordering.with_adjacent_row(*args), expected)


def test_top_n_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(ordering.top_n(skewed, ["grp"], ["id"], 3, "rank"))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_broadcast_join_is_used_only_within_threshold(skewed, limits):
    sizes = skewed.groupBy("grp").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(broadcast_if_small(sizes), "grp")
    )
    limits(broadcast_bytes=100)
    assert "Broadcast" not in get_physical_plan(
        skewed.join(broadcast_if_small(sizes), "grp")
    )


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 200_000, 1, 8).withColumn(
        "key", expr("if(id % 50 = 0, id, -1)")
    )
    joined = df.join(broadcast_if_small(df.groupBy("key").count()), "key")
    total = joined.select(F.sum(col("id") + col("count")))
    total.collect()
    assert "skew=true" in get_physical_plan(total)


def graph(spark):
    """Return the edges of a test graph and its expected components.

    One group has a long shuffled chain, a star and a self-loop; the other has a single edge.
    """
    chain = random.Random(2).sample(range(400), 400)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])]
    edges += [(1, n, 2000) for n in range(1000, 1200)]
    edges += [(1, -7, -7), (2, 5, 3)]
    expected = [(1, n, 0) for n in chain] + [
        (1, n, 1000) for n in (*range(1000, 1200), 2000)
    ]
    expected += [(1, -7, -7), (2, 3, 3), (2, 5, 3)]
    return spark.createDataFrame(edges, "grp INT, src BIGINT, dst BIGINT"), expected


@pytest.mark.parametrize("group_rows", [150, 10_000])
def test_connected_components(spark, limits, group_rows):
    limits(group_rows=group_rows)
    edges, expected = graph(spark)
    assert_rows(connected_components(edges, ["grp"]), expected)


def test_connected_components_raises_when_not_converged(spark, limits):
    limits(group_rows=5)
    with pytest.raises(NotConvergedError):
        connected_components(graph(spark)[0], ["grp"], max_contractions=1)


def test_pairs_are_counted_once_when_basket_is_split_into_blocks(spark):
    rng = random.Random(3)
    baskets = [set(rng.sample(range(40), n)) for n in (40, 25, 9, 9, 2, 1)] + [
        {1, 2, 3}
    ] * 4
    rows = [(n, f"item{i:02d}") for n, basket in enumerate(baskets) for i in basket]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        p for b in baskets for p in combinations([f"item{i:02d}" for i in sorted(b)], 2)
    )
    basket_items = spark.createDataFrame(rows, "basket INT, item STRING")
    assert_rows(
        count_pairs(basket_items, ["basket"], "item", min_count=2, block_size=4),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 2
        ],
    )


def test_distributed_centrality_matches_single_task(spark, limits):
    rows = [
        (min(n, 1), nouns) for n, nouns in enumerate(generate_duplicate_stories(4, 60))
    ]
    articles = spark.createDataFrame(rows, "spec_id BIGINT, nouns ARRAY<STRING>")
    expected = term_graph.term_centrality(articles, steps=4).collect()
    assert sum(row.score for row in expected) == pytest.approx(len(expected))
    limits(group_rows=20)
    assert_rows(term_graph.term_centrality(articles, steps=4), expected)


def test_distributed_cooccurrence_matches_single_task(spark, limits):
    rows = [
        (min(n, 1), n, nouns)
        for n, nouns in enumerate([[""], *generate_duplicate_stories(5, 80)])
    ]
    documents = spark.createDataFrame(
        rows, "spec_id BIGINT, seq BIGINT, nouns ARRAY<STRING>"
    )
    expected = term_graph.term_cooccurrence(documents).collect()
    assert expected
    limits(group_rows=20)
    assert_rows(term_graph.term_cooccurrence(documents), expected)
