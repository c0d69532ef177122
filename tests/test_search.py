"""Tests comparing archive search with brute-force matching of every query against every text."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from newsloom.operators import matching, search
from newsloom.sources.schemas import SCHEMAS
from tests.support.builders import article
from tests.support.tables import assert_rows, get_physical_plan


@pytest.fixture(params=[(2**20, matching.AutomatonMatcher), (-1, matching.JoinMatcher)])
def match(request, spark, limits):
    broadcast_bytes, matcher_class = request.param
    if matcher_class is matching.AutomatonMatcher:
        pytest.importorskip("ahocorasick")
    limits(broadcast_bytes=broadcast_bytes)

    def run_matcher(queries: list[tuple], texts: list[str]):
        queries_df = spark.createDataFrame(
            queries, "include ARRAY<STRING>, exclude ARRAY<STRING>"
        )
        query_col = matching.build_query("include", "exclude").alias("query")
        queries_df = queries_df.select(query_col).withColumn(
            "query_id", col("query.id")
        )
        matcher = matching.create_matcher(queries_df)
        assert isinstance(matcher, matcher_class)
        corpus_df = spark.createDataFrame(
            list(enumerate(texts)), "id BIGINT, text STRING"
        )
        matches_df = matcher.match(corpus_df, ["id"])
        assert not any(
            join in get_physical_plan(matches_df)
            for join in ("Cartesian", "NestedLoop")
        )
        joined_df = matches_df.join(queries_df.distinct(), "query_id")
        return joined_df.select("query.required", "query.excluded", "id")

    return run_matcher


def test_every_match_is_found_once(match):
    rng = random.Random(6)

    def random_word(max_length: int) -> str:
        return "".join(
            rng.choices("a은.\n😀", [9, 9, 1, 1, 2], k=rng.randint(0, max_length))
        )

    def random_terms(min_terms: int, max_length: int) -> tuple:
        return tuple(
            sorted({random_word(max_length) for _ in range(rng.randint(min_terms, 2))})
        )

    queries = {(random_terms(1, 10), random_terms(0, 6)) for _ in range(150)} | {
        (("",), ())
    }
    texts = [random_word(60) for _ in range(60)] + [""]
    expected = [
        (list(required), list(excluded), n)
        for required, excluded in queries
        for n, text in enumerate(texts)
        if all(t in text for t in required) and not any(t in text for t in excluded)
    ]
    assert any(len(term) > 8 for required, _, _ in expected for term in required)
    assert_rows(match(list(queries) * 2, texts), expected)


@pytest.mark.parametrize("queries", [[], [([""], [])]])
def test_handles_no_queries_and_empty_query(match, queries):
    assert match(queries, ["text"]).count() == len(queries)


def test_top_n_results_for_many_searches_sharing_a_hot_keyword(spark):
    rng = random.Random(7)
    days = [None, *(date(2024, 1, 1) + timedelta(n) for n in range(12))]
    publish_dates = {
        seq: rng.choice(days + days[:2] * 5) for seq in rng.sample(range(999), 900)
    }
    rows = [
        article(seq, title="은행", info_spans=[f"{day:%Y.%m.%d.}"] if day else None)
        for seq, day in publish_dates.items()
    ]
    specs = [
        (
            n,
            ["은행"],
            [],
            *rng.choices([*days, None], k=2),
            rng.choice([0, 1, 7, 120]),
            n % 4,
        )
        for n in range(120)
    ]
    expected = []
    for spec_id, _, _, start, end, max_pages, sort_mode in specs:
        hits = sorted(
            (seq, day)
            for seq, day in publish_dates.items()
            if (not start or day and day >= start) and (not end or day and day <= end)
        )
        if sort_mode in (1, 2):
            dated_hits = sorted(
                (hit for hit in hits if hit[1]),
                key=lambda h: h[1],
                reverse=sort_mode == 1,
            )
            hits = dated_hits + [hit for hit in hits if not hit[1]]
        expected += [
            (spec_id, n, seq) for n, (seq, _) in enumerate(hits[: 10 * max_pages], 1)
        ]
    schema = """
        spec_id BIGINT, include_terms ARRAY<STRING>, exclude_terms ARRAY<STRING>,
        start_date DATE, end_date DATE, max_pages INT, sort_mode INT"""
    articles_df = spark.createDataFrame(rows, SCHEMAS["articles"])
    result_df = search.search_top_n(articles_df, spark.createDataFrame(specs, schema))
    assert_rows(result_df.select("spec_id", "result_rank", "seq"), expected)
