"""Tests for posting lists shared by searches with common n-grams. All texts are synthetic."""

from collections import Counter
from itertools import combinations

from newsloom.operators import postings
from tests.support.traffic import written_frames


def test_shared_posting_list_is_not_replicated_per_search(spark):
    common_grams = ["ab", "cd", "ef", "gh", "ij", "kl", "mn", "op"]
    queries = [
        *combinations(common_grams, 3),
        ("ab", "qr", "st"),
        ("uv", "wx"),
        ("ab", "zz"),
    ]
    texts = [" ".join(grams) for grams in queries[:-1]] + ["qr", "st", "uv", "wx", "yy"]
    rows = [(1, doc_id, text) for doc_id, text in enumerate(texts)]
    corpus_df = spark.createDataFrame(rows, "month INT, id BIGINT, text STRING")
    queries_df = spark.createDataFrame(
        [(1, list(g)) for g in queries], "month INT, grams ARRAY<STRING>"
    )
    with written_frames() as written_dfs:
        candidates = postings.find_candidate_ids(
            queries_df, postings.list_postings(corpus_df)
        ).collect()
    assert sorted(row.id for row in candidates) == list(range(len(queries) - 1))
    joined_df = [df for df in written_dfs if {"gram", "grams"} <= set(df.columns)][-1]
    assert max(Counter(row.gram for row in joined_df.collect()).values()) <= 5
