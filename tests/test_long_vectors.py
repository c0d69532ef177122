"""Tests that low-threshold nearest-neighbor search does not replicate long vectors per term."""

import numpy as np

from newsloom.operators import thesaurus, tiling
from newsloom.scratch import materialize
from tests.support.builders import generate_duplicate_stories


def test_word_vectors_are_not_replicated_to_term_shards(spark, monkeypatch):
    monkeypatch.delattr(tiling, "route")
    rows = [("word1", nouns) for nouns in generate_duplicate_stories(1, 300)]
    documents = spark.createDataFrame(rows, "keyword STRING, nouns ARRAY<STRING>")
    queries = spark.createDataFrame(
        [("word1", "word2", "word3", "word4")],
        ["keyword", "include2", "exclude1", "exclude2"],
    )
    ranks = [
        row.term_rank
        for row in thesaurus.related_terms(documents, queries, top=2).collect()
    ]
    assert sorted(ranks) == [1, 2]
