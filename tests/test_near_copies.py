"""Tests that large groups of distinct near-duplicates cluster exactly at roughly linear cost."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from newsloom.operators import tiling
from newsloom.operators.density import density_links, resolve_links
from newsloom.scratch import materialize
from tests.support import brute_force
from tests.support.tables import assert_rows

VECTORS_SCHEMA = (
    "id BIGINT, terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>, shards ARRAY<INT>"
)


def generate_near_duplicates(n_stories: int, n_copies: int) -> list[list[str]]:
    """Generate copies of synthetic wire stories, each with one word replaced.

    Each replacement word is shared by a few other copies.
    """
    rng, documents = random.Random(n_copies), []
    for n in range(n_stories * n_copies):
        words = ["agency", *(f"story{n % n_stories}word{i}" for i in range(13))]
        words[rng.randrange(14)] = f"edit{rng.randrange(n_stories * n_copies // 8)}"
        documents.append(words)
    return documents


def build_vectors_and_cosines(spark, documents: list[list[str]]):
    """Return a vector DataFrame (common terms all in shard 0) and its cosine similarity matrix."""
    vectors = brute_force.compute_unit_vectors(documents)
    term_ids = {term: n for n, term in enumerate(sorted(set().union(*vectors)))}
    matrix = np.zeros((len(vectors), len(term_ids)))
    for row, vector in zip(matrix, vectors):
        row[[term_ids[term] for term in vector]] = list(vector.values())
    doc_freqs, rows = (matrix > 0).sum(axis=0), []
    for n, vector in enumerate(vectors):
        terms = sorted(vector, key=lambda term: (doc_freqs[term_ids[term]], term))
        shards = [1 + term_ids[term] if "edit" in term else 0 for term in terms]
        rows.append(
            (n, [term_ids[t] for t in terms], [vector[t] for t in terms], shards)
        )
    return materialize(spark.createDataFrame(rows, VECTORS_SCHEMA)), matrix @ matrix.T


@pytest.fixture
def meetings(monkeypatch, limits) -> list[int]:
    """Record the number of probe-target pairs that share a tile in each `map_tiles` call."""
    limits(tile_size=64)
    pair_counts, map_tiles = [], tiling.map_tiles

    def map_tiles_spy(tiled, *args):
        tiled = materialize(tiled)
        pairs = (count_if("probe") * count_if("target")).alias("pairs")
        per_tile = tiled.groupBy("shard", "tile_row", "tile_column").agg(pairs)
        pair_counts.append(per_tile.select(F.sum("pairs")).first()[0] or 0)
        return map_tiles(tiled, *args)

    monkeypatch.setattr(tiling, "map_tiles", map_tiles_spy)
    return pair_counts


def test_dense_clusters_in_one_shard_avoid_all_pairs_comparison(
    spark, meetings, limits
):
    limits(tile_size=1024)
    documents = generate_near_duplicates(10, 300)
    # An edited version of the first story must join its cluster, even though their
    # near-duplicate groups are detected separately.
    documents += [words[:11] + ["late", "news"] for words in documents[:600:10]]
    vectors, cosines = build_vectors_and_cosines(spark, documents)
    pairs = np.argwhere(np.triu(cosines >= 0.7 - 1e-9, 1)).tolist()
    labels = brute_force.dbscan(len(documents), pairs, 2)
    component_ids = {}
    expected = [
        (n, component_ids.setdefault(c, n)) for n, (c, _) in enumerate(labels) if c >= 0
    ]
    result_df = resolve_links(density_links(vectors, [], [(0.3, 2)]), [], 2)
    assert_rows(result_df.select("id", "component"), expected)
    assert len(component_ids) >= 10 and sum(meetings) < len(documents) ** 2 / 5
