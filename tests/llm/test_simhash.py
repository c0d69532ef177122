import random
from itertools import product

import numpy as np
import pytest

from newsloom.llm import jobs
from newsloom.llm.golay import GolayKeys, first_matching_table
from newsloom.llm.simhash import (
    drop_near_copies,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm import plain
from tests.llm.samples import (
    make_documents_df,
    in_order,
    make_edge_case_documents,
    rows,
)


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def test_every_word_has_one_or_six_nearby_codewords():
    neighbors = GolayKeys().near_indices(np.arange(2**11))
    assert np.bincount((neighbors >= 0).sum(axis=1)).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


def test_pairs_within_hamming_distance_four_share_key_in_first_matching_table():
    rng, golay = random.Random(0), GolayKeys()
    segments = range(22), range(22, 43), range(43, 64)
    for errors in (e for e in product(range(5), repeat=3) if sum(e) <= 4):
        for _ in range(40):
            mask = sum(
                1 << b for bits, n in zip(segments, errors) for b in rng.sample(bits, n)
            )
            fingerprint = rng.getrandbits(64)
            keys, row_indices = golay.keys(
                to_signed_int64([fingerprint, fingerprint ^ mask])
            )
            shared_keys = np.intersect1d(keys[row_indices == 0], keys[row_indices == 1])
            assert first_matching_table(to_signed_int64([mask]))[0] in shared_keys % 8


def test_tiling_preserves_connected_components_in_dense_cluster(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    masks = {
        sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(300)
    }
    fingerprints = to_signed_int64(centre ^ mask for mask in masks).tolist()
    fingerprints_df = spark.createDataFrame(
        [(v,) for v in fingerprints], "fingerprint BIGINT"
    )
    actual = plain.find_connected_components(
        fingerprints, rows(link_fingerprints(fingerprints_df, 4, tile_size=16))
    )
    assert actual == plain.find_connected_components(
        fingerprints, plain.find_hamming_pairs(fingerprints, 4)
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="guarantee"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 5, 16)


def test_edge_case_rows_match_reference(spark, docs):
    actual = group_near_duplicates(make_documents_df(spark, docs))
    assert "extra" in actual.columns
    actual = rows(actual, "doc_id", "fingerprint", "component_id")
    assert in_order((i, f % 2**64, c) for i, f, c in actual) == in_order(
        plain.find_near_duplicates(docs)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    actual = rows(
        drop_near_copies(make_documents_df(spark, make_edge_case_documents())), "doc_id"
    )
    assert actual == in_order(
        (i,) for i in [-11, 0, 1, 4, 5, 6, 7, 7, 8, 9, 10, None, None]
    )


def test_job_matches_reference(spark, corpus_dir, corpus, limits):
    limits(group_rows=8, broadcast_bytes=-1)
    assert rows(jobs.near_copies(spark, corpus_dir)) == in_order(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in plain.find_near_duplicates(corpus)
    )
