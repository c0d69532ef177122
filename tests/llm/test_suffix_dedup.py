import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsloom.llm import jobs, suffix_dedup
from newsloom.llm.induced_sort import sort_suffixes, unpack
from newsloom.llm.spill import SpillQueue
from newsloom.llm.suffix_dedup import ShardLimits, remove_repeated_bytes
from tests.llm import plain
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    in_order,
    generate_text,
    rows,
)

COLUMNS = ("doc_id", "n_bytes", "removed_spans", "kept_bytes")
REPETITIVE_BYTES = st.lists(
    st.builds(
        lambda unit, n: unit.encode() * n,
        st.text("ab\0ÿ", max_size=9),
        st.integers(1, 9),
    ),
    max_size=6,
).map(b"".join)


def test_spill_queue_preserves_order_across_memory_and_disk():
    with SpillQueue(memory_bytes=24) as queue:
        for start in range(0, 12, 2):
            queue.push(start % 4, np.arange(start, start + 2))
        assert queue.pop(0, enough=3).tolist() == [0, 1, 4, 5]
        queue.push(0, np.array([99]))
        assert queue.pop(0).tolist() == [8, 9, 99]
        assert queue.pop(2).tolist() == [2, 3, 6, 7, 10, 11]
        assert not len(queue.pop(2))


@given(
    REPETITIVE_BYTES, st.sampled_from([1, 7, 400]), st.sampled_from([256, 4096, 2**24])
)
def test_suffix_and_lcp_arrays_match_naive_sort(raw, max_lcp, memory_bytes):
    order = sorted(range(len(raw)), key=lambda i: raw[i:])
    prefixes = [
        os.path.commonprefix([raw[i:], raw[j:]])
        for i, j in zip([len(raw), *order], order)
    ]
    positions, lcp = unpack(
        sort_suffixes(np.frombuffer(raw, np.uint8), max_lcp, memory_bytes)
    )
    assert positions.tolist() == order
    assert lcp.tolist() == [min(len(prefix), max_lcp) for prefix in prefixes]


def test_external_sort_bounds_peak_memory_for_large_shard():
    text = np.frombuffer((generate_text(0, 30_000) * 2).encode(), np.uint8)
    expected = sort_suffixes(text, 400, 2**26)
    tracemalloc.start()
    actual = sort_suffixes(text, 400, 2**16)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(actual, expected)
    assert peak < expected.nbytes / 2


def test_edge_case_rows_match_reference(spark, docs):
    result_df = remove_repeated_bytes(make_documents_df(spark, docs))
    assert "extra" in result_df.columns
    assert rows(result_df, *COLUMNS) == in_order(plain.repeated_bytes(docs, 400))


def test_skewed_anchors_and_spilling_do_not_affect_results(spark, limits):
    limits(broadcast_bytes=-1)
    rng = random.Random(0)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(30)))

    passage = "a passage that everyone quotes"
    docs = [
        (i, generate_noise() + passage[: rng.randrange(18, 31)] + generate_noise())
        for i in range(60)
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, docs), 25, ShardLimits(2**14, 3, shard_bytes=400)
    )
    assert rows(result_df, *COLUMNS) == in_order(plain.repeated_bytes(docs, 25))


def test_keeps_bytes_that_differ_between_near_duplicates(spark):
    # Simulate corruption by overwriting every 1,000th byte of the copy.
    text = generate_text(11, 8000, SYLLABLES[:10])[:39_999]
    edited = "#".join(text[start : start + 999] for start in range(0, len(text), 1000))
    result_df = remove_repeated_bytes(
        make_documents_df(spark, [(1, text), (2, edited)])
    )
    shared_spans = [(start, start + 999) for start in range(0, len(text), 1000)]
    assert rows(result_df, *COLUMNS) == [
        (1, 39_999, shared_spans, text[999::1000].encode()),
        (2, 39_999, shared_spans, b"#" * 39),
    ]


def test_removes_only_duplicates_found_by_suffix_sort(spark, monkeypatch):
    def sort_with_capped_lcp(text, *_):
        return sort_suffixes(text, 1, 2**20)

    monkeypatch.setattr(suffix_dedup, "sort_suffixes", sort_with_capped_lcp)
    duplicates = [
        (n, generate_text(1, 200) + suffix)
        for n, suffix in enumerate(["", "", " and more"])
    ]
    assert (
        rows(remove_repeated_bytes(make_documents_df(spark, duplicates)), "n_removed")
        == [(0,)] * 3
    )


def test_rejects_width_too_large_for_packed_entries(spark):
    with pytest.raises(ValueError, match="width"):
        remove_repeated_bytes(make_documents_df(spark, []), width=2**15)


def test_job_matches_reference(spark, corpus_dir, corpus):
    assert rows(jobs.repeated_bytes(spark, corpus_dir)) == in_order(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            plain.sha256(kept_bytes),
        )
        for doc_id, n_bytes, spans, kept_bytes in plain.repeated_bytes(corpus, 400)
    )
