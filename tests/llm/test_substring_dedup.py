import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsloom.llm import batches, jobs, substring_dedup
from newsloom.llm.substring_dedup import remove_repeated_words
from newsloom.llm.windows import BASES, rolling_hash
from tests.llm import plain
from tests.llm.samples import make_documents_df, in_order, generate_text, rows

COLUMNS = ("doc_id", "n_words", "removed_spans", "kept_text")


@given(st.lists(st.integers(0, 2**64 - 1), max_size=50), st.integers(1, 40))
def test_rolling_hash_matches_polynomial_hash_of_each_window(values, width):
    expected = [
        sum(value * BASES[0] ** power for power, value in enumerate(reversed(window)))
        % 2**64
        for window in plain.windows(values, width)
    ]
    assert rolling_hash(np.array(values, np.uint64), width).tolist() == expected


def test_edge_case_rows_match_reference(spark, docs):
    result_df = remove_repeated_words(make_documents_df(spark, docs), passes=1)
    assert "extra" in result_df.columns
    assert rows(result_df, *COLUMNS) == in_order(plain.repeated_words(docs, 35))


def test_dense_repeats_merge_into_maximal_spans(spark, limits):
    limits(broadcast_bytes=-1)
    rng = random.Random(0)
    docs = [(i, " ".join(rng.choices("abcA", k=rng.randrange(40)))) for i in range(60)]
    result_df = remove_repeated_words(make_documents_df(spark, docs), width=6, passes=2)
    assert rows(result_df, *COLUMNS) == in_order(plain.repeated_words(docs, 6))


@pytest.mark.parametrize("slot_bits", [3, 12])
def test_task_cache_across_slices_does_not_affect_results(
    spark, monkeypatch, slot_bits
):
    monkeypatch.setattr(batches, "SLICE_ROWS", 3)
    monkeypatch.setattr(substring_dedup, "_SLOT_BITS", slot_bits)
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices("abcA", k=rng.randrange(40)))) for i in range(90)]
    result_df = remove_repeated_words(make_documents_df(spark, docs), width=6, passes=1)
    assert rows(result_df, *COLUMNS) == in_order(plain.repeated_words(docs, 6))


def test_window_repeated_in_every_slice_emits_two_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_ROWS", 1)
    docs_df = make_documents_df(
        spark, [(i, f"{generate_text(0, 35)} {i}") for i in range(200)]
    ).coalesce(1)
    hash_counts_df = (
        substring_dedup._hashed_windows(docs_df, 35, 0, 1).groupBy("hash").count()
    )
    assert max(rows(hash_counts_df, "count")) == (2,)


def test_job_matches_reference(spark, corpus_dir, corpus):
    assert rows(jobs.repeated_words(spark, corpus_dir)) == in_order(
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            plain.sha256(kept_text),
        )
        for doc_id, n_words, spans, kept_text in plain.repeated_words(corpus, 35)
    )
