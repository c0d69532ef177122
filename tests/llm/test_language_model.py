import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsloom.llm import jobs, lattice
from newsloom.llm.batches import Texts
from newsloom.llm.language_model import (
    adapt_piece_model,
    count_tokens,
    lattice_score,
    unigram_score,
)
from newsloom.llm.lattice import PieceModel, read_piece_scores
from tests.llm import plain
from tests.llm.samples import make_documents_df, in_order, rows

# Synthetic test vocabulary.
TOY_MODEL = PieceModel(
    {b"a": -1, b" a": -2, b"ab": -2, b"ba": -3, b" aba": -3, "é".encode(): -4}
)
PIECE_PROBS = dict(zip(TOY_MODEL.pieces.to_pylist(), np.exp(TOY_MODEL.log_probs)))
BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def enumerate_segmentations(raw: bytes) -> list[list[bytes]]:
    prefixes = [raw[:n] for n in range(1, len(raw) + 1) if raw[:n] in PIECE_PROBS]
    return (
        [
            [p, *rest]
            for p in prefixes
            for rest in enumerate_segmentations(raw[len(p) :])
        ]
        if raw
        else [[]]
    )


def assert_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


@given(st.lists(st.text("abéx", min_size=1, max_size=6), max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    marginals, expected_counts = [], Counter()
    for word in words:
        segmentations = enumerate_segmentations(f" {word}".encode())
        probs = [
            math.prod(map(PIECE_PROBS.get, segmentation))
            for segmentation in segmentations
        ]
        marginals.append(math.log(sum(probs)))
        for segmentation, prob in zip(segmentations, probs):
            for piece in segmentation:
                expected_counts[piece] += 3 * prob / sum(probs)
    batch = Texts.of(pa.array(words, pa.string()))
    assert TOY_MODEL.word_log_probs(batch) == pytest.approx(marginals)
    actual = TOY_MODEL.expected_uses(batch, np.full(len(words), 3))
    assert actual == pytest.approx([expected_counts[piece] for piece in PIECE_PROBS])


@pytest.mark.parametrize("block", [1, 3, 8, 1000])
def test_long_word_marginals_are_independent_of_block_size(monkeypatch, block):
    words = Texts.of(pa.array(["ab", "abaébaxaba" * 9, "abababa", "é", "a", "a" * 23]))
    word_counts = np.arange(len(words)) + 1
    marginals = TOY_MODEL.word_log_probs(words)
    expected_counts = TOY_MODEL.expected_uses(words, word_counts)
    monkeypatch.setattr(lattice, "_LONG_WORD_BYTES", 4)
    monkeypatch.setattr(lattice, "_BLOCK_BYTES", block)
    assert TOY_MODEL.word_log_probs(words) == pytest.approx(marginals)
    assert TOY_MODEL.expected_uses(words, word_counts) == pytest.approx(expected_counts)


def test_edge_case_scores_match_reference(spark, docs):
    counts = count_tokens(make_documents_df(spark, docs[:9]))
    model = adapt_piece_model(TOY_MODEL, counts, steps=1)
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    scored_df = unigram_score(
        lattice_score(make_documents_df(spark, docs), model), counts, common_words=20
    )
    actual = rows(scored_df, *BASE_COLUMNS, "text", "score", "extra")
    assert_close(
        [row[:5] for row in actual],
        in_order(plain.compute_unigram_scores(docs, docs[:9])),
    )
    for *_, text, score, _ in actual:
        words = Texts.of(pa.array(plain.words(plain.lower(text)), pa.string()))
        expected = model.word_log_probs(words).sum() + model.log_probs[-1]
        assert -math.inf < score == pytest.approx(expected / math.log(10))


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    scored_df = unigram_score(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        count_tokens(make_documents_df(spark, [])),
    )
    assert rows(scored_df, *BASE_COLUMNS) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]


def test_job_matches_reference_counts_and_improves_held_out_likelihood(
    spark, corpus_dir, corpus
):
    actual = rows(
        jobs.likelihood_scores(spark, corpus_dir), *BASE_COLUMNS, "held_out", "score"
    )
    training_docs = [doc for doc in corpus if plain.assign_fold(doc[0], 10)]
    assert_close(
        [row[:5] for row in actual],
        in_order(plain.compute_unigram_scores(corpus, training_docs)),
    )
    assert all(row[5] == (plain.assign_fold(row[0], 10) == 0) for row in actual)
    held_out_words = [
        w
        for i, text in corpus
        if not plain.assign_fold(i, 10)
        for w in plain.words(text)
    ]
    pretrained_model = PieceModel(
        read_piece_scores(f"{os.environ['TOKENIZER_DIR']}/{jobs.PIECE_FILE}")
    )
    baseline_score = pretrained_model.word_log_probs(
        Texts.of(pa.array(held_out_words)).lower()
    ).sum() / math.log(10)
    assert 0 > sum(row[6] for row in actual if row[5]) > 0.85 * baseline_score
