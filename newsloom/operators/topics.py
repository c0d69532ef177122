"""Archive-wide topics from latent Dirichlet allocation, fitted by expectation maximisation.

Uses the smoothed point estimate of Asuncion, Welling, Smyth and Teh (UAI 2009). Each iteration
scans all documents. Topics are stored in a table keyed by term; see `newsloom.operators.centres`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, posexplode

from newsloom.functions.dates import month_of
from newsloom.operators.centres import per_centre_array, leading_terms, seed_centres
from newsloom.operators.tfidf import SINGLE_WORDS, aggregate_doc_frequencies, tokenize
from newsloom.operators.word_blocks import (
    WordBlocks,
    from_matrix,
    sum_by_term,
    to_matrix,
)
from newsloom.scratch import broadcast_if_small, materialize, release

_DOCUMENT_KEY = ["spec_id", "seq"]
_MONTH_KEY = ["keyword", "crawl_month"]

# Dirichlet prior pseudocounts added to the document-topic and topic-word counts, respectively.
_TOPIC_PRIOR, _WORD_PRIOR = 0.05, 0.01
_STEPS_PER_DOCUMENT = 8
_WORD_BATCH_SIZE = 4096


def _word_probabilities(
    blocks: WordBlocks, topics: DataFrame, n_words: int, n_topics: int
) -> DataFrame:
    """Return each block's words with their probability under each topic (``chances``)."""
    (totals,) = topics.select(
        per_centre_array("nvl(sum(weights[{0}]), 0)", n_topics)
    ).first()
    totals = lit([total + n_words * _WORD_PRIOR for total in totals])
    word_probs = per_centre_array(
        f"(weights[{{0}}] + {_WORD_PRIOR}) / totals[{{0}}]", n_topics
    )
    return (
        blocks.words(topics, n_topics)
        .withColumn("totals", totals)
        .select(
            "block", "word", "term", word_probs.cast("array<float>").alias("chances")
        )
    )


def _infer(documents: pa.ListArray, word_probs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return document-topic counts before and after the last iteration, and token scale factors.

    A token's expected count in a topic is its probability under that topic, times the previous
    document-topic count, times its scale factor. Documents of equal length are batched so that
    each iteration takes two matrix products.
    """
    word = documents.flatten().to_numpy()
    lengths = documents.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    scale = np.empty(len(word))
    prev_counts, final_counts = np.empty((2, len(documents), word_probs.shape[1]))
    by_length = np.argsort(lengths, kind="stable")
    for bucket in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        length = lengths[bucket[0]]
        batch_size = max(_WORD_BATCH_SIZE // length, 1)
        for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            positions = starts[rows, None] + np.arange(length)
            probs = word_probs[word[positions]]
            counts = np.ones((len(rows), word_probs.shape[1]))
            for _ in range(_STEPS_PER_DOCUMENT):
                batch_scale = 1 / (probs @ counts[:, :, None])[:, :, 0]
                prev = counts
                counts = counts * (batch_scale[:, None] @ probs)[:, 0] + _TOPIC_PRIOR
            prev_counts[rows], final_counts[rows], scale[positions] = (
                prev,
                counts,
                batch_scale,
            )
    return prev_counts, final_counts, scale


def _expected_counts(documents: pa.ListArray, words: pa.Table) -> Iterator[dict]:
    word_probs = to_matrix(words["chances"]).astype(np.float64)
    counts, _, scale = _infer(documents, word_probs)
    word = documents.flatten().to_numpy().astype(np.int64)
    lengths = documents.value_lengths().to_numpy()
    sums = [
        np.bincount(word, np.repeat(count, lengths) * scale, len(words))
        for count in counts.T
    ]
    yield {
        "term": words["term"],
        "weights": from_matrix(word_probs * np.stack(sums, axis=1)),
    }


def _topic_shares(documents: pa.ListArray, words: pa.Table) -> Iterator[dict]:
    _, counts, _ = _infer(documents, to_matrix(words["chances"]).astype(np.float64))
    shares = counts / counts.sum(axis=1, keepdims=True)
    yield {"row": np.arange(len(documents)), "shares": from_matrix(shares)}


def topic_mixtures(
    documents: DataFrame, n_topics: int = 20, steps: int = 12, top: int = 10
) -> DataFrame:
    """Return each keyword's topic distribution by crawl month, with each topic's ``leading_terms``.

    ``topic_share`` is the topic's mean proportion across the month's ``n_articles`` documents, so
    shares sum to 1 per keyword and month. Documents with no vocabulary word are excluded.
    """
    with_month = documents.withColumn("crawl_month", month_of("crawled_at"))
    tokens = materialize(tokenize(with_month, *_DOCUMENT_KEY, *_MONTH_KEY))
    vocabulary = materialize(aggregate_doc_frequencies(tokens, [], SINGLE_WORDS))
    blocks = WordBlocks(tokens, vocabulary)
    weights = materialize(blocks.weights(_DOCUMENT_KEY))
    topics = materialize(seed_centres(weights, _DOCUMENT_KEY, n_topics))
    n_words = max(vocabulary.count(), 1)
    release(tokens, weights)
    for _ in range(steps):
        word_probs = _word_probabilities(blocks, topics, n_words, n_topics)
        prev_topics = topics
        counts = blocks.map(
            word_probs, _expected_counts, "term STRING, weights ARRAY<DOUBLE>"
        )
        topics = materialize(sum_by_term(counts, n_topics))
        release(prev_topics)
    word_probs = _word_probabilities(blocks, topics, n_words, n_topics)
    return (
        blocks.map(word_probs, _topic_shares, "shares ARRAY<DOUBLE>", _MONTH_KEY)
        .select(*_MONTH_KEY, posexplode("shares").alias("topic_id", "share"))
        .groupBy(*_MONTH_KEY, "topic_id")
        .agg(avg("share").alias("topic_share"), F.count("*").alias("n_articles"))
        .join(
            broadcast_if_small(leading_terms(topics, vocabulary, "topic_id", top)),
            "topic_id",
        )
        .select(*_MONTH_KEY, "topic_id", "topic_share", "n_articles", "leading_terms")
    )
