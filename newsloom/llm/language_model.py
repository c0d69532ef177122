"""Document scoring with a subword lattice model and a word unigram baseline.

Both models are trained on the same word count table, which stays in Spark. Words are split on ASCII
whitespace and ASCII-lowercased. Each text ends with an end-of-text token, stored in the table as
the empty word.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    length,
    lit,
    log10,
    log2,
    when,
)

from newsloom.llm.batches import BoundedCache, Texts, Words, annotate, flat_map, owners
from newsloom.llm.expressions import text_bytes
from newsloom.llm.lattice import PieceModel
from newsloom.llm.rows import (
    KEY,
    join_on_row_key,
    with_row_key,
    materialize_lookup,
    store,
)
from newsloom.scratch import estimate_num_tasks

_END_TOKEN = b""
# Longer words are excluded from the lookup sent to tasks, so its row limit also bounds its size.
_MAX_COMMON_BYTES = 32


def _tokens(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the vocabulary index and text index of each token."""
    words = Words(texts.lower())
    vocab, token_ids = words.distinct()
    return (
        pa.concat_arrays([vocab, pa.array([_END_TOKEN], vocab.type)]),
        np.append(token_ids, np.full(len(texts), len(vocab))),
        np.append(owners(words.offsets), np.arange(len(texts))),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each distinct ``word``, as bytes, and its count ``n``.

    Null or empty texts contribute only the end token. Duplicate rows are counted each time.
    """

    def count_batch(texts: Texts) -> dict:
        vocab, token_ids, _ = _tokens(texts)
        return {"word": vocab, "n": np.bincount(token_ids)}

    partial_counts = flat_map(
        docs, count_batch, [text_bytes()], "word BINARY, n BIGINT"
    )
    return store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _expected_piece_counts(words: DataFrame, model: PieceModel) -> np.ndarray:
    def count_batch(batch_words: Texts, counts: pa.Array) -> dict:
        piece_counts = model.expected_uses(batch_words, counts.to_numpy())
        return {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts > 0],
        }

    partial_counts = flat_map(
        words, count_batch, ["word", "n"], "piece INT, uses DOUBLE"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )


def adapt_piece_model(
    pretrained: PieceModel,
    counts: DataFrame,
    steps: int = 2,
    prior_draws: float = 10_000.0,
) -> PieceModel:
    """Fit piece scores to a corpus using expectation maximisation (EM) over its word counts.

    ``counts`` is the output of `count_tokens`. The vocabulary is fixed. The pretrained scores
    initialize EM and act as a prior worth ``prior_draws`` pseudo-counts; they are returned
    unchanged for zero steps or an empty corpus. Each step collects one value per piece to the
    driver.
    """
    n_texts = counts.filter(col("word") == _END_TOKEN).agg(F.sum("n")).first()[0] or 0
    words = counts.filter(col("word") != _END_TOKEN).repartition(
        estimate_num_tasks(store(counts))
    )
    model = pretrained
    for _ in range(steps):
        model = pretrained.reweighted(
            _expected_piece_counts(words, model), n_texts, prior_draws
        )
    return model


def lattice_score(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``score``, the log10 probability of the words and end token over all segmentations.

    Pieces never span words, so a text's lattice is the concatenation of its word lattices. Null or
    empty texts are scored on the end token only. Long texts and words are not truncated and cannot
    underflow. Duplicate rows get identical scores. An existing ``score`` column is overwritten.
    """
    log_prob_cache = BoundedCache(
        lambda words: pa.array(model.word_log_probs(Texts.of(words)))
    )

    def score_batch(texts: Texts) -> dict:
        words = Words(texts.lower())
        vocab, token_ids = words.distinct()
        word_log_probs = log_prob_cache(vocab).to_numpy()[token_ids]
        text_log_probs = (
            np.bincount(owners(words.offsets), word_log_probs, len(texts))
            + model.log_probs[-1]
        )
        return {"score": text_log_probs / math.log(10)}

    return annotate(docs, score_batch, [text_bytes()], "score DOUBLE")


def _common_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent short words, using a histogram cutoff."""
    short_words = counts.filter(length("word") <= _MAX_COMMON_BYTES)
    bucket_col = floor(4 * log2("n")).alias("level")
    min_bucket, running_total = math.inf, 0
    for bucket, size in sorted(
        short_words.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (running_total := running_total + size) <= max_words:
            min_bucket = bucket
    return short_words.filter(bucket_col >= min_bucket).toArrow()


def _token_counts(
    docs: DataFrame, common_counts: pa.Table, smoothing: float
) -> DataFrame:
    """For each document, emit a summary row for common tokens and a row per distinct rare token."""

    def count_batch(texts: Texts, *key_arrays: pa.Array) -> dict:
        vocab, token_ids, text_idx = _tokens(texts)
        counts = (
            common_counts["n"]
            .take(pc.index_in(vocab, common_counts["word"]))
            .fill_null(0)
            .to_numpy()
        )
        is_common = (counts > 0)[token_ids]
        log_counts = np.log10(counts + smoothing)[token_ids[is_common]]
        rare_keys, rare_counts = np.unique(
            text_idx[~is_common] << 32 | token_ids[~is_common], return_counts=True
        )
        row_text_idx = np.append(np.arange(len(texts)), rare_keys >> 32)
        n_texts = len(texts)
        return {
            "word": pa.concat_arrays(
                [pa.nulls(n_texts, vocab.type), vocab.take(rare_keys % 2**32)]
            ),
            "times": np.append(
                np.bincount(text_idx[is_common], minlength=n_texts), rare_counts
            ),
            "log_counts": np.bincount(
                text_idx[is_common], log_counts, len(row_text_idx)
            ),
        } | {name: array.take(row_text_idx) for name, array in zip(KEY, key_arrays)}

    schema = (
        "_row_id BIGINT, _row_hash BIGINT, word BINARY, times BIGINT, log_counts DOUBLE"
    )
    return flat_map(with_row_key(docs), count_batch, [text_bytes(), *KEY], schema)


def unigram_score(
    docs: DataFrame,
    counts: DataFrame,
    smoothing: float = 0.1,
    common_words: int = 100_000,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability ``base_score``.

    Given N training tokens and a vocabulary of size V, a token with count c has probability
    ``(c + smoothing) / (N + smoothing * (V + 1))``. Up to ``common_words`` frequent words are
    looked up map-side, which avoids hot keys in the join that handles the rest. The value of
    ``common_words`` does not affect the result.

    Null or empty texts contain only the end token, and long texts are not truncated. If ``counts``
    is empty, every token is out of vocabulary and scores 0. Duplicate rows get identical results.
    Existing output columns are overwritten.
    """
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    log_total = math.log10(train_tokens + smoothing * (vocab_size + 1))
    tokens = _token_counts(docs, _common_words(counts, common_words), smoothing)
    is_summary = col("word").isNull()
    term_freq = col("times")
    train_count = coalesce("n", lit(0))
    # Salt summary rows with their row key to avoid skew. The salt contains a space, so it never
    # matches a word.
    join_key = coalesce("word", concat_ws(" ", *KEY).cast("binary"))
    vocab_lookup = materialize_lookup(counts).withColumnRenamed("word", "known")

    def sum_per_input_row(value: Column) -> Column:
        return F.sum(value) / count_if(is_summary)

    log_counts = when(is_summary, col("log_counts")).otherwise(
        term_freq * log10(train_count + smoothing)
    )
    scores = (
        tokens.join(vocab_lookup, join_key == col("known"), "left")
        .groupBy(*KEY)
        .agg(
            sum_per_input_row(term_freq).cast("bigint").alias("n_tokens"),
            sum_per_input_row(when(is_summary | (train_count > 0), term_freq))
            .cast("bigint")
            .alias("n_known"),
            sum_per_input_row(log_counts - term_freq * log_total).alias("base_score"),
        )
    )
    return join_on_row_key(docs, scores).withColumn(
        "train_tokens", lit(train_tokens).cast("bigint")
    )
