"""Evaluate noun extraction accuracy on words with an unambiguous ground truth.

A word is *scored* if it splits in exactly one way into one or two true nouns and at most one
particle or ending. An extraction is correct if it yields exactly those nouns. Words are weighted
by frequency.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    first,
    inline,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    size,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from newsloom.operators.nouns import hangul_runs, get_lexicon_words
from newsloom.scratch import broadcast_if_small, materialize


def _unambiguous_splits(
    words: DataFrame, nouns: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Return each scored ``word`` with its ``true_nouns`` and whether they are all ``listed``."""
    max_noun_length, max_suffix_length = (
        df.select(F.max(length("word"))).first()[0] or 1 for df in (nouns, suffixes)
    )
    length_limit = least(length("word"), lit(max_suffix_length))
    suffixed = (
        words.withColumn("length", explode(sequence(lit(1), length_limit)))
        .withColumn("suffix", right("word", "length"))
        .join(broadcast_if_small(suffixes).toDF("suffix"), "suffix")
        .select("word", left("word", length("word") - col("length")).alias("stem"))
    )
    stems = suffixed.filter("stem != ''").union(words.select("word", "word"))
    split_points = sequence(lit(1), least(length("stem"), lit(max_noun_length)))
    known_nouns = broadcast_if_small(nouns)
    return (
        stems.withColumn("cut", explode(split_points))
        .withColumns(
            {"head": left("stem", "cut"), "tail": substr("stem", col("cut") + 1)}
        )
        .join(known_nouns.toDF("head", "head_listed"), "head")
        .join(known_nouns.toDF("tail", "tail_listed"), "tail", "left")
        .filter("tail = '' OR tail_listed IS NOT NULL")
        .groupBy("word")
        .agg(
            count("*").alias("n_ways"),
            first(array_remove(array("head", "tail"), "")).alias("true_nouns"),
            first(least("head_listed", "tail_listed")).alias("listed"),
        )
        .filter("n_ways = 1")
    )


def build_ground_truth(
    articles: DataFrame, lexicon: DataFrame, other_nouns: DataFrame
) -> DataFrame:
    """Materialize the expected nouns for the words of deduplicated articles, for `score_nouns`.

    True nouns are those in the lexicon plus the ``word`` values of ``other_nouns``.
    """
    listed = get_lexicon_words(lexicon, "noun").withColumn("listed", lit(True))
    all_nouns = listed.union(
        other_nouns.select("word", lit(False)).filter("word != ''")
    )
    nouns = materialize(all_nouns.groupBy("word").agg(F.max("listed").alias("listed")))
    keyword = when(col("word").startswith(col("keyword")), col("keyword"))
    word_counts = materialize(
        articles.select("keyword", explode(hangul_runs("snippet_raw")).alias("word"))
        .groupBy("word", keyword.alias("keyword"))
        .count()
    )
    words = word_counts.select("word").distinct()
    suffixes = get_lexicon_words(lexicon, "particle", "ending")
    particles = broadcast_if_small(get_lexicon_words(lexicon, "particle")).toDF(
        "particle"
    )
    follows_keyword = substr("word", length("keyword") + 1) == col("particle")
    with_particles = word_counts.join(particles, follows_keyword, "left")
    return materialize(
        with_particles.join(_unambiguous_splits(words, nouns, suffixes), "word", "left")
    )


def score_nouns(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute four accuracy metrics for the ``nouns`` extracted from each distinct ``word``.

    Each ``measure`` has ``n_words``, ``n_right`` and their ratio ``share``, null if it has no words.
    """
    n_true = size("true_nouns")
    is_unlisted = ~col("listed")
    measures = {
        "scored": (n_true > 0, col("true_nouns")),
        "unlisted_noun": (is_unlisted & (n_true == 1), col("true_nouns")),
        "unlisted_in_compound": (is_unlisted & (n_true == 2), col("true_nouns")),
        "keyword_with_particle": (col("particle").isNotNull(), array("keyword")),
    }
    metrics = []
    for name, (applies, expected) in measures.items():
        is_correct = applies & (col("nouns") == expected)
        sums = (
            zeroifnull(F.sum(when(cond, col("count"))))
            for cond in (applies, is_correct)
        )
        metrics.append(struct(lit(name), *sums))
    return (
        ground_truth.join(predictions.select("word", "nouns"), "word", "left")
        .agg(array(*metrics).alias("figures"))
        .select(inline("figures").alias("measure", "n_words", "n_right"))
        .withColumn("share", try_divide("n_right", "n_words"))
    )
