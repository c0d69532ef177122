"""A distributional thesaurus: related words identified by their shared contexts.

A word's context vector weights each neighbouring word by shifted positive pointwise mutual
information, the count-based equivalent of skip-gram embeddings (Levy and Goldberg, NIPS 2014).
The vectors are stored as sparse tables, so nothing has to fit on one machine. A context word that
co-occurs with everything gets zero weight, so it cannot skew the similarity join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom import settings
from newsloom.functions.terms import tfidf_tokens
from newsloom.operators import similarity
from newsloom.operators.components import symmetrize_edges
from newsloom.operators.ordering import first_row, top_n
from newsloom.operators.tfidf import tokenize
from newsloom.operators.vectors import pack_vectors, assign_shard
from newsloom.scratch import broadcast_if_small, materialize

# A context word must reach this co-occurrence count and exceed this lift (observed / expected).
_MIN_COOCCURRENCES = 2
_MIN_LIFT = 5

# A term is underrepresented in a keyword's articles if its count is more than this many standard
# deviations below the expected count.
_MIN_DEVIATIONS = 2


def build_context_vectors(tokens: DataFrame, window_size: int = 2) -> DataFrame:
    """Build one context vector per ``term`` from the words up to ``window_size`` positions away.

    Identical documents are deduplicated so that syndicated text does not inflate the counts.
    """
    context_word = explode(F.slice("tokens", col("at") + 2, window_size)).alias("dst")
    pairs = (
        tokens.select("tokens")
        .distinct()
        .select("tokens", posexplode("tokens").alias("at", "src"))
        .select("src", context_word)
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .count()
    )
    pairs = materialize(pairs)
    is_self_pair = col("src") == col("dst")
    cooccurrences = symmetrize_edges(pairs.filter(~is_self_pair), "count").union(
        pairs.filter(is_self_pair).select(2 * col("count"), "src", "dst")
    )
    totals = materialize(cooccurrences.groupBy("id").agg(F.sum("count").alias("total")))
    grand_total, n_words = totals.select(F.sum("total"), count("*")).first()
    lift = col("count") / col("total") / col("rarity") * lit(grand_total)
    tile_size = settings.tile_size(tokens.sparkSession)
    entries = (
        cooccurrences.filter(col("count") >= _MIN_COOCCURRENCES)
        .join(broadcast_if_small(totals), "id")
        .join(broadcast_if_small(totals).toDF("neighbor", "rarity"), "neighbor")
        .filter(lift > _MIN_LIFT)
        .select(
            col("id").alias("term"),
            "rarity",
            xxhash64("neighbor").alias("term_id"),
            assign_shard(F.hash("neighbor"), lit(n_words), tile_size).alias("shard"),
            (log(lift) - math.log(_MIN_LIFT)).alias("weight"),
        )
        .filter(col("weight") > 0)
    )
    return pack_vectors(entries, ["term"]).withColumn("id", xxhash64("term"))


def _seed_terms(keyword_rows: DataFrame) -> DataFrame:
    """Extract seed terms from each keyword's sheet rows, marking exclude-only ones ``unwanted``."""
    cells = posexplode(array("keyword", "include2", "exclude1", "exclude2")).alias(
        "at", "cell"
    )
    return (
        keyword_rows.filter(col("keyword").isNotNull())
        .select("keyword", cells)
        .withColumn("like_term", explode(tfidf_tokens(array("cell"))))
        .groupBy("keyword", "like_term")
        .agg((F.min("at") >= 2).alias("unwanted"))
        .withColumn("id", xxhash64("like_term"))
    )


def _with_coverage(suggestions: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add the observed and expected number of the keyword's articles that contain the term."""
    doc_counts = materialize(
        tokens.select("keyword", explode(array_distinct("tokens")).alias("term"))
        .join(broadcast_if_small(suggestions), "term", "left_semi")
        .groupBy("keyword", "term")
        .count()
    )
    term_totals = doc_counts.groupBy("term").agg(F.sum("count").alias("n_term"))
    keyword_totals = tokens.groupBy("keyword").agg(count("*").alias("n_keyword"))
    n_docs = tokens.select(count("*")).scalar()
    return (
        suggestions.join(doc_counts, ["keyword", "term"], "left")
        .join(broadcast_if_small(term_totals), "term")
        .join(broadcast_if_small(keyword_totals), "keyword", "left")
        .withColumn("observed", zeroifnull("count"))
        .withColumn("expected", col("n_keyword") / n_docs * col("n_term"))
    )


def related_terms(
    documents: DataFrame,
    keyword_rows: DataFrame,
    top: int = 10,
    min_similarity: float = 0.05,
) -> DataFrame:
    """Suggest terms similar to the seed terms (``like_term``) in each keyword's sheet rows.

    Each seed contributes its ``top`` nearest neighbours, and each keyword keeps the ``top`` best
    new terms. ``coverage_lift`` is the fraction of the keyword's articles containing the term,
    divided by the same fraction for the archive. ``suggestion`` is "exclude" if the term resembles
    an excluded word or is underrepresented in the keyword's articles, which indicates similar but
    unrelated news, and "include" otherwise. A keyword with no suggestions gets one row of nulls.
    """
    tokens = materialize(tokenize(documents, "keyword"))
    vectors = materialize(build_context_vectors(tokens))
    seeds = materialize(_seed_terms(keyword_rows))
    probes = vectors.join(seeds, "id", "left_semi")
    neighbors = similarity.nearest_in_blocks(
        probes, vectors, min_similarity, top + 1
    ).join(vectors.select(col("id").alias("other_id"), "term"), "other_id")
    existing = seeds.select("keyword", col("like_term").alias("term"))
    candidates = seeds.join(broadcast_if_small(neighbors), "id").join(
        existing, existing.columns, "left_anti"
    )
    candidates = first_row(
        candidates, ["keyword", "term"], similarity.best_first("like_term")
    )
    top_terms = materialize(
        top_n(candidates, ["keyword"], similarity.best_first("term"), top, "term_rank")
    )
    observed = col("observed")
    expected = col("expected")
    should_exclude = col("unwanted") | (
        observed < expected - _MIN_DEVIATIONS * sqrt(expected)
    )
    suggestions = _with_coverage(top_terms, tokens).select(
        "keyword",
        col("term_rank").cast("int"),
        *("term", "like_term", "similarity"),
        (observed / expected).alias("coverage_lift"),
        when(should_exclude, "exclude").otherwise("include").alias("suggestion"),
    )
    return (
        keyword_rows.select("keyword")
        .dropna()
        .distinct()
        .join(suggestions, "keyword", "left")
    )
