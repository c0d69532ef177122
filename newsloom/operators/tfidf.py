"""TF-IDF with one model per group, all fitted in the same job.

MLlib fits a single model per DataFrame and holds its vocabulary in one process. Here the vocabulary
is a table keyed by group and term, so there is no limit on the number of groups or terms.
A document has about five terms per token, so small groups are weighted in the task that receives
their tokens, and only the terms of large groups are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    exists,
    explode,
    greatest,
    lit,
    log,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    when,
)

from newsloom import settings
from newsloom.functions.terms import tfidf_tokens, word_ngrams
from newsloom.operators.groups import (
    IS_LOOKUP,
    map_groups,
    map_groups_with_lookup,
    split_by_load,
    union_with_lookup,
)
from newsloom.operators.kernels import (
    TermWeights,
    find_terms,
    compute_normalized_weights,
)
from newsloom.scratch import broadcast_if_small, materialize, rebalance

# Token limit for a small group, per vector in a tile (about a million tokens in total by default).
# Each document counts as at least _MIN_TOKENS, so the same limit also bounds the document count.
_TOKENS_PER_TILE_ROW = 128
_MIN_TOKENS = 32

# Terms of up to this many tokens can be frequent without being specific to any one story.
DEDICATED_SHARD_TERM_LENGTH = 2
_DEDICATED_TERMS_PER_TILE = 32


@dataclass(frozen=True)
class TermRule:
    """Selects n-grams of ``shortest`` to ``longest`` tokens in at least ``min_df`` documents."""

    min_df: int = 5
    shortest: int = 1
    longest: int = 5

    def __post_init__(self):
        if not 1 <= self.shortest <= self.longest:
            raise ValueError("Term lengths must satisfy 1 <= shortest <= longest.")

    def weigh(self, group: pa.Table) -> TermWeights:
        return TermWeights(group["tokens"], self.min_df, self.shortest, self.longest)

    def weigh_by(self, group: pa.Table, vocabulary: pa.Table) -> tuple[np.ndarray, ...]:
        """Return TF-IDF entries as parallel arrays: (document index, vocabulary index, weight)."""
        doc, term = find_terms(
            group["tokens"], vocabulary["term"], self.shortest, self.longest
        )
        return compute_normalized_weights(doc, term, vocabulary["idf"].to_numpy())


STORY_TERMS = TermRule()
SINGLE_WORDS = TermRule(longest=1)


def smooth_idf(n_docs: Column, doc_freq: Column) -> Column:
    """Compute smoothed inverse document frequency; a term in every document still has weight 1."""
    return log((n_docs + 1) / (doc_freq + 1)) + 1


def _has_noun() -> Column:
    return exists("nouns", lambda noun: noun.isNotNull())


def drop_empty_nouns(articles: DataFrame) -> DataFrame:
    """Keep articles with at least one noun. Only these count as documents for IDF."""
    return articles.filter(_has_noun())


def tokenize(articles: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Select ``keep_cols`` and each document's ``tokens``, dropping articles with no nouns."""
    # A filter would be pushed down below noun extraction, causing the extraction to run twice.
    tokens = explode(when(_has_noun(), array(tfidf_tokens("nouns"))))
    return articles.select(*keep_cols, tokens.alias("tokens"))


def document_key(tokens: DataFrame) -> list[str]:
    """Return the document key columns: every column except ``tokens``."""
    return [name for name in tokens.columns if name != "tokens"]


def token_load() -> Column:
    """Return a document's contribution to its group's size, in tokens."""
    return greatest(size("tokens"), lit(_MIN_TOKENS))


def dedicated_shard_threshold(tile_size: int) -> int:
    """Return the ``doc_freq`` above which a short term gets a dedicated similarity join shard.

    Otherwise, common words that happen to co-occur in one document would skew its shard.
    """
    return max(tile_size // _DEDICATED_TERMS_PER_TILE, _DEDICATED_TERMS_PER_TILE)


def split_documents(
    tokens: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split documents into groups that fit one tile and larger groups (None if there are none).

    Without grouping columns, the whole archive is a single group and is always treated as large.
    """
    tokens = materialize(tokens)
    if not by:
        return tokens.limit(0), tokens
    limit = settings.tile_size(tokens.sparkSession) * _TOKENS_PER_TILE_ROW
    return split_by_load(tokens, by, token_load(), limit)


def split_with_vocabulary(
    tokens: DataFrame, vocabulary: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """Split groups by whether their documents and vocabulary fit in one task.

    Small groups are returned in the `union_with_lookup` format. Large groups are returned as a
    ``(documents, terms)`` pair, or None if there are none.
    """
    combined = union_with_lookup(tokens, vocabulary)
    if not by:
        return combined.limit(0), (tokens, vocabulary)
    is_term = col(IS_LOOKUP)
    limit = settings.tile_size(combined.sparkSession) * _TOKENS_PER_TILE_ROW
    load = when(is_term, 1).otherwise(token_load())
    small, large = split_by_load(combined.dropna(subset=list(by)), by, load, limit)
    if large is None:
        return small, None
    documents = large.filter(~is_term)
    terms = large.filter(is_term)
    return small, (documents.select(*tokens.columns), terms.select(*vocabulary.columns))


def aggregate_doc_frequencies(
    tokens: DataFrame, by: Sequence[str], rule: TermRule
) -> DataFrame:
    """Compute `fit_vocabulary` with a distributed aggregation, for groups of any size.

    If a ``copies`` column is present, each row counts as that many documents.
    """
    tokens = materialize(tokens)
    copies = col("copies") if "copies" in tokens.columns else lit(1)
    group_sizes = tokens.groupBy(*by).agg(F.sum(copies).alias("n_docs"))
    terms = array_distinct(word_ngrams(col("tokens"), rule.shortest, rule.longest))
    is_common = col("doc_freq") > dedicated_shard_threshold(
        settings.tile_size(tokens.sparkSession)
    )
    needs_dedicated_shard = is_common & (
        size(split("term", " ")) <= DEDICATED_SHARD_TERM_LENGTH
    )
    vocabulary = (
        rebalance(tokens)
        .withColumns({"hub": F.hash("tokens"), "copies": copies})
        .select(*by, "copies", "hub", explode(terms).alias("term"))
        .groupBy(*by, "term")
        .agg(F.sum("copies").alias("doc_freq"), F.min("hub").alias("hub"))
        .filter(col("doc_freq") >= rule.min_df)
        .withColumn("hub", when(~needs_dedicated_shard, col("hub")))
    )
    if by:
        vocabulary = vocabulary.join(broadcast_if_small(group_sizes), list(by))
    else:
        vocabulary = vocabulary.withColumn("n_docs", group_sizes.scalar())
    return vocabulary.withColumn("idf", smooth_idf(col("n_docs"), col("doc_freq")))


def fit_vocabulary(
    tokens: DataFrame, by: Sequence[str], rule: TermRule = STORY_TERMS
) -> DataFrame:
    """Return each group's terms with ``doc_freq``, ``n_docs``, ``idf`` and ``hub``.

    In a large group, ``hub`` is the minimum hash of the documents containing the term. Co-occurring
    terms usually share it, which lets the similarity join colocate them in one shard.
    Common short terms in large groups have a null ``hub``; see `dedicated_shard_threshold`.
    """

    def fit_group(group: pa.Table) -> Iterator[dict]:
        fitted = rule.weigh(group)
        constants = {"n_docs": np.int64(len(group)), "hub": np.int32(0)}
        columns = {
            name: np.full(len(fitted.idf), value) for name, value in constants.items()
        }
        yield {
            "term": fitted.names(),
            "doc_freq": fitted.doc_freq,
            "idf": fitted.idf,
            **columns,
        }

    small, large = split_documents(tokens, by)
    schema = "term STRING, doc_freq BIGINT, n_docs BIGINT, idf DOUBLE, hub INT"
    vocabulary = map_groups(small.select(*by, "tokens"), by, fit_group, schema)
    return (
        vocabulary
        if large is None
        else vocabulary.unionByName(aggregate_doc_frequencies(large, by, rule))
    )


def count_terms(
    tokens: DataFrame,
    vocabulary: DataFrame,
    by: Sequence[str],
    term_cols: Sequence[str],
    rule: TermRule = STORY_TERMS,
) -> DataFrame:
    """Count ``occurrences``, returning one row per document and vocabulary term it contains.

    Terms are represented by the vocabulary columns ``term_cols``. The result is partitioned by
    document, so downstream per-document operations need no further shuffle.
    """
    key = document_key(tokens)
    start = col("_before") + 1
    length = col("_length")
    return (
        rebalance(tokens)
        .select("*", posexplode("tokens").alias("_before", "_token"))
        .withColumn("_length", explode(sequence(lit(rule.shortest), lit(rule.longest))))
        .filter(col("_before") + length <= size("tokens"))
        .select(*key, array_join(F.slice("tokens", start, length), " ").alias("term"))
        .join(broadcast_if_small(vocabulary, otherwise="shuffle_hash"), [*by, "term"])
        .select(*key, *term_cols)
        .repartition(*key)
        .groupBy(*key, *term_cols)
        .agg(count("*").alias("occurrences"))
    )


def _tfidf_by_join(
    tokens: DataFrame, vocabulary: DataFrame, by: Sequence[str], rule: TermRule
) -> DataFrame:
    key = document_key(tokens)
    raw_weight = col("occurrences") * col("idf")
    norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(*key)))
    counts = count_terms(
        tokens, vocabulary.select(*by, "term", "idf"), by, ["term", "idf"], rule
    )
    return counts.select(*key, "term", (raw_weight / norm).alias("weight"))


def tfidf(
    tokens: DataFrame,
    vocabulary: DataFrame,
    by: Sequence[str],
    rule: TermRule = STORY_TERMS,
) -> DataFrame:
    """Return L2-normalized TF-IDF vectors in long format: document key, ``term`` and ``weight``.

    The vocabulary may be fitted on other documents; out-of-vocabulary terms are ignored.
    """

    def compute_weights(group: pa.Table, group_vocab: pa.Table) -> Iterator[dict]:
        doc, term, weight = rule.weigh_by(group, group_vocab)
        yield {"row": doc, "term": group_vocab["term"].take(term), "weight": weight}

    key = document_key(tokens)
    small, large = split_with_vocabulary(
        tokens, vocabulary.select(*by, "term", "idf"), by
    )
    keep_cols = [name for name in key if name not in by]
    weights = map_groups_with_lookup(
        small, by, compute_weights, "term STRING, weight DOUBLE", keep_cols
    )
    if large is not None:
        weights = weights.unionByName(_tfidf_by_join(*large, by, rule))
    return weights.select(*key, "term", "weight")


def fit_tfidf(
    tokens: DataFrame, by: Sequence[str], rule: TermRule = STORY_TERMS
) -> DataFrame:
    """Fit a vocabulary on each group and compute `tfidf` for that group's documents."""

    def compute_weights(group: pa.Table) -> Iterator[dict]:
        fitted = rule.weigh(group)
        yield {
            "row": fitted.doc,
            "term": fitted.names().take(fitted.term),
            "weight": fitted.weight,
        }

    small, large = split_documents(tokens, by)
    keep_cols = [name for name in document_key(tokens) if name not in by]
    weights = map_groups(
        small, by, compute_weights, "term STRING, weight DOUBLE", keep_cols
    )
    if large is None:
        return weights
    large = materialize(large)
    return weights.unionByName(
        _tfidf_by_join(large, aggregate_doc_frequencies(large, by, rule), by, rule)
    )
