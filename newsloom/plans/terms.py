"""Jobs that compute term statistics for each search."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import counts, term_graph, tfidf
from newsloom.operators.tfidf import STORY_TERMS, TermRule
from newsloom.plans import inputs
from newsloom.sources.schemas import ARTICLE_KEY, SEARCH_KEY
from newsloom.sources.tables import read_noun_docs


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.tokenize(inputs.documents(spark, data_dir), *ARTICLE_KEY)


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count noun occurrences per search and rank the nouns by frequency."""
    frequencies = counts.keyword_frequency(read_noun_docs(spark, data_dir), SEARCH_KEY)
    return counts.frequency_order(frequencies, SEARCH_KEY)


def ngram_vocabulary(
    spark: SparkSession, data_dir: str, terms: TermRule = STORY_TERMS
) -> DataFrame:
    """Fit each search's n-gram vocabulary (one to five words), with document frequencies."""
    vocabulary = tfidf.fit_vocabulary(_tokens(spark, data_dir), SEARCH_KEY, terms)
    return vocabulary.select("spec_id", "term", "doc_freq", "idf")


def tfidf_weights(
    spark: SparkSession, data_dir: str, terms: TermRule = STORY_TERMS
) -> DataFrame:
    """Compute an L2-normalised TF-IDF vector for each article over its search's vocabulary."""
    return tfidf.fit_tfidf(_tokens(spark, data_dir), SEARCH_KEY, terms)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each search's graph of nouns that co-occur in articles, scored relative to chance."""
    return term_graph.term_cooccurrence(inputs.documents(spark, data_dir))


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each search's terms by their centrality in the graph of neighbouring nouns."""
    return term_graph.term_centrality(inputs.documents(spark, data_dir))
