"""Jobs that measure the coverage of each keyword over time."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import coverage, sketches
from newsloom.plans import inputs
from newsloom.sources.tables import read_noun_docs, read_table
from newsloom.sources.versions import resolve_output_path, publish_table


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's articles and publishers per day and over the trailing week."""
    return coverage.daily_coverage(read_table(spark, data_dir, "noun_docs"))


def coverage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in each keyword's coverage and identify the term driving each spike."""
    return coverage.coverage_spikes(read_table(spark, data_dir, "noun_docs"))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per keyword by week-over-week growth."""
    return coverage.trending_terms(read_table(spark, data_dir, "noun_docs"))


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most distinctive terms per keyword, relative to the other keywords."""
    return coverage.distinctive_terms(read_table(spark, data_dir, "noun_docs"))


def publisher_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's share of coverage per keyword, by directory ID."""
    articles = read_table(spark, data_dir, "articles")
    return coverage.publisher_share(articles, inputs.directory(spark, data_dir))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between monitored keywords by their shared links."""
    return coverage.keyword_overlap(read_table(spark, data_dir, "articles"))


def approx_distinct_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct articles per keyword and month, with all totals, from stored sketches."""
    link_sketches = sketches.link_sketches(read_table(spark, data_dir, "articles"))
    stored_df = publish_table(
        link_sketches, resolve_output_path(spark, out_dir, "link_sketches")
    )
    estimates = sketches.estimate_links(stored_df)
    return publish_table(
        estimates, resolve_output_path(spark, out_dir, "distinct_links")
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequent terms across the archive without counting every term."""
    return sketches.find_frequent_terms(read_noun_docs(spark, data_dir))


def approx_article_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of article age at first crawl, to tune each keyword's crawl rate."""
    return sketches.article_age_quantiles(read_table(spark, data_dir, "noun_docs"))
