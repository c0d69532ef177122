"""Jobs that run job sheet searches against the stored archive instead of the portal."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.dates import item_pub_date
from newsloom.operators import search
from newsloom.operators.history import split_by_arrival
from newsloom.plans import inputs
from newsloom.sources.schemas import ARTICLE_KEY
from newsloom.sources.tables import has_table, read_articles, read_repartitioned
from newsloom.sources.text_index import TextIndex


def _archive_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_repartitioned(spark, data_dir, "articles"), inputs.searches(
        spark, data_dir
    )


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter fetched articles to those published within their search's date range."""
    articles = read_articles(spark, data_dir)
    specs = inputs.searches(spark, data_dir)
    dated_df = articles.select(
        *ARTICLE_KEY, item_pub_date().alias("pub_date"), "title", "link"
    )
    return search.date_range_filter(dated_df, specs)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles in each search's date range with all required terms and no excluded terms."""
    return search.keyword_search(*_archive_and_searches(spark, data_dir), "link")


def archive_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the archive in two batches and count articles per month and character bigram.

    Articles are split in half by arrival time, and the first batch is searchable while the second
    is indexed. ``n_added`` counts additions from the second batch. Articles that are already
    indexed are skipped.
    """
    index = inputs.text_index(spark, out_dir)
    earlier_df, later_df = split_by_arrival(
        read_repartitioned(spark, data_dir, "articles"), []
    )
    index.add(earlier_df, "earlier")
    index.add(later_df, "later")
    return index.gram_counts("later")


def _current_index(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TextIndex:
    index = inputs.text_index(spark, out_dir)
    if has_table(spark, data_dir, "articles"):
        index.add(read_repartitioned(spark, data_dir, "articles"))
        index.compact()
    return index


def indexed_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `keyword_search` on the stored index, reading only the required postings and articles.

    Any articles in ``data_dir`` are indexed first. To test new job sheets without updating the
    index, pass a directory that contains only the sheets.
    """
    return _current_index(spark, data_dir, out_dir).search(
        inputs.searches(spark, data_dir)
    )


def indexed_top_n(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `search_top_n` on the stored index, updating it first as in `indexed_search`."""
    return _current_index(spark, data_dir, out_dir).first_pages(
        inputs.searches(spark, data_dir)
    )


def indexed_relevance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `relevance_search` on the stored index, reading only articles with a search term."""
    return _current_index(spark, data_dir, out_dir).best_pages(
        inputs.searches(spark, data_dir)
    )


def indexed_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `search_funnel` on the stored index, to tune a job sheet against its keyword matches."""
    return _current_index(spark, data_dir, out_dir).funnel(
        inputs.searches(spark, data_dir)
    )


def search_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's first result pages (ten matches each) in its job sheet's sort order."""
    return search.search_top_n(*_archive_and_searches(spark, data_dir), "link")


def relevance_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's top result pages (ten matches each), ranked by BM25 relevance."""
    return search.relevance_search(
        *_archive_and_searches(spark, data_dir), "title", "link"
    )


def search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles filtered out by each search's terms, exclusions, dates and page limit."""
    return search.search_funnel(*_archive_and_searches(spark, data_dir))
