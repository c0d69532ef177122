"""Shared helpers that derive job inputs from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import extraction, press, sheets
from newsloom.operators.noun_model import NounModel
from newsloom.operators.nouns import AnalyzerFactory
from newsloom.operators.report import NounSource
from newsloom.operators.tfidf import drop_empty_nouns
from newsloom.sources.history_store import HistoryStore
from newsloom.sources.schemas import ARTICLE_KEY, SCHEMAS
from newsloom.sources.tables import has_table, read_repartitioned, read_table
from newsloom.sources.text_index import TextIndex
from newsloom.sources.versions import resolve_output_path, read_published_tables


def job_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the options and keyword rows of all job sheets."""
    return read_table(spark, data_dir, "job_options"), read_table(
        spark, data_dir, "keyword_rows"
    )


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all job sheets into typed search specs."""
    return sheets.search_specs(*job_sheets(spark, data_dir))


def directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ID for each publisher name."""
    return press.press_directory(read_table(spark, data_dir, "directory_pages"))


def result_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the articles from the deduplicated result pages."""
    return extraction.extract_articles(
        read_repartitioned(spark, data_dir, "result_pages")
    )


def delivered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `result_items` without deduplication, for jobs that deduplicate downstream."""
    return extraction.extract_articles_without_dedup(
        read_repartitioned(spark, data_dir, "result_pages")
    )


def parsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated polls of monitored keywords with their parsed items."""
    return extraction.parse_pages(
        read_repartitioned(spark, data_dir, "monitor_pages"), "poll_id"
    )


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``link_history`` input table, or return an empty DataFrame if it is missing."""
    if not has_table(spark, data_dir, "link_history"):
        return spark.createDataFrame([], SCHEMAS["link_history"])
    return read_table(spark, data_dir, "link_history")


def history_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> HistoryStore:
    """Return the history store shared by all jobs on ``out_dir``, seeded from `link_history`."""
    root = resolve_output_path(spark, out_dir, "history")
    return HistoryStore(spark, root, link_history(spark, data_dir))


def saved_noun_model(spark: SparkSession, root: str) -> NounModel:
    """Load the latest noun model published at ``root``."""
    return NounModel(**read_published_tables(spark, root, NounModel._fields))


def noun_source(
    spark: SparkSession,
    data_dir: str,
    analyzer: AnalyzerFactory | None = None,
    use_lexicon: bool = False,
    noun_model: str | None = None,
) -> NounSource:
    """Resolve a report's noun source from at most one option; defaults to rule-based extraction."""
    if sum(map(bool, (analyzer, use_lexicon, noun_model))) > 1:
        raise ValueError("Nouns come from one of an analyzer, the lexicon and a model.")
    if noun_model:
        return saved_noun_model(spark, noun_model)
    return read_table(spark, data_dir, "noun_lexicon") if use_lexicon else analyzer


def documents(spark: SparkSession, data_dir: str, *keep_cols: str) -> DataFrame:
    """Return the key, ``nouns`` and ``keep_cols`` of distinct analysed articles that have nouns."""
    noun_docs = drop_empty_nouns(read_table(spark, data_dir, "noun_docs"))
    return noun_docs.select(*ARTICLE_KEY, "nouns", *keep_cols).dropDuplicates(
        ARTICLE_KEY
    )


def text_index(spark: SparkSession, out_dir: str | None) -> TextIndex:
    """Return the archive's text index, shared by batch and streaming jobs."""
    return TextIndex(spark, resolve_output_path(spark, out_dir, "archive_index"))
