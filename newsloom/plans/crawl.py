"""Jobs that plan crawl requests, ingest fetched pages and validate the results.

These jobs do not fetch pages. Requests are written to tables for an external fetcher to process.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    octet_length,
    sha2,
    size,
    transform,
)

from newsloom.functions.text import clean_snippet
from newsloom.operators import extraction, quality, report, sheets
from newsloom.operators.extraction import PORTAL, Selectors
from newsloom.operators.sheets import MAX_PAGES, SEARCH_URL
from newsloom.plans import inputs
from newsloom.scratch import materialize
from newsloom.sources.page_archive import IDENTIFYING_FIELDS, LoadLimits, PageArchive
from newsloom.sources.schemas import ARTICLE_KEY
from newsloom.sources.tables import read_repartitioned, read_table
from newsloom.sources.versions import resolve_output_path, publish_table, publish_tables

_log = logging.getLogger(__name__)


def search_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the job sheets into typed search specs, stopping at each sheet's first blank row."""
    return inputs.searches(spark, data_dir)


def job_sheet_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List all job sheet errors that would fail a run or silently drop searches."""
    errors = sheets.sheet_problems(*inputs.job_sheets(spark, data_dir))
    return publish_table(errors, resolve_output_path(spark, out_dir, "sheet_problems"))


def _build_request_plan(
    spark: SparkSession, data_dir: str, base_url: str, most_pages: int
) -> tuple[DataFrame, DataFrame]:
    job_options, keyword_rows = inputs.job_sheets(spark, data_dir)
    valid_sheets, rejected_sheets = sheets.split_plannable(job_options, most_pages)
    return sheets.request_plan(valid_sheets, keyword_rows, base_url), rejected_sheets


def _publish_requests(
    requests: DataFrame, set_aside: DataFrame, root: str
) -> DataFrame:
    if not set_aside.isEmpty():
        _log.warning(
            "Some sheets ask for too many pages; see the table set_aside in %s", root
        )
    return publish_tables({"data": requests, "set_aside": set_aside}, root)["data"]


def request_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = SEARCH_URL,
    most_pages: int = MAX_PAGES,
) -> DataFrame:
    """Expand the job sheets into one request per search and result page.

    Sheets that exceed ``most_pages`` (by default, the page numbering limit) are rejected with a
    warning and published alongside the plan as ``set_aside``.
    """
    plan, rejected_sheets = _build_request_plan(spark, data_dir, base_url, most_pages)
    return _publish_requests(
        plan, rejected_sheets, resolve_output_path(spark, out_dir, "request_plan")
    )


def monitor_request_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = SEARCH_URL,
) -> DataFrame:
    """Expand each monitor's comma-separated keywords into requests for their first pages."""
    plan = sheets.monitor_request_plan(
        read_table(spark, data_dir, "monitor_settings"), base_url
    )
    return publish_table(
        plan, resolve_output_path(spark, out_dir, "monitor_request_plan")
    )


def missing_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = SEARCH_URL,
    most_pages: int = MAX_PAGES,
) -> DataFrame:
    """List planned requests with no usable page in the archive, so a crawl can be resumed.

    Sheets over the page limit are rejected as in `request_plan`.
    """
    plan, rejected_sheets = _build_request_plan(spark, data_dir, base_url, most_pages)
    missing = sheets.missing_requests(
        plan, read_repartitioned(spark, data_dir, "result_pages")
    )
    return _publish_requests(
        missing,
        rejected_sheets,
        resolve_output_path(spark, out_dir, "missing_requests"),
    )


def load_page_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "json",
    limits: LoadLimits = LoadLimits(),
) -> DataFrame:
    """Ingest new JSON, Parquet or HTML files from a fetcher's directory into the typed page table.

    Corrupt records are published alongside the pages. Returns the size and SHA-256 of each new
    page, read back from the archive, for reconciliation against the fetcher's own records.
    """
    archive = PageArchive(spark, resolve_output_path(spark, out_dir, "page_archive"))
    first_load = archive.n_loads()
    archive.load(data_dir, file_format, limits)
    pages = archive.pages(range(first_load, archive.n_loads()))
    return pages.select(
        *IDENTIFYING_FIELDS,
        octet_length("html").cast("bigint").alias("html_bytes"),
        sha2("html", 256).alias("html_sha256"),
    )


def extract_articles(
    spark: SparkSession, data_dir: str, selectors: Selectors = PORTAL
) -> DataFrame:
    """Parse the archived result pages into one raw row per listed article."""
    pages = read_repartitioned(spark, data_dir, "result_pages")
    return extraction.extract_articles(pages, selectors=selectors).select(
        *("fetch_id", "item_pos", "spec_id", "keyword", "page_offset", "crawled_at"),
        *("info_spans", "press_raw", "title", "link", "snippet_raw"),
    )


def extract_field_lists(
    spark: SparkSession, data_dir: str, selectors: Selectors = PORTAL
) -> DataFrame:
    """Extract the page-level field lists of each page, to help debug markup changes."""
    field_lists = extraction.extract_field_lists(
        read_repartitioned(spark, data_dir, "result_pages"), selectors
    )
    summaries = transform("markup", clean_snippet)
    return field_lists.select(
        "fetch_id", "title", "link", "source", "date_label", summaries
    ).toDF("fetch_id", "titles", "links", "sources", "date_labels", "summaries")


def listing_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine pages whose field lists differ in length, along with their HTML."""
    pages = extraction.with_field_lists(
        read_repartitioned(spark, data_dir, "result_pages")
    )
    rejects = report.find_misaligned_pages(pages, "html").dropDuplicates(["fetch_id"])
    return publish_table(
        rejects, resolve_output_path(spark, out_dir, "listing_rejects")
    ).drop("html")


def article_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine articles with a missing field or an unparseable date, listing all failed checks.

    Publishes the full flagged rows and a summary with the checked and flagged row counts.
    """
    articles = read_table(spark, data_dir, "articles")
    flagged = quality.with_problems(articles).filter(size("problems") > 0)
    flagged = materialize(flagged.dropDuplicates(ARTICLE_KEY))
    checked_count = articles.select(count_distinct(*ARTICLE_KEY).alias("n_checked"))
    summary = checked_count.withColumn("n_flagged", flagged.select(count("*")).scalar())
    root = resolve_output_path(spark, out_dir, "article_quarantine")
    published = publish_tables({"flagged": flagged, "summary": summary}, root)[
        "flagged"
    ]
    return published.select(*ARTICLE_KEY, "keyword", "link", "problems")


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily crawl metrics for missing, blocked and late pages and extraction failures."""
    pages = read_repartitioned(spark, data_dir, "result_pages")
    return quality.crawl_health(extraction.parse_pages(pages, "fetch_id"))
