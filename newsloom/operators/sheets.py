"""Build search specs and request plans from job sheets and monitor settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    split,
    when,
    zeroifnull,
)

from newsloom.functions.checks import failed_checks
from newsloom.functions.dates import parse_typed_date
from newsloom.functions.text import digits_only
from newsloom.functions.urls import query_string, with_query
from newsloom.operators.extraction import PORTAL, Selectors, has_result_list
from newsloom.scratch import broadcast_if_small

SEARCH_URL = "https://search.example.com/search"
PAGE_SIZE = 10

# Offsets beyond this page would overflow a 32-bit integer.
MAX_PAGES = (2**31 - 1) // PAGE_SIZE + 1
_PAGES_PER_CHUNK = 10_000

# The portal's sort modes and its "search options" parameter, formatted with start and end dates.
BY_RELEVANCE, NEWEST_FIRST, OLDEST_FIRST = 0, 1, 2
SEARCH_OPTIONS = "so:r,p:from%sto%s,a:"

# Used when a monitor has no keywords configured.
DEFAULT_MONITOR_KEYWORDS = "IBM"


def _flag_active_rows(keyword_rows: DataFrame) -> DataFrame:
    first_blank = (
        keyword_rows.filter(col("keyword").isNull())
        .groupBy("job_id")
        .agg(F.min("row_no").alias("first_blank"))
    )
    is_active = col("first_blank").isNull() | (col("row_no") < col("first_blank"))
    joined = keyword_rows.join(broadcast_if_small(first_blank), "job_id", "left")
    return joined.withColumn("live", is_active).drop("first_blank")


def specs_until_blank(keyword_rows: DataFrame) -> DataFrame:
    """Return the rows of each sheet that precede its first null keyword."""
    return _flag_active_rows(keyword_rows).filter("live").drop("live")


def _active_rows_with_options(
    job_options: DataFrame, keyword_rows: DataFrame
) -> DataFrame:
    """Join active rows to their job options and build term arrays, leaving dates unparsed."""
    return (
        specs_until_blank(keyword_rows)
        .join(job_options.fillna(0, ["max_pages", "sort_mode"]), "job_id")
        .select(
            *("spec_id", "job_id", "run_ts", "keyword"),
            array_compact(array("keyword", "include2")).alias("include_terms"),
            array_compact(array("exclude1", "exclude2")).alias("exclude_terms"),
            *("start_date", "end_date", "max_pages", "sort_mode"),
        )
    )


def search_specs(job_options: DataFrame, keyword_rows: DataFrame) -> DataFrame:
    """Build one typed search spec per active row. Unparseable dates become null (unbounded)."""
    dates = {name: parse_typed_date(name) for name in ("start_date", "end_date")}
    return _active_rows_with_options(job_options, keyword_rows).withColumns(dates)


def result_limit() -> Column:
    """Return the maximum number of results allowed by a search's ``max_pages``."""
    return greatest(col("max_pages").cast("bigint") * PAGE_SIZE, lit(0))


def split_plannable(
    job_options: DataFrame, page_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split sheets into those within the per-search ``page_limit`` and those exceeding it."""
    exceeds_limit = zeroifnull("max_pages") > min(page_limit, MAX_PAGES)
    return job_options.filter(~exceeds_limit), job_options.filter(exceeds_limit)


def page_offsets(specs: DataFrame) -> DataFrame:
    """Explode each search into one row per ``page_offset`` (1, 11, 21, ...) within ``max_pages``."""
    chunk_start = col("page_offset")
    stride = PAGE_SIZE * _PAGES_PER_CHUNK
    chunk_starts = when(
        col("max_pages") >= 1, sequence(lit(1), result_limit(), lit(stride))
    )
    offsets = sequence(
        chunk_start, least(chunk_start + stride - 1, result_limit()), lit(PAGE_SIZE)
    )
    return specs.withColumn("page_offset", explode(chunk_starts)).withColumn(
        "page_offset", explode(offsets.cast("array<int>"))
    )


def planned_pages(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Keep archived pages still requested by a search, since sheets may be edited after a run."""
    offset = col("page_offset")
    return (
        pages.join(broadcast_if_small(specs.select("spec_id", "max_pages")), "spec_id")
        .filter((offset % PAGE_SIZE == 1) & (offset <= result_limit()))
        .drop("max_pages")
    )


def request_plan(
    job_options: DataFrame, keyword_rows: DataFrame, base_url: str = SEARCH_URL
) -> DataFrame:
    """Build the URL of every result page requested by the sheets. Dates are sent as entered."""
    start, end = (coalesce(name, lit("")) for name in ("start_date", "end_date"))
    parameters = {
        "where": lit("news"),
        "query": col("query_text"),
        "sort": col("sort_mode"),
        "ds": start,
        "de": end,
        "nso": format_string(SEARCH_OPTIONS, digits_only(start), digits_only(end)),
        "start": col("page_offset"),
    }
    active_rows = _active_rows_with_options(job_options, keyword_rows).withColumn(
        "query_text", query_string("include_terms", "exclude_terms")
    )
    url = with_query(base_url, parameters).alias("url")
    return page_offsets(active_rows).select(
        "spec_id", "page_offset", "keyword", "query_text", url
    )


def missing_requests(
    plan: DataFrame, pages: DataFrame, selectors: Selectors = PORTAL
) -> DataFrame:
    """Return planned requests that have no archived page containing a result list."""
    request_key = ["spec_id", "page_offset"]
    attempts = (
        pages.withColumn("answered", has_result_list("html", selectors))
        .groupBy(*request_key)
        .agg(
            count_distinct("fetch_id").alias("n_attempts"),
            F.max("crawled_at").alias("last_attempt"),
            bool_or("answered").alias("answered"),
        )
    )
    return (
        plan.join(attempts, request_key, "left")
        .fillna({"answered": False, "n_attempts": 0})
        .filter(~col("answered"))
        .select(*request_key, "url", "n_attempts", "last_attempt")
    )


def sheet_problems(job_options: DataFrame, keyword_rows: DataFrame) -> DataFrame:
    """Return one row per job and validation error that would fail it or silently drop searches."""
    row_counts = (
        _flag_active_rows(keyword_rows)
        .filter(col("keyword").isNotNull())
        .groupBy("job_id")
        .agg(
            count("*").alias("n_filled"),
            count_if("live").alias("n_live"),
            count_distinct(when(col("live"), col("keyword"))).alias("n_keywords"),
        )
    )
    start = parse_typed_date("start_date")
    end = parse_typed_date("end_date")
    max_pages = col("max_pages")
    sort_mode = col("sort_mode")
    problems = failed_checks(
        bad_start_date=start.isNull(),
        bad_end_date=end.isNull(),
        reversed_range=start > end,
        bad_max_pages=max_pages.isNull() | (max_pages < 1),
        bad_sort_mode=sort_mode.isNull()
        | ~sort_mode.isin(BY_RELEVANCE, NEWEST_FIRST, OLDEST_FIRST),
        no_searches=zeroifnull("n_live") == 0,
        ignored_rows=col("n_live") < col("n_filled"),
        repeated_keyword=col("n_keywords") < col("n_live"),
    )
    jobs_with_counts = job_options.join(row_counts, "job_id", "left")
    return jobs_with_counts.select("job_id", explode(problems).alias("problem"))


def keyword_list_specs(monitor_settings: DataFrame) -> DataFrame:
    """Build one search per comma-separated monitor keyword, preserving order and whitespace."""
    settings = monitor_settings.fillna(
        {"keywords": DEFAULT_MONITOR_KEYWORDS, "sort_mode": str(BY_RELEVANCE)}
    )
    keywords = posexplode(split("keywords", ",")).alias("keyword_pos", "keyword")
    return settings.select("monitor_id", keywords, "sort_mode")


def monitor_request_plan(
    monitor_settings: DataFrame, base_url: str = SEARCH_URL
) -> DataFrame:
    """Build the URL of the first result page for each monitored keyword."""
    parameters = {
        "where": lit("news"),
        "query": col("keyword"),
        "sort": col("sort_mode"),
    }
    url = with_query(base_url, parameters).alias("url")
    return keyword_list_specs(monitor_settings).select(
        "monitor_id", "keyword_pos", "keyword", url
    )
