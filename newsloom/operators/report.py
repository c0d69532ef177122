"""Build per-search reports from extracted items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
)

from newsloom.functions import naming
from newsloom.functions.dates import (
    DateRule,
    compact_date,
    item_pub_date,
    pub_date_calendar,
    pub_date_elapsed,
)
from newsloom.functions.text import clean_snippet
from newsloom.operators.clustering import (
    LOOSE,
    NOISE,
    ClusteringConfig,
    cluster_documents,
)
from newsloom.operators.noun_model import NounModel, model_nouns
from newsloom.operators.nouns import (
    AnalyzerFactory,
    analyzer_nouns,
    extract_nouns,
    lexicon_nouns,
)
from newsloom.operators.ordering import number_rows
from newsloom.operators.press import press_lookup
from newsloom.operators.search import SOURCE_KEY
from newsloom.scratch import broadcast_if_small, materialize

CRAWL_ORDER = ["page_offset", "fetch_id", "item_pos"]

# An analyzer, a lexicon table like ``noun_lexicon``, a model, or None for rule-based extraction.
NounSource = AnalyzerFactory | DataFrame | NounModel | None

PLAIN_COLUMNS = (
    "crawl_date keyword pub_date press_name title link snippet page_offset".split()
)
CLUSTERED_COLUMNS = (
    "crawl_date pub_date keyword press_id press_name cluster_id "
    "title link snippet page_offset nouns"
).split()

# Maps length columns to the page-level array columns that must have equal lengths.
_LIST_LENGTHS = {
    "n_titles": "title",
    "n_sources": "source",
    "n_dates": "date_label",
    "n_summaries": "markup",
}


def reindex(items: DataFrame, output_col: str, start: int = 0) -> DataFrame:
    """Number each search's items in crawl order."""
    return number_rows(items, ["spec_id"], start, **{output_col: CRAWL_ORDER})


def with_report_position(
    articles: DataFrame, tiebreakers: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add ``report_pos`` by descending cluster ID and date, then by publisher. Noise sorts last."""
    order = [
        desc("cluster_id"),
        desc_nulls_last("pub_date"),
        asc_nulls_last("press_name"),
    ]
    return number_rows(articles, ["spec_id"], report_pos=[*order, *tiebreakers])


def with_run_metadata(searches: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``report_name``, derived from ``run_ts`` and ``keyword``."""
    return searches.withColumns(
        {
            "run_id": naming.run_id("run_ts"),
            "report_name": naming.report_name("run_ts", "keyword"),
        }
    )


def clean_items(items: DataFrame, date_rule: DateRule = pub_date_elapsed) -> DataFrame:
    """Add ``pub_date`` and the cleaned ``snippet``. Supports streaming DataFrames."""
    return items.withColumns(
        {"pub_date": item_pub_date(date_rule), "snippet": clean_snippet("snippet_raw")}
    )


def _crawl_order(items: DataFrame) -> list[str]:
    return ["seq"] if "seq" in items.columns else CRAWL_ORDER


def enrich_items(
    items: DataFrame,
    directory: DataFrame,
    date_rule: DateRule = pub_date_elapsed,
    nouns: NounSource = None,
) -> DataFrame:
    """Apply `clean_items`, then add the publisher name and ID and nouns from the raw snippet."""
    cleaned = press_lookup(clean_items(items, date_rule), directory)
    key = ["spec_id", *_crawl_order(items)]
    if isinstance(nouns, DataFrame):
        return lexicon_nouns(cleaned, nouns, key)
    if isinstance(nouns, NounModel):
        return model_nouns(cleaned, nouns, key).drop("starts")
    return analyzer_nouns(cleaned, nouns) if nouns else extract_nouns(cleaned)


def _with_text_dates(articles: DataFrame) -> DataFrame:
    return articles.withColumns(
        {"crawl_date": compact_date("crawled_at"), "pub_date": compact_date("pub_date")}
    )


def plain_report(items: DataFrame) -> DataFrame:
    """Build the eight-column report in crawl order, with calendar date strings and raw publishers."""
    cleaned = _with_text_dates(clean_items(items, pub_date_calendar))
    rows = cleaned.withColumnRenamed("press_raw", "press_name").select(
        "spec_id", "fetch_id", "item_pos", *PLAIN_COLUMNS
    )
    return reindex(rows, "report_pos", start=1).select(
        "spec_id", "report_pos", *PLAIN_COLUMNS
    )


def _cluster_and_order(
    articles: DataFrame, order: Sequence[str], config: ClusteringConfig
) -> DataFrame:
    """Cluster and rank a narrow projection. Text columns are materialized once and joined back."""
    key = ["spec_id", *order]
    columns = [
        name for name in dict.fromkeys(key + CLUSTERED_COLUMNS) if name != "cluster_id"
    ]
    documents = materialize(_with_text_dates(articles).select(*columns)).dropDuplicates(
        key
    )
    projected = documents.select(*key, "pub_date", "press_name", "nouns")
    ranked = with_report_position(
        cluster_documents(projected, order=order, rule=config), order
    )
    positions = ranked.select(*key, "cluster_id", "report_pos")
    return documents.join(positions, key).select(
        "spec_id", "report_pos", *CLUSTERED_COLUMNS
    )


def clustered_report(
    items: DataFrame,
    directory: DataFrame,
    date_rule: DateRule = pub_date_elapsed,
    story_rule: ClusteringConfig = LOOSE,
    nouns: NounSource = None,
) -> DataFrame:
    """Build the eleven-column report by clustering and ranking items with at least one noun.

    Crawl order comes from ``seq`` if that column is present, otherwise from page order. Items
    delivered more than once are deduplicated.
    """
    articles = enrich_items(items, directory, date_rule, nouns)
    return _cluster_and_order(articles, _crawl_order(items), story_rule)


def analysed_report(
    documents: DataFrame, directory: DataFrame, story_rule: ClusteringConfig = LOOSE
) -> DataFrame:
    """Build a `clustered_report` from analysed articles, with null snippets and page offsets."""
    null_cols = {
        "snippet": lit(None).cast("string"),
        "page_offset": lit(None).cast("int"),
    }
    articles = press_lookup(
        documents.withColumnRenamed("press_name", "press_raw"), directory
    )
    return _cluster_and_order(articles.withColumns(null_cols), ["seq"], story_rule)


def archive_report(
    hits: DataFrame,
    archive: DataFrame,
    directory: DataFrame,
    story_rule: ClusteringConfig = LOOSE,
) -> DataFrame:
    """Build the clustered report from each search's ranked hits in the article archive.

    Each article is cleaned only once, even if it matches multiple searches.
    """
    hits = materialize(hits)
    hit_keys = broadcast_if_small(hits.select(*SOURCE_KEY).distinct())
    archive = archive.withColumnRenamed("spec_id", "src_spec_id")
    matched = archive.join(hit_keys, SOURCE_KEY, "left_semi")
    cleaned = broadcast_if_small(
        enrich_items(matched.dropDuplicates(SOURCE_KEY), directory).select(
            *SOURCE_KEY, "press_name", "nouns", "press_id", "title", "link", "snippet"
        )
    )
    documents = hits.join(
        cleaned.select(*SOURCE_KEY, "press_name", "nouns"), SOURCE_KEY
    )
    order = ["result_rank"]
    ranked = with_report_position(
        cluster_documents(documents, order=order, rule=story_rule), order
    )
    return ranked.join(cleaned.drop("press_name", "nouns"), SOURCE_KEY)


def with_report_counts(
    searches: DataFrame, pages: DataFrame, articles: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Add per-search counts of pages, articles, clusters, noise articles and terms."""
    cluster_id = col("cluster_id")
    search_counts = [
        pages.groupBy("spec_id").agg(count_distinct("fetch_id").alias("n_pages")),
        articles.groupBy("spec_id").agg(
            count("*").alias("n_articles"),
            (F.max(cluster_id) + 1).cast("bigint").alias("n_clusters"),
            count_if(cluster_id == NOISE).alias("n_noise"),
        ),
        keywords.groupBy("spec_id").agg(count("*").alias("n_terms")),
    ]
    for counts in search_counts:
        searches = searches.join(counts, "spec_id", "left")
    return searches.fillna(0)


def report_index(
    specs: DataFrame, pages: DataFrame, articles: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return one row per search with its report name and counts, even if it has no results."""
    report_names = with_run_metadata(specs).select("spec_id", "job_id", "report_name")
    return with_report_counts(report_names, pages, articles, keywords)


def dedup_by_title(report: DataFrame) -> DataFrame:
    """Deduplicate by search and title, keeping the first in report order and adding ``n_copies``."""
    value_cols = [name for name in report.columns if name not in ("spec_id", "title")]
    return (
        report.groupBy("spec_id", "title")
        .agg(
            min_by(struct(*value_cols), "report_pos").alias("kept"),
            count("*").alias("n_copies"),
        )
        .select("spec_id", "title", "kept.*", "n_copies")
    )


def _check_lengths(field_lists: DataFrame) -> DataFrame:
    with_lengths = field_lists.withColumns(
        {n: size(name) for n, name in _LIST_LENGTHS.items()}
    )
    return with_lengths.withColumn(
        "even", least(*_LIST_LENGTHS) == greatest(*_LIST_LENGTHS)
    )


def find_misaligned_pages(field_lists: DataFrame, *extra_cols: str) -> DataFrame:
    """Return pages whose field arrays differ in length and would be misaligned if zipped."""
    misaligned = _check_lengths(field_lists).filter(~col("even"))
    return misaligned.select(
        "fetch_id", "spec_id", "page_offset", *_LIST_LENGTHS, *extra_cols
    )


def zip_fields(field_lists: DataFrame) -> DataFrame:
    """Zip and explode field arrays into one row per article, skipping misaligned pages."""
    rows = posexplode(arrays_zip("date_label", "title", "source", "markup", "link"))
    return (
        _check_lengths(field_lists)
        .filter("even")
        .select("spec_id", "page_offset", "fetch_id", rows.alias("item_pos", "row"))
        .select("spec_id", *CRAWL_ORDER, "row.*")
        .withColumn("markup", clean_snippet("markup"))
        .withColumnRenamed("markup", "contents")
    )
