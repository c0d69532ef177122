"""Jobs that build per-search reports from archived pages and articles."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp, to_date

from newsloom.functions.dates import date_span, pub_date_calendar
from newsloom.functions.naming import listing_name
from newsloom.operators import counts, extraction, report, search, sheets
from newsloom.operators.clustering import DENSE, LOOSE, ClusteringConfig
from newsloom.operators.nouns import AnalyzerFactory
from newsloom.operators.ordering import number_rows
from newsloom.operators.report import NounSource
from newsloom.plans import inputs
from newsloom.scratch import materialize
from newsloom.sources.exports import Export
from newsloom.sources.report_store import (
    DATASETS,
    DEFAULT_RUN_OPTIONS,
    RunWriter,
    ReportStore,
    Run,
    RunOptions,
)
from newsloom.sources.tables import (
    read_articles,
    read_repartitioned,
    read_table,
    get_table_bytes,
)
from newsloom.sources.versions import resolve_output_path


def _new_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    options: RunOptions,
    source: str = "result_pages",
) -> AbstractContextManager[RunWriter]:
    store = ReportStore(spark, resolve_output_path(spark, out_dir, name))
    return store.new_run(options, get_table_bytes(spark, data_dir, source))


def write_bundle(run: RunWriter, report_df: DataFrame) -> None:
    """Write a clustered report's articles, keyword counts and word-cloud weights."""
    articles = run.write("articles", report_df)
    keywords = run.write("keywords", counts.keyword_rank(articles))
    top_keywords = keywords.filter(col("term_rank") <= counts.CLOUD_WORDS)
    run.write("cloud", counts.cloud_weights(top_keywords, ["spec_id"], ["term_rank"]))


def _run_news_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    options: RunOptions,
    rule: ClusteringConfig,
    nouns: NounSource,
) -> Run:
    items = inputs.delivered_items(spark, data_dir)
    directory = inputs.directory(spark, data_dir)
    articles = report.clustered_report(items, directory, story_rule=rule, nouns=nouns)
    with _new_run(spark, data_dir, out_dir, "news_report", options) as run:
        write_bundle(run, articles)
    return run


def news_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    rule: ClusteringConfig = LOOSE,
    analyzer: AnalyzerFactory | None = None,
    lexicon: bool = False,
    noun_model: str | None = None,
) -> DataFrame:
    """Return each search's cleaned articles, clustered into stories and in report order.

    Publishes the articles with their keyword counts and word-cloud weights. Noun extraction uses
    a lightweight rule by default. Pass ``analyzer`` to use an analyzer, ``lexicon`` to use the
    dictionary, or ``noun_model`` to load a model from a directory written by `learned_nouns`.
    """
    nouns = inputs.noun_source(spark, data_dir, analyzer, lexicon, noun_model)
    return _run_news_report(spark, data_dir, out_dir, options, rule, nouns).read(
        "articles"
    )


def news_report_keywords(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    rule: ClusteringConfig = LOOSE,
    analyzer: AnalyzerFactory | None = None,
    lexicon: bool = False,
    noun_model: str | None = None,
) -> DataFrame:
    """Run the `news_report` pipeline and return its keyword counts and word-cloud weights."""
    nouns = inputs.noun_source(spark, data_dir, analyzer, lexicon, noun_model)
    run = _run_news_report(spark, data_dir, out_dir, options, rule, nouns)
    cloud = run.read("cloud").select(
        "spec_id", "term", col("weight").alias("cloud_weight")
    )
    return run.read("keywords").join(cloud, ["spec_id", "term"], "left")


def _run_analysed_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    options: RunOptions,
    rule: ClusteringConfig,
) -> Run:
    fields = ("keyword", "crawled_at", "pub_date", "press_name", "title", "link")
    documents = inputs.documents(spark, data_dir, *fields)
    articles = report.analysed_report(
        documents, inputs.directory(spark, data_dir), rule
    )
    with _new_run(
        spark, data_dir, out_dir, "analysed_report", options, "noun_docs"
    ) as run:
        write_bundle(run, articles)
    return run


def analysed_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    rule: ClusteringConfig = LOOSE,
) -> DataFrame:
    """Publish the `news_report` datasets using nouns already extracted by an external analyzer."""
    return _run_analysed_report(spark, data_dir, out_dir, options, rule).read(
        "articles"
    )


def cloud_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    rule: ClusteringConfig = LOOSE,
) -> DataFrame:
    """Run the `analysed_report` pipeline and return each search's word-cloud weights."""
    return _run_analysed_report(spark, data_dir, out_dir, options, rule).read("cloud")


def cluster_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Publish a report using calendar dates and requiring six similar articles to form a story."""
    items = inputs.delivered_items(spark, data_dir)
    directory = inputs.directory(spark, data_dir)
    articles = report.clustered_report(items, directory, pub_date_calendar, DENSE)
    with _new_run(spark, data_dir, out_dir, "cluster_report", options) as run:
        return run.write("articles", articles)


def article_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Publish each search's articles in crawl order, in eight columns with normalised dates."""
    articles = report.plain_report(inputs.result_items(spark, data_dir))
    with _new_run(spark, data_dir, out_dir, "article_report", options) as run:
        return run.write("plain_articles", articles)


def basic_listing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Publish a numbered five-column listing per search by zipping each page's field lists.

    The listing is named after the run timestamp. Pages whose lists differ in length are written
    to a separate rejects dataset.
    """
    pages = read_repartitioned(spark, data_dir, "result_pages")
    field_lists = materialize(extraction.extract_field_lists(pages))
    with _new_run(spark, data_dir, out_dir, "basic_listing", options) as run:
        run.write("rejects", report.find_misaligned_pages(field_lists))
        listing = report.reindex(report.zip_fields(field_lists), "row_idx")
        named_listing = listing.withColumn(
            "listing_name", listing_name(localtimestamp())
        )
        return run.write("listing", named_listing).drop("listing_name")


def _run_sheets(
    spark: SparkSession,
    data_dir: str,
    store: ReportStore,
    options: RunOptions,
    rule: ClusteringConfig,
    nouns: NounSource,
) -> DataFrame:
    """Publish the reports for all job sheets, register them by name and return the report index."""
    specs = materialize(inputs.searches(spark, data_dir))
    pages = sheets.planned_pages(read_table(spark, data_dir, "result_pages"), specs)
    items = sheets.planned_pages(inputs.delivered_items(spark, data_dir), specs)
    directory = inputs.directory(spark, data_dir)
    articles = report.clustered_report(items, directory, story_rule=rule, nouns=nouns)
    with store.new_run(
        options, get_table_bytes(spark, data_dir, "result_pages")
    ) as run:
        write_bundle(run, articles)
        index = report.report_index(
            specs, pages, run.read("articles"), run.read("keywords")
        )
        index = run.write("index", index)
    store.enter(run)
    return index


def job_sheet_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    rule: ClusteringConfig = LOOSE,
    analyzer: AnalyzerFactory | None = None,
    lexicon: bool = False,
    noun_model: str | None = None,
) -> DataFrame:
    """Run all job sheet searches over the archived pages and return the report index.

    Only pages currently requested by a sheet are included. The index is published with the reports.
    """
    store = ReportStore(spark, resolve_output_path(spark, out_dir, "job_sheet_run"))
    nouns = inputs.noun_source(spark, data_dir, analyzer, lexicon, noun_model)
    return _run_sheets(spark, data_dir, store, options, rule, nouns)


def report_library(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    rule: ClusteringConfig = LOOSE,
) -> DataFrame:
    """Build all job sheet reports using the noun lexicon and add them to a library keyed by name.

    Returns the rows of their articles, counts and cloud sheets, read back from the library.
    Reports from earlier runs are retained.
    """
    store = ReportStore(spark, resolve_output_path(spark, out_dir, "report_library"))
    lexicon = read_table(spark, data_dir, "noun_lexicon")
    names = _run_sheets(spark, data_dir, store, options, rule, lexicon).select(
        "report_name"
    )

    def read_sheet(title: str, dataset: str, *columns: Column | str) -> DataFrame:
        sheet_cols = lit(title).alias("sheet"), col(DATASETS[dataset].position).alias(
            "row_pos"
        )
        return store.fetch(dataset, names).select(
            "report_name", "spec_id", *sheet_cols, *columns
        )

    article_cols = ("pub_date", "press_id", "cluster_id", "title", "link", "nouns")
    weight = col("weight").alias("cloud_weight")
    return (
        read_sheet("articles", "articles", *article_cols)
        .unionByName(
            read_sheet("counts", "keywords", "term", "frequency"),
            allowMissingColumns=True,
        )
        .unionByName(
            read_sheet("cloud", "cloud", "term", weight), allowMissingColumns=True
        )
    )


def archive_search_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    rule: ClusteringConfig = LOOSE,
) -> DataFrame:
    """Publish a clustered report per job sheet row, searching the archive instead of the portal."""
    archive = read_repartitioned(spark, data_dir, "articles")
    specs = inputs.searches(spark, data_dir)
    hits = search.search_top_n(archive, specs)
    articles = report.archive_report(
        hits, archive, inputs.directory(spark, data_dir), rule
    )
    with _new_run(
        spark, data_dir, out_dir, "archive_search_report", options, "articles"
    ) as run:
        return run.write("archive_articles", articles)


def _export_rows(
    spark: SparkSession, data_dir: str, layout: str
) -> tuple[DataFrame, str]:
    """Return the rows to export for ``layout`` and the name of their sort column."""
    articles = read_articles(spark, data_dir)
    if layout in ("clustered", "archive", "keywords"):
        export_df = report.clustered_report(articles, inputs.directory(spark, data_dir))
        if layout == "keywords":
            return counts.keyword_rank(export_df), "sheet_pos"
        return export_df, "report_pos"
    columns = {
        "crawl_date": to_date("crawled_at"),
        "date_label": date_span("info_spans"),
        "press_name": col("press_raw"),
        "source": col("press_raw"),
        "contents": col("snippet"),
    }
    export_df = report.clean_items(articles, pub_date_calendar).withColumns(columns)
    if layout == "indexed":
        export_df = number_rows(export_df, ["spec_id"], start=0, row_idx=["seq"])
    return export_df, "seq"


def report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    layout: str = "plain",
    file_format: str = "csv",
) -> DataFrame:
    """Export each search's articles to files with Korean column headers for analysts.

    The layouts are ``plain`` (eight columns), ``clustered`` (eleven), ``archive`` (seven of those),
    ``basic`` (five), ``indexed`` (those five, numbered), ``monitor`` (four) and ``keywords``
    (keyword counts). Supported formats are CSV, JSON and Parquet.
    """
    root = resolve_output_path(spark, out_dir, f"export_{layout}_{file_format}")
    export = Export(spark, root, layout, file_format)
    export.write(*_export_rows(spark, data_dir, layout), run_id)
    return export.read()
