"""Streaming jobs that process all available data and then stop.

With ``inbox``, a job processes the files added to that directory since its last run; schedule it as
often as results are needed. Without ``inbox``, it backfills from the unprocessed rows of the
archived table. Runs may alternate between the two modes on the same ``out_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from newsloom import files, settings
from newsloom.plans import inputs
from newsloom.sources.tables import read_table, get_table_bytes
from newsloom.sources.versions import resolve_output_path
from newsloom.streaming import articles, monitor
from newsloom.streaming.arrivals import StreamSource
from newsloom.streaming.sinks import get_state_partition_conf


def _process_available(
    job,
    table: str,
    spark: SparkSession,
    data_dir: str,
    root: str,
    inbox: str | None,
    *static: DataFrame,
) -> DataFrame:
    source = StreamSource(spark, root, table)
    if inbox:
        backlog_bytes = files.size_in_bytes(spark, inbox)
    else:
        backlog_bytes = get_table_bytes(spark, data_dir, table)
        source.replay(read_table(spark, data_dir, table), backlog_bytes)
    with settings.with_defaults(spark, get_state_partition_conf(spark, backlog_bytes)):
        query = job.start(source.stream(inbox), *static)
    query.awaitTermination()
    return job.read()


def stream_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally upsert new polls into each keyword's history."""
    root = resolve_output_path(spark, out_dir, "stream_history")
    job = monitor.HistoryStream(inputs.history_store(spark, data_dir, out_dir), root)
    return _process_available(job, "monitor_pages", spark, data_dir, root, inbox)


def stream_new_link_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Emit exactly one alert for each polled article that is not in the keyword's history."""
    root = resolve_output_path(spark, out_dir, "stream_new_link_alerts")
    link_history = inputs.link_history(spark, data_dir)
    job = monitor.NewLinkAlerts(spark, root)
    return _process_available(
        job, "monitor_pages", spark, data_dir, root, inbox, link_history
    )


def stream_link_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Sessionize incoming polls to measure how long articles stay on a keyword's first page."""
    root = resolve_output_path(spark, out_dir, "stream_link_spells")
    job = monitor.LinkSessions(spark, root)
    return _process_available(job, "monitor_pages", spark, data_dir, root, inbox)


def stream_article_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest new result pages into a table of cleaned articles, writing each item exactly once."""
    root = resolve_output_path(spark, out_dir, "stream_article_ingest")
    publisher_ids = inputs.directory(spark, data_dir)
    job = articles.ArticleIngest(spark, root)
    return _process_available(
        job, "result_pages", spark, data_dir, root, inbox, publisher_ids
    )


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Match incoming articles against all searches, deduplicating hits by search and link."""
    root = resolve_output_path(spark, out_dir, "stream_search_alerts")
    specs = inputs.searches(spark, data_dir)
    job = articles.SearchAlerts(spark, root)
    return _process_available(job, "articles", spark, data_dir, root, inbox, specs)


def stream_indexed_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update and compact the text index as articles arrive, and run all searches against it."""
    root = resolve_output_path(spark, out_dir, "stream_indexed_search")
    specs = inputs.searches(spark, data_dir)
    job = articles.LiveSearch(inputs.text_index(spark, out_dir), root, specs)
    return _process_available(job, "articles", spark, data_dir, root, inbox)


def stream_window_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count articles, links and publishers per keyword in a one-day sliding crawl-time window."""
    root = resolve_output_path(spark, out_dir, "stream_window_volume")
    job = articles.WindowVolume(spark, root)
    return _process_available(job, "articles", spark, data_dir, root, inbox)


def stream_cloud_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each keyword's word-cloud weights as analysed articles arrive."""
    root = resolve_output_path(spark, out_dir, "stream_cloud_weights")
    job = articles.WordCloudWeights(spark, root)
    return _process_available(job, "noun_docs", spark, data_dir, root, inbox)


def stream_story_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each search's story clusters as analysed articles arrive."""
    root = resolve_output_path(spark, out_dir, "stream_story_clusters")
    job = articles.StoryLabels(spark, root)
    return _process_available(job, "noun_docs", spark, data_dir, root, inbox)
