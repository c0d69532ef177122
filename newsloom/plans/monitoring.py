"""Jobs that maintain each keyword's link history and process the polls that feed it."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from newsloom.operators import coverage, history, sheets
from newsloom.operators.history import DETAIL_COLUMNS, HISTORY_KEY
from newsloom.plans import inputs
from newsloom.scratch import materialize
from newsloom.sources.exports import HistoryExport
from newsloom.sources.history_feed import HistoryFeed
from newsloom.sources.history_store import HistoryStore
from newsloom.sources.tables import (
    has_table,
    read_articles,
    read_repartitioned,
    read_table,
    get_table_bytes,
)
from newsloom.sources.versions import validate_label, resolve_output_path, publish_table
from newsloom.streaming.arrivals import StreamSource
from newsloom.streaming.monitor import HistoryStream


def _polled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.extract_polled_rows(
        read_repartitioned(spark, data_dir, "monitor_pages")
    )


def _merge_polls(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> HistoryStore:
    store = inputs.history_store(spark, data_dir, out_dir)
    store.merge(_polled_rows(spark, data_dir), history.BATCH)
    return store


def monitor_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the polled articles into each keyword's history, ordering new ones first."""
    rows = _merge_polls(spark, data_dir, out_dir).lines()
    return rows.select(*HISTORY_KEY, *DETAIL_COLUMNS, col("seq").alias("row_pos"))


def poll_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert like `monitor_run`, but return only the polled links to avoid a full history scan.

    Only the buckets containing those links are read and rewritten, regardless of history size.
    """
    store = inputs.history_store(spark, data_dir, out_dir)
    polled = materialize(_polled_rows(spark, data_dir))
    store.merge(polled, history.BATCH)
    return store.look_up(polled).select(*HISTORY_KEY, *DETAIL_COLUMNS, "added_by")


def upsert_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the history with articles extracted from multiple crawls; new rows replace old.

    ``origin`` distinguishes crawled rows from those in the initial history.
    """
    store = inputs.history_store(spark, data_dir, out_dir)
    store.merge(
        history.prepare_backfill_rows(read_table(spark, data_dir, "articles")),
        history.BACKFILL,
    )
    origin = when(col("won_by") == history.STORED, "stored").otherwise("new")
    return store.read().select(*HISTORY_KEY, *DETAIL_COLUMNS, origin.alias("origin"))


def _history_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None, store: HistoryStore
) -> list[Callable[[], None]]:
    polls = read_repartitioned(spark, data_dir, "monitor_pages")
    earlier_polls, later_polls = history.split_by_arrival(polls, ["keyword"])

    def run_batch() -> None:
        store.merge(history.extract_polled_rows(earlier_polls), history.BATCH)

    def run_stream() -> None:
        root = resolve_output_path(spark, out_dir, "stream_history")
        source = StreamSource(spark, root, "monitor_pages")
        source.replay(later_polls, get_table_bytes(spark, data_dir, "monitor_pages"))
        HistoryStream(store, root).start(source.stream()).awaitTermination()

    def run_backfill() -> None:
        articles = read_table(spark, data_dir, "articles")
        store.merge(history.prepare_backfill_rows(articles), history.BACKFILL)

    return [run_batch, run_stream, run_backfill]


def shared_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate a monitor from batch to streaming and backfill it, using one history store.

    A batch run merges the earlier half of each keyword's polls, the stream the later half, and a
    backfill the extracted articles. Each link records which run inserted it and which run supplied
    its current values.
    """
    store = inputs.history_store(spark, data_dir, out_dir)
    for run in _history_runs(spark, data_dir, out_dir, store):
        run()
    return store.read().select(*HISTORY_KEY, *DETAIL_COLUMNS, "added_by", "won_by")


def concurrent_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the three `shared_history` merges concurrently; conflicts resolve to the same rows."""
    store = inputs.history_store(spark, data_dir, out_dir)
    runs = map(
        inheritable_thread_target(spark), _history_runs(spark, data_dir, out_dir, store)
    )
    with ThreadPoolExecutor() as pool:
        for future in [pool.submit(run) for run in runs]:
            future.result()
    return store.read().select(*HISTORY_KEY, *DETAIL_COLUMNS, "won_by")


def history_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the links that the next `monitor_run` would insert or update."""
    polled = materialize(_polled_rows(spark, data_dir))
    existing = inputs.history_store(spark, data_dir, out_dir).current(polled)
    changes = history.history_changes(polled, existing)
    return publish_table(
        changes, resolve_output_path(spark, out_dir, "history_changes")
    )


def _current_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> HistoryFeed:
    store = inputs.history_store(spark, data_dir, out_dir)
    if has_table(spark, data_dir, "monitor_pages"):
        store.merge(_polled_rows(spark, data_dir), history.BATCH)
    if has_table(spark, data_dir, "articles"):
        articles = read_table(spark, data_dir, "articles")
        store.merge(history.prepare_backfill_rows(articles), history.BACKFILL)
    return HistoryFeed(spark, store, resolve_output_path(spark, out_dir, name))


def history_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reader: str = "analysts",
) -> DataFrame:
    """Return the history changes made by any run since ``reader`` last consumed the change feed.

    Any polls and articles in ``data_dir`` are merged first. To read the feed without merging, pass
    a directory that contains neither.
    """
    validate_label(reader)
    return _current_feed(spark, data_dir, out_dir, f"history_feed/{reader}").deliver()


def monitor_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_headlines: int = 10,
) -> DataFrame:
    """Report change counts and the latest new links per monitor keyword since the last digest.

    Consumes a change feed like `history_feed`, so each change is reported exactly once.
    """
    monitored_keywords = sheets.keyword_list_specs(
        read_table(spark, data_dir, "monitor_settings")
    )
    feed = _current_feed(spark, data_dir, out_dir, "monitor_digest")
    return feed.deliver(
        lambda changes: history.monitor_digest(changes, monitored_keywords, n_headlines)
    )


def history_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the history of monitored keywords only, dropping blank rows.

    On first use, the store is seeded from the ``link_history`` input table.
    """
    store = inputs.history_store(spark, data_dir, out_dir)
    store.load_initial()
    monitored_keywords = sheets.keyword_list_specs(
        read_table(spark, data_dir, "monitor_settings")
    )
    return history.drop_blank_rows(store.lines(monitored_keywords))


def history_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert like `monitor_run`, then export each keyword's history to CSV, newest crawls first."""
    export = HistoryExport(spark, resolve_output_path(spark, out_dir, "history_export"))
    export.write(_merge_polls(spark, data_dir, out_dir).lines())
    rows = export.read().withColumnRenamed("seq", "row_pos")
    return rows.withColumn("pub_date", col("pub_date").cast("string"))


def load_history_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored history from a CSV export; ``data_dir`` is the export directory."""
    store = HistoryStore(spark, resolve_output_path(spark, out_dir, "history"))
    store.load(HistoryExport(spark, data_dir).read())
    return store.lines()


def dedup_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links per keyword across all pages and runs, keeping the first occurrence."""
    deduplicated = coverage.dedup_by_link(read_articles(spark, data_dir), "title")
    return deduplicated.select(
        *HISTORY_KEY, "spec_id", "seq", "crawled_at", "title", "n_sightings"
    )


def link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles duplicated in a keyword's history under different variants of the same URL."""
    return coverage.link_variants(read_articles(spark, data_dir))


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the headline versions that the history overwrites, each with its validity period."""
    return history.title_versions(
        history.extract_link_observations(inputs.parsed_polls(spark, data_dir))
    )


def poll_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls in which every item was new, which suggests that articles were missed."""
    return history.poll_overflow(inputs.parsed_polls(spark, data_dir))


def rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each run of a keyword against the previous run: added, retained and removed links."""
    return coverage.rerun_diff(read_table(spark, data_dir, "articles"))
