"""Streaming jobs over polls of monitored keywords (``monitor_pages``).

Every job exposes ``start``, which also resumes from a checkpoint, and ``read``. Results are
independent of arrival order, batch boundaries and restarts, and late pages are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.text import is_filled
from newsloom.operators import history
from newsloom.operators.extraction import extract_articles_without_dedup, parse_pages
from newsloom.operators.groups import deduplicate
from newsloom.operators.history import DETAIL_COLUMNS, HISTORY_KEY
from newsloom.scratch import broadcast_if_small
from newsloom.sources.history_store import HistoryStore
from newsloom.streaming.sinks import AppendTable, UpsertTable, for_each_batch


class HistoryStream:
    """Upsert each batch of polls into a history store that batch jobs may update concurrently.

    ``root`` holds only the checkpoint. Replaying a batch after a restart is idempotent.
    """

    def __init__(self, store: HistoryStore, root: str):
        self._store, self._root = store, root

    def _merge(self, batch_df: DataFrame, _: int) -> None:
        self._store.merge(batch_df, history.STREAM)

    def start(self, polls: DataFrame, every: str | None = None) -> StreamingQuery:
        return for_each_batch(
            history.extract_polled_rows(polls), self._root, self._merge, every
        )

    def read(self) -> DataFrame:
        return self._store.tidied().select(*HISTORY_KEY, *DETAIL_COLUMNS)


class NewLinkAlerts:
    """Emit exactly one alert per keyword and link not in the history, in its first batch."""

    SCHEMA = "keyword STRING, link STRING, title STRING, crawled_at TIMESTAMP_NTZ"

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendTable(spark, root, self.SCHEMA)

    def start(
        self, polls: DataFrame, history_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        known_links = broadcast_if_small(
            history_df.filter(is_filled("link")).select(*HISTORY_KEY).distinct()
        )
        observations = extract_articles_without_dedup(polls).filter(is_filled("link"))
        unique_links = deduplicate(
            observations.select(*HISTORY_KEY, "title", "crawled_at"), HISTORY_KEY
        )
        return self._table.start(
            unique_links.join(known_links, HISTORY_KEY, "left_anti"), every
        )

    def read(self) -> DataFrame:
        return self._table.read()


class LinkSessions:
    """Sessionize each link's time on a keyword's first page. A late poll may merge two sessions."""

    SCHEMA = """
        keyword STRING, link STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ,
        n_polls BIGINT, best_pos INT"""

    def __init__(self, spark: SparkSession, root: str):
        self._table = UpsertTable(
            spark, root, self.SCHEMA, HISTORY_KEY, history.merge_spells
        )

    def start(self, polls: DataFrame, every: str | None = None) -> StreamingQuery:
        observations = history.extract_link_observations(parse_pages(polls, "poll_id"))
        return self._table.start(history.to_sessions(observations), every=every)

    def read(self) -> DataFrame:
        return self._table.read()
