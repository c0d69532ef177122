"""The history table for all keywords, shared by batch runs, streams and backfills."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import history
from newsloom.sources.bucketed import BucketedTable

_LOADED, _MERGED = "loaded", "merged"

Keywords = DataFrame | Sequence[str] | None


class HistoryStore:
    """A history table in which each run rewrites only the buckets that contain its links.

    A keyword too large for one bucket is split by link, so a poll of ten links rewrites at most ten
    buckets. Runs may write concurrently without losing each other's rows.

    ``initial`` holds the seed rows, with the ``link_history`` schema. They are used until the first
    write. The last complete version stays readable while the next is written.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: DataFrame | None = None
    ):
        self._table = BucketedTable(
            spark, root, history.SCHEMA, ["keyword"], spread=["link"]
        )
        self._initial = initial

    def exists(self) -> bool:
        return self._table.label() is not None

    def folders(self) -> list[str]:
        """Return the Parquet directories that make up the current history."""
        return self._table.folders()

    def read(self, keywords: Keywords = None) -> DataFrame:
        """Read all rows or those of ``keywords``. A missing store is empty; a corrupt one raises."""
        return self._table.read(keywords)

    def look_up(self, links_df: DataFrame) -> DataFrame:
        """Return the rows for these (``keyword``, ``link``) pairs, reading only their buckets."""
        return self._table.look_up(links_df)

    def current(self, links_df: DataFrame | None = None) -> DataFrame:
        """Return the baseline for the next merge: the stored rows, or else the initial rows.

        If ``links_df`` is given, the stored rows of other links are not read.
        """
        if self._initial is None or self.exists():
            return self.read() if links_df is None else self.look_up(links_df)
        return history.from_link_history(self._initial)

    def n_writes(self) -> int:
        """Return the number of loads and merges so far. Writes are numbered from 0."""
        return self._table.n_updates()

    def changes(self, writes: range) -> DataFrame:
        """Return the net changes (`history.diff_snapshots`) in the buckets ``writes`` rewrote."""
        before_df, after_df = self._table.differing(writes)
        if 0 in writes and self._initial is not None:
            before_df = history.from_link_history(self._initial)
        return history.diff_snapshots(before_df, after_df)

    def lines(self, keywords: Keywords = None) -> DataFrame:
        """Read with the ``link_history`` schema: in load order, or newest first once merged."""
        return history.to_link_history(
            self.read(keywords), renumber=self._table.label() == _MERGED
        )

    def load(self, history_df: DataFrame) -> None:
        """Overwrite the history with ``history_df`` as is, including blank and duplicate rows."""
        self._table.replace(history.from_link_history(history_df), _LOADED)

    def load_initial(self) -> None:
        """Load the initial rows, unless the history already exists or is created concurrently."""
        self._table.create(history.from_link_history(self._initial), _LOADED)

    def merge(self, crawled_df: DataFrame, run_id: str) -> None:
        """Upsert rows by link for the given run. This operation is idempotent.

        The first merge also cleans and deduplicates the rows that the history started with.
        """
        updates_df = history.from_run(crawled_df, run_id)
        if self._initial is not None and not self.exists():
            updates_df = updates_df.unionByName(
                history.from_link_history(self._initial)
            )
        self._table.update(updates_df, history.winners, _MERGED)

    def tidied(self) -> DataFrame:
        """Return the history deduplicated by keyword and link, even before the first merge."""
        return (
            self.read()
            if self._table.label() == _MERGED
            else history.winners(self.current())
        )
