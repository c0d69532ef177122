"""A per-consumer change feed over the shared history.

Batch runs, streams and backfills write the history independently, so none of them knows which
changes a consumer has seen. A feed diffs the consumer's last snapshot against the current one. It
reads only the changed buckets, and only once, regardless of how many runs happened in between.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsloom.scratch import scratch_scope
from newsloom.sources.history_store import HistoryStore
from newsloom.sources.versions import VersionStore, retry_on_conflict

_WRITE_COUNT_PREFIX = "writes_"


class HistoryFeed:
    """One consumer's change feed, with each delivery stored as a version under ``root``.

    A delivery is published atomically with its offset, the number of writes that it covers. Each
    change is therefore in exactly one delivery, even if a job fails midway or two run concurrently.
    The first delivery is diffed against the history's initial rows. The history's directories as of
    the last delivery must be retained until the next.
    """

    def __init__(self, spark: SparkSession, store: HistoryStore, root: str):
        self._spark = spark
        self._store = store
        self._versions = VersionStore(spark, root)

    def deliver(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Publish and return the changes since the last delivery, after applying ``transform``."""

        def try_commit() -> DataFrame:
            latest = self._versions.latest()
            offset = (
                int(latest.label.removeprefix(_WRITE_COUNT_PREFIX)) if latest else 0
            )
            writes = range(offset, self._store.n_writes())
            if writes.stop < offset:
                raise ValueError(
                    f"{self._versions.root} has followed another, longer history."
                )
            transaction = self._versions.publish_after(
                latest, f"{_WRITE_COUNT_PREFIX}{writes.stop}"
            )
            with scratch_scope(self._spark), transaction as version_dir:
                changes_df = transform(self._store.changes(writes))
                changes_df.write.parquet(f"{version_dir}/data")
            return self._spark.read.schema(changes_df.schema).parquet(
                f"{version_dir}/data"
            )

        return retry_on_conflict(try_commit)

    def delivery(self, number: int) -> DataFrame:
        """Read an earlier delivery by its 0-based number."""
        return self._spark.read.parquet(f"{self._versions.numbered(number).path}/data")
