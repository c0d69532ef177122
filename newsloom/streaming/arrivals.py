"""Streaming file sources for incoming pages and articles."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from newsloom import files
from newsloom.scratch import broadcast_if_small, materialize, scratch_scope
from newsloom.sources.schemas import DEDUP_KEYS, SCHEMAS
from newsloom.sources.versions import VersionStore

_FILES_PER_CORE = 4
_FILE_BYTES = 64 * 2**20

# Spark skips files older than this (a week by default), and moved files keep their mtime.
_MAX_FILE_AGE = "365000d"


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files of any age from ``inbox``, using the schema of ``table``.

    Micro-batches are capped at a few files per core, so that a backlog is processed incrementally.
    """
    max_files = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.options(
        maxFilesPerTrigger=min(max_files, files_per_batch or max_files),
        maxFileAge=_MAX_FILE_AGE,
    )
    # With a glob pattern, Spark neither needs the folder to exist nor ties the checkpoint to it.
    return reader.schema(SCHEMAS[table]).parquet(f"{inbox.rstrip('/')}/[^_.]*")


class StreamSource:
    """A streaming source that combines replayed archive rows with files arriving in an inbox.

    The stream includes both sources from its first run, so that backfills and live deliveries can
    be processed in any order with the same checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, n_batches: int = 3):
        self._spark = spark
        self._root = root
        self._table = table
        self._batches = n_batches
        self._copies = VersionStore(spark, f"{root}/replay")

    def _not_yet_copied(self, df: DataFrame) -> tuple[DataFrame, float]:
        """Return the rows not yet replayed, and the ratio of distinct new keys to input rows."""
        folders = [version.path for version in self._copies.published()]
        if not folders:
            return df, 1.0
        key = DEDUP_KEYS[self._table]
        replayed = self._spark.read.schema(SCHEMAS[self._table]).parquet(*folders)
        new_keys = materialize(
            df.select(*key).distinct().join(replayed, key, "left_anti")
        )
        new_fraction = new_keys.count() / max(df.count(), 1)
        return df.join(broadcast_if_small(new_keys), key, "left_semi"), new_fraction

    def replay(self, df: DataFrame, size_in_bytes: int) -> None:
        """Queue the archived rows in ``df`` that have not been replayed before.

        Rows are copied unchanged and in arrival order, into enough files to keep every core
        busy in every micro-batch.
        """
        with scratch_scope(self._spark):
            df, new_fraction = self._not_yet_copied(df)
            if not new_fraction:
                return
            min_files = self._batches * self._spark.sparkContext.defaultParallelism
            n_files = max(int(new_fraction * size_in_bytes / _FILE_BYTES), min_files)
            # Break ties on scan position so that equal timestamps do not skew the partitions.
            df = df.withColumn("_at", monotonically_increasing_id())
            partitioned = df.repartitionByRange(n_files, "stored_at", "_at").drop("_at")
            with self._copies.publish() as folder:
                partitioned.write.parquet(folder)

    def stream(self, inbox: str | None = None) -> DataFrame:
        """Stream the union of the replay queue and ``inbox``, which defaults to ``ROOT/inbox``."""
        latest = self._copies.latest()
        names = files.list_names(self._spark, latest.path) if latest else []
        files_per_batch = math.ceil(
            sum(name.endswith(".parquet") for name in names) / self._batches
        )
        # The glob also matches files left by an interrupted replay. Duplicate rows count only once.
        queued = read_inbox_stream(
            self._spark, f"{self._copies.root}/[0-9]*", self._table, files_per_batch
        )
        return queued.union(
            read_inbox_stream(self._spark, inbox or f"{self._root}/inbox", self._table)
        )
