"""Sinks for streaming jobs. Each sink stores its query's checkpoint alongside its data.

No job uses a watermark: pages can arrive days late and must not be dropped. State therefore grows
without bound, so it is kept in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from newsloom import files, settings
from newsloom.operators.ordering import first_row
from newsloom.scratch import materialize, scratch_scope
from newsloom.sources.bucketed import BucketedTable, Merge

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BYTES_PER_STATE_PARTITION = 2**30


def make_latest_batch_merge(key: Sequence[str]) -> Merge:
    """Return an `UpsertTable` merge that keeps the row with the highest ``batch_id`` per key."""
    return lambda df: first_row(df, key, [desc("batch_id")])


def get_state_partition_conf(
    spark: SparkSession, backlog_bytes: int = 0
) -> dict[str, str]:
    """Return the config that sets a new stream's state partition count from its backlog size.

    The count cannot be changed after the stream first starts.
    """
    n_partitions = max(
        backlog_bytes // _BYTES_PER_STATE_PARTITION,
        spark.sparkContext.defaultParallelism,
    )
    return {"spark.sql.shuffle.partitions": str(n_partitions)}


def _start(spark: SparkSession, writer: DataStreamWriter, root: str, every: str | None):
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = (
        _STATE_STORE_CONF | settings.SMALL_BATCHES | get_state_partition_conf(spark)
    )
    with settings.with_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


class AppendTable:
    """Append-only table backed by Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Append all available data and stop, or keep running at trigger interval ``every``."""
        writer = stream_df.select(*self._schema.names).writeStream.format("parquet")
        return _start(
            self._spark, writer.option("path", f"{self._root}/data"), self._root, every
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if not files.exists(self._spark, f"{self._root}/data"):
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(f"{self._root}/data")


def for_each_batch(
    stream_df: DataFrame,
    root: str,
    write: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``write`` with each micro-batch and its ID, then release the scratch tables it created.

    The query processes all available data and stops, or keeps running at trigger interval
    ``every``.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(spark, writer, root, every)


class UpsertTable(BucketedTable):
    """Table updated by micro-batch upserts. After each batch it holds the full current result.

    A batch reads and rewrites only the buckets for its ``key`` values, using ``merge`` to combine
    stored and incoming rows; without ``merge``, rows are appended. A batch replayed after a restart
    is skipped if its ID is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        merge: Merge | None = None,
        spread: Sequence[str] = (),
    ):
        super().__init__(spark, f"{root}/data", schema, key, spread)
        self._root, self._merge = root, merge

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table unless it is already committed."""
        label = f"batch_{batch_id}"
        if self.label() == label:
            # Streaming state is only committed once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.update(batch_df, self._merge, label)

    def start(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame] | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Upsert each micro-batch of a stream, applying ``transform`` first if given."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if transform is not None:
                # The streaming query's own session may have adaptive query execution disabled.
                batch_df = transform(materialize(batch_df, self._spark), batch_id)
            self.upsert(batch_df, batch_id)

        return for_each_batch(stream_df, self._root, upsert_batch, every)
