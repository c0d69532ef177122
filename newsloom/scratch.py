"""Intermediate tables in the cluster's shared checkpoint directory.

A DataFrame that is used more than once is written to Parquet and read back. This truncates its
lineage, tolerates executor loss, enables column pruning, and provides a known size for choosing
between a broadcast join and a shuffle join.
"""

import atexit
import logging
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    map_entries,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from newsloom import files, settings

CHECKPOINT_DIR = "spark.checkpoint.dir"

_HEAVY_TASK_BYTES = 2 * 2**20
# Spark's broadcast threshold is meant for on-disk sizes; decoded rows are several times larger.
_TYPICAL_COMPRESSION_RATIO = 8

_log = logging.getLogger(__name__)
_application_folders: dict[str, files.TemporaryFolder] = {}
_scope_folder: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "scope", default=None
)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_decoded_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="newsloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> files.TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = files.TemporaryFolder(spark, shared_folder(spark), "newsloom")
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the current scope or application ends."""
    folder = _scope_folder.get() or _application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the block on exit, for long-running sessions."""
    folder = files.TemporaryFolder(spark, _application_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to an intermediate table and read it back; a no-op if already materialized.

    The table is read back in ``session``, which defaults to the session of ``df``.
    """
    if df in _table_paths:
        return df
    spark = session or df.sparkSession
    return _write(df, new_path(spark, "table"), spark)


def materialize_step(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = new_path(spark, "table")
    with scratch_scope(spark):
        return _write(build_df(), path, spark)


def _write(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables the caller created with `materialize`. No plan may read them afterwards."""
    for table in tables:
        files.delete_owned_folder(table.sparkSession, _table_paths.pop(table))


def stored_bytes(table: DataFrame) -> int:
    """Return the on-disk size in bytes of a table created by `materialize`."""
    return files.size_in_bytes(table.sparkSession, _table_paths[table])


def _value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in a row: an eight-byte word plus any variable-length data."""
    zero, sizes = lit(0).cast("bigint"), []
    if isinstance(dtype, StringType | BinaryType):
        sizes = [octet_length(value)]
    elif isinstance(dtype, StructType):
        sizes = [_value_bytes(value[field.name], field.dataType) for field in dtype]
    elif isinstance(dtype, ArrayType):
        sizes = [
            aggregate(
                value, zero, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
            )
        ]
    elif isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        sizes = [_value_bytes(map_entries(value), ArrayType(entry_type))]
    return sum(map(zeroifnull, sizes), zero + 8)


def decoded_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size in bytes of a small materialized table."""
    if table not in _decoded_sizes:
        struct_df = table.coalesce(1).select(struct("*").alias("row"))
        (size,) = struct_df.select(
            F.sum(_value_bytes(col("row"), table.schema))
        ).first()
        _decoded_sizes[table] = size or 0
    return _decoded_sizes[table]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast, on disk and in memory.

    Repeated values compress very well, so file size alone does not bound memory usage.
    """
    limit = settings.broadcast_bytes(table.sparkSession)
    return (
        stored_bytes(table) <= limit
        and decoded_bytes(table) <= _TYPICAL_COMPRESSION_RATIO * limit
    )


def estimate_num_tasks(table: DataFrame) -> int:
    """Estimate the task count for expensive work on a materialized table, at least one per core.

    Adaptive query execution (AQE) sizes tasks by bytes, leaving cores idle when rows are expensive.
    """
    spark = table.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(shuffle_partitions, stored_bytes(table) // _HEAVY_TASK_BYTES)
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def rebalance(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and repartition it evenly before a step that multiplies its row count."""
    table = materialize(df)
    return table.repartition(estimate_num_tasks(table))


def broadcast_if_small(df: DataFrame, otherwise: str = "merge") -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it is small enough.

    A larger table gets the shuffle join hint named by ``otherwise``. Because it is materialized,
    it enters the join through its own shuffle, which AQE needs in order to split skewed partitions
    on the other side. AQE cannot do this when an aggregate feeds the join directly.
    """
    table = materialize(df)
    if fits_broadcast(table):
        return broadcast(table)
    _log.info(
        "The table of %s is too large to broadcast and will be shuffled", table.columns
    )
    return table.hint(otherwise)
