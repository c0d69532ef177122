"""Size limits that control how work is partitioned.

They never affect exact results, and approximate results stay within their stated error bounds.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.newsloom.maxGroupRows"
TILE_SIZE = "spark.newsloom.tileSize"
BUCKET_BYTES = "spark.newsloom.bucketBytes"
BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

# Arrow batches can reach 64 MB by default, and parsing pages uses several times the batch size.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def tile_size(spark: SparkSession) -> int:
    """Return the vector count above which a similarity join shard is split into tiles."""
    return int(spark.conf.get(TILE_SIZE, "8192"))


def bucket_bytes(spark: SparkSession) -> int:
    """Return the mean bucket size in bytes above which a stored table's bucket count is doubled."""
    return int(spark.conf.get(BUCKET_BYTES, str(128 * 2**20)))


def cpu_bound_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound step: several per core, regardless of input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return Spark's broadcast threshold in bytes; negative when broadcasting is disabled."""
    threshold = spark.conf.get(BROADCAST_THRESHOLD).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * _BYTE_UNITS[unit]


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session defaults for any config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
