"""A bucketed Parquet layout for reading one search or keyword without a full scan.

Partitioning by key would create millions of small files, and keywords make poor directory names.
Keys are hashed into a moderate number of bucket directories instead, and every file is sorted. A
lookup opens one directory and skips most of its data using Parquet statistics. Adaptive query
execution splits a skewed bucket, such as that of a hot key, across as many tasks as its size needs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, pmod, xxhash64
from pyspark.sql.types import StructType

from newsloom import files, settings
from newsloom.scratch import broadcast_if_small

MIN_BUCKETS = 8


def compute_num_buckets(spark: SparkSession, size_in_bytes: int) -> int:
    """Return the number of buckets, a power of two, for a table of this size."""
    return max(
        MIN_BUCKETS, 2 ** (size_in_bytes // settings.bucket_bytes(spark)).bit_length()
    )


def _bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), num_buckets).cast("int")


def write_buckets(
    df: DataFrame, path: str, bucket_id: Column, sort_cols: Sequence[str]
) -> None:
    """Write ``df`` to a new path as ``bucket=N`` partitions, each file sorted by ``sort_cols``."""
    (
        df.withColumn("bucket", bucket_id)
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", *sort_cols)
        .write.partitionBy("bucket")
        .parquet(path)
    )


def read_rows_for_keys(
    spark: SparkSession,
    scan_buckets: Callable[[DataFrame], DataFrame],
    key_schema: StructType,
    keys: DataFrame | Sequence,
) -> DataFrame:
    """Return the rows for ``keys`` from the buckets that ``scan_buckets`` reads for them.

    ``keys`` is a DataFrame with the key columns, or a list of values for a single-column key.
    """
    if isinstance(keys, DataFrame):
        keys_df = broadcast_if_small(keys.to(key_schema).distinct())
        df = scan_buckets(keys_df)
        return df.join(keys_df, key_schema.names, "left_semi").select(*df.columns)
    keys_df = spark.createDataFrame([(value,) for value in keys], key_schema)
    return scan_buckets(keys_df).filter(col(*key_schema.names).isin(list(keys)))


def write_keyed(
    df: DataFrame, path: str, key: str, sort_cols: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new path, bucketed by ``key`` and sorted by ``key``, then ``sort_cols``."""
    write_buckets(
        df,
        f"{path}/{num_buckets}-buckets",
        _bucket(key, num_buckets),
        [key, *sort_cols],
    )


def read_keyed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    keys: DataFrame | Sequence | None = None,
) -> DataFrame:
    """Read `write_keyed` output. ``keys`` filters it, as values or as a DataFrame of ``key``."""
    (dir_name,) = files.list_names(spark, path)
    partitioned_schema = StructType([*schema]).add("bucket", "integer")
    df = spark.read.schema(partitioned_schema).parquet(f"{path}/{dir_name}")
    if keys is None:
        return df.drop("bucket")

    def scan_buckets(keys_df: DataFrame) -> DataFrame:
        bucket_id = _bucket(key, int(dir_name.removesuffix("-buckets")))
        (bucket_ids,) = keys_df.select(collect_set(bucket_id)).first()
        return df.filter(col("bucket").isin(bucket_ids)).drop("bucket")

    return read_rows_for_keys(spark, scan_buckets, StructType([schema[key]]), keys)
