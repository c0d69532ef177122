"""Helpers for measuring the Arrow batches that Python UDFs receive for large HTML pages."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, format_string, repeat

BATCH_SIZES_SCHEMA = "id BIGINT, size BIGINT"
MAX_BATCH_BYTES = 5 * 2**20


def make_large_pages(spark: SparkSession, count: int) -> DataFrame:
    """Create synthetic pages of at least 100 KB each in a single partition."""
    html = repeat(format_string("<p>%03d</p>", "id"), 10_000)
    return spark.range(count, numPartitions=1).withColumn("html", html)


def measure_batch_sizes(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``id`` and the ``size`` in bytes of its Arrow batch."""

    @arrow_udf("bigint")
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.repeat(batch.nbytes, len(batch))

    return pages_df.select("id", get_batch_bytes("html").alias("size"))
