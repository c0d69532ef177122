"""Tests for the size of the batches a streaming query sends to Python workers."""

from newsloom.streaming.sinks import AppendTable
from tests.support.batches import (
    BATCH_SIZES_SCHEMA,
    MAX_BATCH_BYTES,
    measure_batch_sizes,
    make_large_pages,
)


def test_stream_keeps_python_batches_under_size_limit(
    spark, tmp_path, spark_default_batches
):
    pages_df = make_large_pages(spark, 200)
    inbox = str(tmp_path / "inbox")
    pages_df.write.parquet(inbox)
    table = AppendTable(spark, str(tmp_path / "out"), BATCH_SIZES_SCHEMA)
    stream_df = spark.readStream.schema(pages_df.schema).parquet(inbox)
    table.start(measure_batch_sizes(stream_df)).awaitTermination()
    sizes = [row.size for row in table.read().collect()]
    assert len(sizes) == 200 and max(sizes) < MAX_BATCH_BYTES
    assert spark.conf.get(spark_default_batches, None) is None
