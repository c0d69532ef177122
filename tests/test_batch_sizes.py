"""Tests for the size of the batches sent to Python workers during a table update."""

from newsloom.sources.bucketed import BucketedTable
from tests.support.batches import (
    BATCH_SIZES_SCHEMA,
    MAX_BATCH_BYTES,
    measure_batch_sizes,
    make_large_pages,
)


def test_update_keeps_batches_under_byte_limit(spark, tmp_path, spark_default_batches):
    table = BucketedTable(spark, str(tmp_path), BATCH_SIZES_SCHEMA, ["id"])
    table.update(measure_batch_sizes(make_large_pages(spark, 200)), None, "first")
    batch_sizes = [row.size for row in table.read().collect()]
    assert len(batch_sizes) == 200 and max(batch_sizes) < MAX_BATCH_BYTES
    assert spark.conf.get(spark_default_batches, None) is None
