"""Tests that updating a bucketed table avoids redundant writes."""

from newsloom.scratch import materialize
from newsloom.sources.bucketed import BucketedTable
from tests.support.traffic import written_frames


def test_update_writes_materialized_batch_only_to_buckets(spark, tmp_path):
    schema = "key BIGINT, words ARRAY<STRING>"
    rows = [(key, ["은행"]) for key in range(20)]
    table = BucketedTable(spark, str(tmp_path / "table"), schema, ["key"])
    batch_df = materialize(spark.createDataFrame(rows, schema))
    with written_frames() as written_dfs:
        table.update(batch_df, None, "first")
    assert [df.columns for df in written_dfs] == [["key", "words", "bucket"]]
    assert sorted(map(tuple, table.read().collect())) == rows
    assert sorted(map(tuple, batch_df.collect())) == rows
