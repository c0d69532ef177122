"""Tests for splitting oversized groups from the rest of a DataFrame."""

import pytest
from pyspark.sql.functions import lit

from newsloom.operators.groups import split_by_load
from newsloom.scratch import materialize
from tests.support.traffic import written_frames


@pytest.mark.parametrize(("n_large", "n_written"), [(3, 0), (1200, 1)])
def test_split_avoids_join_when_few_groups_are_oversized(spark, n_large, n_written):
    large_keys = [None, *range(1, n_large)]
    rows = [(key,) for key in large_keys * 3 + [-1, -1, -2]]
    df = materialize(spark.createDataFrame(rows, "key BIGINT"))
    with written_frames() as frames:
        small_df, large_df = split_by_load(df, ["key"], lit(1), 2)
    assert len(frames) == n_written
    assert sorted(row.key for row in small_df.collect()) == [-2, -1, -1]
    assert dict(large_df.groupBy("key").count().collect()) == dict.fromkeys(
        large_keys, 3
    )
