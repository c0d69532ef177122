"""Find the columns a job shuffles by inspecting the physical plans of the DataFrames it writes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written as Parquet, including intermediate results."""
    dfs, write_parquet = [], DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        dfs.append(writer._df)
        write_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield dfs


def _walk_plan(plan):
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    yield plan
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))


def get_shuffled_columns(*dfs: DataFrame) -> list[set[str]]:
    """Return the column names in each shuffle. The DataFrames must not have been collected yet."""
    nodes = [
        node
        for df in dfs
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
    ]
    shuffle_inputs = [
        node.child().output().toString()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]
    return [set(re.findall(r"(\w+)#", attributes)) for attributes in shuffle_inputs]
