"""Tests for which columns reach shuffles and Python workers across all report and search stages."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from newsloom.plans import reports, searching
from tests.support.tables import get_physical_plan


def nodes(plan):
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    yield plan
    for n in range(plan.children().size()):
        yield from nodes(plan.children().apply(n))


@pytest.fixture
def written(monkeypatch, limits) -> list:
    """Capture the DataFrames a job writes, including intermediates, with a low broadcast limit."""
    limits(broadcast_bytes=20_000)
    frames = []
    write_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        frames.append(writer._df)
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return frames


def count_nodes_with_columns(
    frames: list, node_pattern: str, column_pattern: str
) -> int:
    """Count plan nodes matching `node_pattern` with an input column matching `column_pattern`."""
    plan_nodes = [
        node for df in frames for node in nodes(df._jdf.queryExecution().executedPlan())
    ]
    inputs = [
        n.child().output().toString()
        for n in plan_nodes
        if re.fullmatch(node_pattern, n.nodeName())
    ]
    return sum(bool(re.search(rf"\b({column_pattern})#", names)) for names in inputs)


def test_report_shuffles_text_at_most_twice_and_clusters_without_it(
    spark, sample_dir, written
):
    reports.news_report(spark, sample_dir)
    text_columns = "title|link|snippet|snippet_raw|items"
    assert count_nodes_with_columns(written, "FlatMapGroupsInArrow", "tokens") == 1
    assert count_nodes_with_columns(written, ".*(Arrow|Python).*", text_columns) == 0
    # Deduplication shuffles the text under other names, between the partial and final aggregates.
    dedup_shuffles = sum(
        "partial_first(title" in get_physical_plan(df) for df in written
    )
    assert (
        count_nodes_with_columns(written, "Exchange", text_columns) + dedup_shuffles
        <= 2
    )


def test_search_drops_text_before_joining_queries(spark, sample_dir, written):
    frames = [searching.keyword_search(spark, sample_dir), *written]
    assert (
        count_nodes_with_columns(frames, "ArrowEvalPython|Generate", "text|snippet_raw")
        >= 1
    )
    assert (
        count_nodes_with_columns(
            frames[:1], "Exchange|Filter|Project", "text|title|snippet_raw"
        )
        == 0
    )
