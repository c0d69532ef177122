import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from newsloom.llm import jobs
from newsloom.llm.sharding import (
    RangeHistogram,
    PositionRange,
    assign_shards,
    plan_shards,
    write_shards,
)
from newsloom.scratch import materialize
from tests.llm.samples import make_documents_df, in_order, generate_text, rows
from tests.support.tables import get_physical_plan


def compute_optimal_capacity(sizes: list[int], n_shards: int) -> int:
    """Return the minimum shard capacity over all contiguous splits, using dynamic programming."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_capacity(end: int, shards: int) -> int:
        if shards == 1:
            return prefix_sums[end]
        return min(
            max(min_capacity(split, shards - 1), prefix_sums[end] - prefix_sums[split])
            for split in range(end + 1)
        )

    return min_capacity(len(sizes), n_shards)


def assert_contiguous_positions(assignments: list[tuple]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@given(st.lists(st.integers(0, 9) | st.integers(0, 500), min_size=1), st.integers(1, 8))
def test_capacity_and_boundaries_are_optimal(sizes, n_shards):
    histogram = RangeHistogram(
        PositionRange(pos, pos, size) for pos, size in enumerate(sizes)
    )
    capacity = histogram.least_capacity(n_shards)
    boundaries = [0, *histogram.cut(capacity, n_shards), histogram.total]
    assert capacity == compute_optimal_capacity(sizes, n_shards)
    assert boundaries == sorted(boundaries) and set(boundaries) <= set(
        histogram.offsets
    )
    assert (
        max(end - start for start, end in zip(boundaries, boundaries[1:])) == capacity
    )


@pytest.mark.parametrize("seed, detail", [(1, 16), (2, 4096)])
def test_coarse_histogram_is_refined_until_optimal(spark, seed, detail):
    rng = random.Random(seed)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(100),
        *(rng.getrandbits(60) for _ in range(150)),
    }
    group_sizes = {pos: int(10 * rng.paretovariate(1.2)) for pos in sorted(positions)}
    sizes_df = materialize(
        spark.createDataFrame(list(group_sizes.items()), "position LONG, size LONG")
    )
    plan = plan_shards(sizes_df, 5, detail)
    shard_sizes = Counter()
    for position, size in group_sizes.items():
        shard_sizes[sum(start <= position for start in plan.starts)] += size
    assert (
        plan.capacity
        == max(shard_sizes.values())
        == compute_optimal_capacity(list(group_sizes.values()), 5)
    )


def test_handles_edge_case_rows(spark, docs):
    conflicting_cols = {name: lit("clash") for name in ("row", "shard", "nth")}
    input_df = make_documents_df(spark, docs).withColumns(conflicting_cols)
    sharded_df = assign_shards(input_df, 4)
    assert sharded_df.columns == [*input_df.columns, "slot"]
    actual = rows(
        sharded_df, "doc_id", "text", "shard", "slot", "row", "position", "size", "nth"
    )
    assert in_order(row[:2] for row in actual) == in_order(docs)
    assert all(row[4:] == ("clash",) * 4 for row in actual)
    assert len({(text or "", shard) for _, text, shard, *_ in actual}) == len(
        {text or "" for _, text in docs}
    )
    assert_contiguous_positions([row[2:4] for row in actual])


def test_hot_key_gets_own_shard_and_other_shards_are_balanced(spark):
    docs = [
        (7, "one and the same row") if i % 3 == 0 else (i, f"{i:20}")
        for i in range(6000)
    ]
    assignments = rows(
        assign_shards(make_documents_df(spark, docs), 16), "shard", "slot"
    )
    hot_count, *other_counts = sorted(
        Counter(shard for shard, _ in assignments).values(), reverse=True
    )
    assert hot_count == 2000 and len(other_counts) == 15
    assert all(0.45 < n / (4000 / 15) < 1.55 for n in other_counts)
    assert_contiguous_positions(assignments)


def test_preserves_explicit_order_and_counts_full_size_of_long_text(spark):
    docs = [(3, "é" * 2**20), (1, "a" * 2**20), (2, "b" * 2**20), (None, None)]
    sharded_df = assign_shards(
        make_documents_df(spark, docs), 2, position=col("doc_id")
    )
    expected = [(None, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 0)]
    assert rows(sharded_df, "doc_id", "shard", "slot") == in_order(expected)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(make_documents_df(spark, []), 0)


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path, limits):
    limits(least_task_bytes=1)
    docs = [(i, generate_text(i % 150, 20)) for i in range(200)]
    write_shards(make_documents_df(spark, docs), f"{tmp_path}/shards", 3, seed=5)
    actual = []
    for shard in range(3):
        paths = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        records = [row for path in paths for row in pq.read_table(path).to_pylist()]
        assert [row["slot"] for row in records] == list(range(len(records)))
        actual += [(row["doc_id"], row["text"]) for row in records]
    assert in_order(actual) == in_order(docs)


def test_job_balances_bytes_without_python_udfs(spark, corpus_dir, corpus):
    result_df = jobs.balanced_shards(spark, corpus_dir)
    actual, shard_sizes = rows(result_df), Counter()
    assert [row[:4] + row[6:] for row in actual] == in_order(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in corpus
    )
    for _, size, _, _, shard, _, _ in actual:
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.3 * min(shard_sizes.values())
    assert_contiguous_positions([row[4:6] for row in actual])
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
