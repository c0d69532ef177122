"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Rows are ordered by a ``bigint`` position, and rows of equal position form a group that is never
split. The minimum feasible capacity is found by binary search, checking each candidate by filling
shards greedily (Pinar and Aykanat, JPDC 2004), and shard boundaries are chosen to fit it.

The search never loads all groups. It works on a *histogram*: a few thousand position ranges with
their byte sizes, aggregated by Spark. It assumes that a range of several groups can be split
anywhere, so its capacity is a lower bound. Spark then splits the ranges that contain a boundary,
and the search is repeated. Once every boundary lies between groups, that capacity is optimal.
Only built-in functions run on the executors.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from newsloom.functions.ranges import bucket_index, constant_array
from newsloom.llm.expressions import text_bytes
from newsloom.llm.rows import store
from newsloom.operators.ordering import distributed_row_number
from newsloom.scratch import release

# Boundaries shift slightly as the histogram is refined, so split this many ranges on each side too.
_MARGIN = 4


class PositionRange(NamedTuple):
    """An inclusive range of positions and the total size of its rows."""

    first: int
    last: int
    size: int

    @property
    def divisible(self) -> bool:
        return self.first < self.last


class ShardPlan(NamedTuple):
    """The size of the largest shard, and the start position of each shard except the first."""

    capacity: int
    starts: list[int]


class RangeHistogram:
    """Row sizes by consecutive position range. An *offset* is a cumulative byte count."""

    def __init__(self, ranges: Iterable[PositionRange]):
        self.stretches = sorted(ranges)
        self.offsets = [0, *accumulate(r.size for r in self.stretches)]
        self.total = self.offsets[-1]

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid boundaries at or before ``offset`` and at or after it."""
        offset = min(max(offset, 0), self.total)
        idx = bisect_right(self.offsets, offset) - 1
        if self.offsets[idx] == offset or self.stretches[idx].divisible:
            return offset, offset
        return self.offsets[idx], self.offsets[idx + 1]

    def fill(self, capacity: int, n_shards: int) -> list[int]:
        """Return each shard's end offset when shards are filled greedily from the start."""
        ends = [0]
        for _ in range(n_shards):
            ends.append(self._around(ends[-1] + capacity)[0])
        return ends[1:]

    def fill_backwards(self, capacity: int, n_shards: int) -> list[int]:
        """Return the earliest boundaries that keep the later shards within ``capacity``."""
        starts = [self.total]
        for _ in range(n_shards - 1):
            starts.append(self._around(starts[-1] - capacity)[1])
        return starts[:0:-1]

    def least_capacity(self, n_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.fill(capacity, n_shards)[-1] == self.total

        return bisect_left(range(self.total), True, key=is_feasible)

    def _even_cuts(self, n_shards: int) -> list[int]:
        """Return the boundaries nearest an even split, counting an oversized group as one shard."""
        remaining_size = self.total
        remaining_shards = n_shards
        for size in sorted(
            (r.size for r in self.stretches if not r.divisible), reverse=True
        ):
            if size * remaining_shards <= remaining_size or size == remaining_size:
                break
            remaining_size = remaining_size - size
            remaining_shards = remaining_shards - 1
        target_size = max(remaining_size // remaining_shards, 1)
        weights = [
            r.size if r.divisible else min(r.size, target_size) for r in self.stretches
        ]
        prefix_sums = [0, *accumulate(weights)]
        boundaries = []
        for shard in range(1, n_shards):
            target_weight = prefix_sums[-1] * shard / n_shards
            idx = bisect_left(prefix_sums, target_weight, 1) - 1
            fraction = (target_weight - prefix_sums[idx]) / max(weights[idx], 1)
            offset = self.offsets[idx] + round(fraction * self.stretches[idx].size)
            boundaries.append(self._around(offset)[fraction > 0.5])
        return boundaries

    def cut(self, capacity: int, n_shards: int) -> list[int]:
        """Return boundaries within a feasible capacity, balanced to avoid undersized shards."""
        boundaries = [0]
        candidates = zip(
            self.fill_backwards(capacity, n_shards), self._even_cuts(n_shards)
        )
        for earliest, balanced in candidates:
            boundaries.append(
                min(max(balanced, earliest), self._around(boundaries[-1] + capacity)[0])
            )
        return boundaries[1:]

    def divisible_near(self, offsets: Iterable[int]) -> list[PositionRange]:
        indices = {bisect_right(self.offsets, offset) - 1 for offset in offsets}
        windows = (
            self.stretches[max(idx - _MARGIN, 0) : idx + _MARGIN + 1] for idx in indices
        )
        return sorted({r for window in windows for r in window if r.divisible})


def _split_ranges(
    sizes: DataFrame, ranges: list[PositionRange], n_bins: int
) -> list[PositionRange]:
    """Split ``ranges`` into about ``n_bins`` subranges in total, and at least two each."""
    bits = max((n_bins // len(ranges)).bit_length() - 1, 1)
    lower_bounds, upper_bounds, _ = zip(*ranges)
    shifts = [max((last - first).bit_length() - bits, 0) for first, last, _ in ranges]
    position = col("position")
    range_idx = col("stretch")
    subranges = (
        sizes.withColumn("stretch", bucket_index(lower_bounds, position) - 1)
        .filter(position <= get(constant_array(upper_bounds), range_idx))
        .groupBy(
            range_idx,
            call_function("shiftright", position, constant_array(shifts)[range_idx]),
        )
        .agg(struct(F.min(position), F.max(position), F.sum("size")).alias("part"))
    )
    return [PositionRange(*row.part) for row in subranges.select("part").collect()]


def plan_shards(sizes: DataFrame, n_shards: int, n_bins: int = 4096) -> ShardPlan:
    """Find the minimax partition of a materialized table of non-null ``position`` and ``size``.

    Each pass over the table collects about ``n_bins`` sums to the driver, or a few dozen per shard
    if that is more. Fewer bins take more passes but give the same capacity.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    ranges = set()
    to_split = [PositionRange(-(2**63), 2**63 - 1, 0)]
    while True:
        ranges = ranges.difference(to_split).union(
            _split_ranges(sizes, to_split, n_bins)
        )
        if not ranges:
            return ShardPlan(0, [])
        histogram = RangeHistogram(ranges)
        capacity = histogram.least_capacity(n_shards)
        boundaries = histogram.cut(capacity, n_shards)
        if set(boundaries) <= set(histogram.offsets):
            indices = (
                bisect_left(histogram.offsets, b)
                for b in boundaries
                if b < histogram.total
            )
            return ShardPlan(
                capacity, [histogram.stretches[idx].first for idx in indices]
            )
        greedy = histogram.fill(capacity, n_shards) + histogram.fill_backwards(
            capacity, n_shards
        )
        to_split = histogram.divisible_near(boundaries + greedy)


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one separator byte, or 1 for a null text."""
    return length(text_bytes()).cast("bigint") + 1


def text_shuffle_key(seed: int = 0) -> Column:
    """Hash ``text`` to a pseudorandom position shared by equal texts, treating null as empty."""
    return xxhash64(lit(seed), text_bytes())


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    position: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a consecutive 0-based index within the shard.

    Rows are ordered by ``position`` (default `text_shuffle_key`) and weighted by ``size`` (default
    `text_size`). Null positions and null or negative sizes count as 0. Rows of equal position stay
    together, ordered by id with nulls first; duplicate rows each get a slot. Numbering is
    distributed across tasks regardless of group size. A group larger than an even share sets the
    capacity, and the other shards split the remaining rows; with too few groups some shards are
    empty. Texts are never truncated, and empty input gives empty output.

    Existing ``shard`` and ``slot`` columns are replaced. All other columns pass through one
    shuffle, regardless of their names.
    """
    position = text_shuffle_key() if position is None else position
    size = text_size() if size is None else size
    rows = store(
        docs.select(
            struct("*").alias("row"),
            zeroifnull(position.cast("bigint")).alias("position"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    plan = plan_shards(rows, n_shards)
    sharded = rows.withColumn("shard", bucket_index(plan.starts, col("position")))
    numbered = distributed_row_number(
        sharded, ["shard"], ["position", "row.doc_id", "copy"], "nth"
    )
    release(rows)
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("nth") - 1)
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write a shuffled corpus to new ``shard=N`` partitions, with file names in slot order."""
    sharded = assign_shards(docs, n_shards, text_shuffle_key(seed))
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
