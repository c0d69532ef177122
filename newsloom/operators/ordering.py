"""Skew-tolerant row numbering, lag/lead and top-N within groups.

A window sends each group to one task, which fails when a single search holds a third of the
archive. These operators check group sizes first. Regular groups use a window; oversized ones are
range-partitioned, numbered within each partition and offset by the count of preceding rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from newsloom.operators.groups import group_key, split_by_size
from newsloom.scratch import broadcast_if_small, materialize

Order = Sequence[Column | str]

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def _window(by: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(*order)


def distributed_row_number(
    df: DataFrame, by: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 without requiring a group to fit in one task."""
    # Range bounds are sampled, so materialize the sorted rows before anything depends on them.
    partitioned = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    ).select("*", group_key(by))
    partition_stats = partitioned.groupBy("_group", "_range").agg(
        count("*").alias("_rows"), F.max("_slot").alias("_last_slot")
    )
    last_position = F.sum("_rows").over(_window(["_group"], ["_range"]))
    offset = (last_position - col("_last_slot")).alias("_shift")
    offsets = partition_stats.select("_group", "_range", offset)
    return partitioned.join(broadcast_if_small(offsets), ["_group", "_range"]).select(
        *df.columns, (col("_slot") + col("_shift")).alias(output_col)
    )


def number_rows(
    df: DataFrame, by: Sequence[str], start: int = 1, **orders: Order
) -> DataFrame:
    """Add one ``bigint`` column per keyword argument, numbering each group's rows in that order."""
    numbered, oversized = split_by_size(df, by)
    numbered = numbered.withColumns(
        {name: row_number().over(_window(by, order)) for name, order in orders.items()}
    )
    if oversized is not None:
        for name, order in orders.items():
            oversized = distributed_row_number(oversized, by, order, name)
        numbered = numbered.unionByName(oversized)
    return numbered.withColumns(
        {name: col(name).cast("bigint") + (start - 1) for name in orders}
    )


def with_adjacent_row(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    position_col: str,
    column_map: Mapping[str, str],
    offset: int,
) -> DataFrame:
    """Number each group's rows from 1 and copy columns from the row at the given ``offset``.

    ``column_map`` maps new column names to existing ones, which may include ``position_col``.
    An offset of -1 is ``lag`` and 1 is ``lead``.
    """
    regular, oversized = split_by_size(df, by)
    window = _window(by, order)
    result = regular.withColumn(
        position_col, row_number().over(window).cast("bigint")
    ).withColumns(
        {new: lead(old, offset).over(window) for new, old in column_map.items()}
    )
    if oversized is None:
        return result
    numbered = distributed_row_number(oversized, by, order, position_col).select(
        "*", group_key(by)
    )
    adjacent = numbered.select(
        "_group",
        (col(position_col) - offset).alias(position_col),
        *(col(old).alias(new) for new, old in column_map.items()),
    )
    return result.unionByName(
        numbered.join(adjacent, ["_group", position_col], "left").drop("_group")
    )


def top_n(
    df: DataFrame, by: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``bigint`` rank.

    For a small ``n`` Spark keeps only ``n`` rows per group before the shuffle, so a skewed group
    costs no more than any other. A larger ``n`` falls back to `number_rows`.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        ranked = df.withColumn(rank_col, row_number().over(_window(by, order)))
    else:
        ranked = number_rows(df, by, **{rank_col: order})
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def first_row(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group, with all columns. Null keys are treated as equal."""
    return top_n(df, by, order, 1, "_rank").drop("_rank")


def rank_limits(groups: DataFrame, limit: Column) -> tuple[int, int]:
    """Return the largest pre-shuffle limit and the largest overall, for `top_n_with_group_limits`."""
    threshold = int(groups.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD))
    pushdown_limit, max_limit = groups.select(
        F.max(when(limit <= threshold, limit)), F.max(limit)
    ).first()
    return pushdown_limit or 1, max_limit or 1


def top_n_with_group_limits(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    limit_col: str,
    limits: tuple[int, int],
    rank_col: str,
) -> DataFrame:
    """Apply `top_n` with a per-group ``limit_col``. A few large limits do not slow other groups."""
    (pushdown_limit, max_limit), group_limit = limits, col(limit_col)
    ranked = top_n(
        df.filter(group_limit <= pushdown_limit), by, order, pushdown_limit, rank_col
    )
    if max_limit > pushdown_limit:
        ranked = ranked.unionByName(
            top_n(
                df.filter(group_limit > pushdown_limit), by, order, max_limit, rank_col
            )
        )
    return ranked.filter(col(rank_col) <= group_limit)
