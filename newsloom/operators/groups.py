"""Utilities for handling data skew by separating small groups from oversized ones.

Most searches contain tens of articles, while one may contain a third of the archive. No single
plan suits both, so operators measure group sizes first. Groups within the limit share a task with
other groups, at the cost of one shuffle. Oversized groups are distributed across the cluster.
"""

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from newsloom import settings
from newsloom.scratch import broadcast_if_small, materialize, estimate_num_tasks

IS_LOOKUP = "_is_lookup"

# Maximum number of oversized group keys to inline in a filter. Above this, a join is used.
_MAX_INLINE_KEYS = 1000

_log = logging.getLogger(__name__)


def group_key(group_cols: Sequence[str]) -> Column:
    """Build a struct key, so that joins are null-safe and ``group_cols`` may be empty."""
    return struct(lit(True).alias("_any"), *group_cols).alias("_group")


def _repartition_by_group(
    df: DataFrame, source_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        df.repartition(estimate_num_tasks(source_df), *group_cols) if group_cols else df
    )


def split_by_load(
    df: DataFrame, group_cols: Sequence[str], load: Column, max_load: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with a total ``load`` of at most ``max_load`` and oversized groups.

    The first result is partitioned by group. The second is None if no group is oversized. A small
    group whose 64-bit hash collides with an oversized group's may be treated as oversized too, but
    is never split between the results.
    """
    source_df = materialize(df)
    group_loads = source_df.groupBy(*group_cols).agg(F.sum(load).alias("_load"))
    oversized_keys = group_loads.filter(col("_load") > max_load).select(
        group_key(group_cols)
    )
    key_hashes = [
        key_hash
        for (key_hash,) in oversized_keys.select(xxhash64("_group")).take(
            _MAX_INLINE_KEYS + 1
        )
    ]
    if not key_hashes:
        return _repartition_by_group(source_df, source_df, group_cols), None
    _log.info(
        "Some groups of %s are too large for one task and will be spread out",
        list(group_cols),
    )
    if len(key_hashes) <= _MAX_INLINE_KEYS:
        is_large = xxhash64(group_key(group_cols)).isin(key_hashes)
        return _repartition_by_group(
            source_df.filter(~is_large), source_df, group_cols
        ), source_df.filter(is_large)
    oversized_keys = broadcast_if_small(oversized_keys)
    small_df, large_df = (
        source_df.select("*", group_key(group_cols))
        .join(oversized_keys, "_group", join_type)
        .drop("_group")
        for join_type in ("left_anti", "left_semi")
    )
    return _repartition_by_group(small_df, source_df, group_cols), large_df


def split_by_size(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Apply `split_by_load` to row counts, using the session's per-task row limit."""
    source_df = materialize(df)
    max_rows = settings.max_group_rows(df.sparkSession)
    if source_df.count() <= max_rows:
        return _repartition_by_group(source_df, source_df, group_cols), None
    return split_by_load(source_df, group_cols, lit(1), max_rows)


def drop_duplicates_per_batch(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by ``key_cols`` so hot keys cannot overload downstream tasks."""
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {name: batch[name] for name in key_cols}
                | {"_row": np.arange(len(batch))}
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``key_cols``, tolerating hot keys.

    Spark partially deduplicates before the shuffle in batch queries, but not in streaming ones.
    Streams are therefore deduplicated within each Arrow batch first.
    """
    return (
        drop_duplicates_per_batch(df, key_cols) if df.isStreaming else df
    ).dropDuplicates(list(key_cols))


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Iterator[dict]],
    output_ddl: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group sizes.

    ``func`` yields dicts of arrays keyed by the column names in ``output_ddl``. The result contains
    ``group_cols``, then ``passthrough_cols`` from the input rows indexed by the yielded ``row``
    array, then the ``output_ddl`` columns.
    """
    output_schema = StructType.fromDDL(output_ddl)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        for arrays in func(group):
            n_rows = len(arrays[output_schema.names[0]])
            result = {name: pa.repeat(group[name][0], n_rows) for name in group_cols}
            result |= {
                name: group[name].take(arrays["row"]) for name in passthrough_cols
            }
            yield from pa.table(
                result | {name: arrays[name] for name in output_schema.names}
            ).to_batches()

    return df.groupBy(*group_cols).applyInArrow(
        process_group,
        StructType([*df.select(*group_cols, *passthrough_cols).schema, *output_schema]),
    )


def union_with_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Union data rows with flagged lookup rows, so that grouping co-locates them without a join."""
    flagged_dfs = (
        part_df.withColumn(IS_LOOKUP, lit(is_lookup))
        for part_df, is_lookup in ((df, False), (lookup_df, True))
    )
    return next(flagged_dfs).unionByName(next(flagged_dfs), allowMissingColumns=True)


def map_groups_with_lookup(
    combined_df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterator[dict]],
    output_ddl: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `map_groups` to `union_with_lookup` output, skipping groups that lack either side."""

    def process_group(group: pa.Table) -> Iterator[dict]:
        is_lookup = group[IS_LOOKUP].to_numpy()
        data_indices = np.flatnonzero(~is_lookup)
        if 0 < len(data_indices) < len(group):
            for arrays in func(group.filter(~is_lookup), group.filter(is_lookup)):
                yield (
                    arrays | {"row": data_indices[arrays["row"]]}
                    if passthrough_cols
                    else arrays
                )

    return map_groups(
        combined_df, group_cols, process_group, output_ddl, passthrough_cols
    )
