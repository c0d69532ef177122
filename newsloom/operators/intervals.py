"""Date range joins whose cost is proportional to the output size.

Joining on a key and then filtering by date would pair each article of a popular query with every
one of its searches. Instead, days are grouped into hierarchical bins of size 1, 8, 64 and so on.
Each range is decomposed into the fewest full bins that cover it exactly, and each row is assigned
to one bin per level. An equi-join on key and bin then produces only matching pairs, each exactly
once, and spreads hot keys across their bins.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    unix_date,
    when,
)

from newsloom.scratch import broadcast_if_small

_FANOUT_BITS = 3
_MAX_LEVELS = 16
# Dates map to integer slots. The first two are reserved for nulls and for dates before all ranges.
_UNDATED, _EARLIER = 0, 1


def _epoch_day(col_name: str) -> Column:
    return unix_date(col_name).cast("bigint")


def _range_array(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())


def _full_bin_bounds(bits: Column) -> tuple[Column, Column]:
    """Return the half-open range of full ``2 ** bits``-slot bins from ``_start`` to ``_stop``."""
    shifted_bounds = (
        call_function("shiftright", bound, bits)
        for bound in (col("_start") - 1, "_stop")
    )
    return next(shifted_bounds) + 1, next(shifted_bounds)


def _split_into_bins(ranges: DataFrame, origin: int, max_level: int) -> DataFrame:
    is_unbounded = col("start_date").isNull() & col("end_date").isNull()
    open_start = when(is_unbounded, _UNDATED).otherwise(_EARLIER)
    slot_bounds = {
        "_start": coalesce(_epoch_day("start_date") - origin, open_start),
        "_stop": coalesce(
            _epoch_day("end_date") - origin + 1, lit(2 ** (_FANOUT_BITS * max_level))
        ),
    }
    bits = col("_level") * _FANOUT_BITS
    start, stop = _full_bin_bounds(bits)
    inner_start, inner_stop = (
        bound * 2**_FANOUT_BITS for bound in _full_bin_bounds(bits + _FANOUT_BITS)
    )
    left_stop = least(inner_start, stop)
    right_start = greatest(inner_start, inner_stop)
    return (
        ranges.withColumns(slot_bounds)
        .withColumn("_level", explode(sequence(lit(0), lit(max_level))))
        .withColumn(
            "_number",
            explode(
                concat(_range_array(start, left_stop), _range_array(right_start, stop))
            ),
        )
        .select(
            *ranges.columns,
            (col("_number") * _MAX_LEVELS + col("_level")).alias("_bin")
        )
    )


def _bin_rows_and_ranges(
    df: DataFrame, ranges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Explode both inputs by ``_bin``: one per level for rows, one per covering bin for ranges."""
    bounds = _epoch_day("start_date"), _epoch_day("end_date")
    min_max_days = ranges.select(
        F.min(least(*bounds)), F.max(greatest(*bounds))
    ).first()
    first_day, last_day = (day or 0 for day in min_max_days)
    origin = first_day - _EARLIER - 1
    overflow_slot = last_day - origin + 1
    max_level = math.ceil(overflow_slot.bit_length() / _FANOUT_BITS)
    clamped_slot = least(
        greatest(_epoch_day("pub_date") - origin, lit(_EARLIER)), lit(overflow_slot)
    )
    slot = when(col("pub_date").isNull(), _UNDATED).otherwise(clamped_slot)
    bins = (
        shiftright(slot, _FANOUT_BITS * level) * _MAX_LEVELS + level
        for level in range(max_level + 1)
    )
    binned_rows = df.withColumn("_bin", explode(array(*bins)))
    return binned_rows, _split_into_bins(ranges, origin, max_level)


def join_date_ranges(df: DataFrame, ranges: DataFrame, join_key: str) -> DataFrame:
    """Join each row to every range with the same ``join_key`` that contains its ``pub_date``.

    Ranges run from ``start_date`` to ``end_date``, inclusive, and null means unbounded. Rows with a
    null date only match ranges that are unbounded at both ends. ``ranges`` is read twice.
    """
    binned_rows, binned_ranges = _bin_rows_and_ranges(df, ranges)
    return binned_rows.join(broadcast_if_small(binned_ranges), [join_key, "_bin"]).drop(
        "_bin"
    )


def join_range_sums(
    df: DataFrame, ranges: DataFrame, join_key: str, value_col: str
) -> DataFrame:
    """Like `join_date_ranges`, but return partial sums of ``value_col`` to be totaled per range.

    Rows are pre-aggregated by bin, so a range of any length joins to only a few sums per level.
    """
    binned_rows, binned_ranges = _bin_rows_and_ranges(df, ranges)
    bin_sums = binned_rows.groupBy(join_key, "_bin").agg(
        F.sum(value_col).alias(value_col)
    )
    return binned_ranges.join(broadcast_if_small(bin_sums), [join_key, "_bin"]).drop(
        "_bin"
    )
