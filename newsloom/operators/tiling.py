"""Partition vector groups of any size for the similarity join without missing a similar pair.

1. **Prefix keys.** A vector's keys are its rarest terms, up to the point where the remaining norm
   is below the threshold. By Cauchy-Schwarz, the rarest term that two similar vectors share is a
   key of both (Bayardo, Ma and Srikant, WWW 2007; Anastasiu and Karypis, ICDE 2014).
2. **Shards.** Each term belongs to one shard of its group, and a vector is routed to the shards of
   its keys. Co-occurring terms share a shard, so a vector is replicated a few times rather than
   once per key. The number of shards grows with the group. A very long vector would still reach
   hundreds of them, so long vectors are routed to separate shards with their few candidate matches.
3. **Tiles.** Rows are counted per shard, and oversized shards are split into tiles of bounded size
   that run as separate tasks. Within a tile, only vectors that share a key are multiplied.

Each vector is both a ``probe`` and a ``target`` unless the input has columns with these names.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_union,
    arrays_zip,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from newsloom import settings
from newsloom.operators.groups import group_key, map_groups
from newsloom.operators.kernels import Tile
from newsloom.operators.tfidf import TermRule
from newsloom.operators.vectors import VECTOR_COLUMNS
from newsloom.scratch import broadcast_if_small, materialize

# A similarity this far below a threshold still passes, so rounding errors do not affect results.
TOLERANCE = 1e-9

_TILE_KEY = ("shard", "tile_row", "tile_column")
_DEFAULTS = {"probe": True, "target": True, "copies": 1}

# A vector is long if its keys span more shards than this. Shard IDs for long vectors count down
# from _LAST_SHARD.
_MAX_SHARDS_PER_VECTOR = 32
_LAST_SHARD = 2**31 - 1


def key_threshold(threshold: float, approximate: bool) -> float:
    """Return the similarity threshold used to select prefix keys.

    Approximate mode uses the square root of the threshold, which needs far fewer and rarer keys.
    It still finds every pair above that root, and every pair whose shared terms carry equal weight
    in both vectors; only asymmetric pairs close to the threshold can be missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    return threshold**0.5 if approximate else threshold


def _find_long_vector_candidates(
    short_df: DataFrame, long_df: DataFrame, by: Sequence[str], threshold: float
):
    """Return the short vectors whose similarity upper bound reaches ``threshold``.

    The bound uses each term's maximum weight across the group's long vectors.
    """
    entries = inline(arrays_zip("terms", "weights")).alias("term", "weight")
    max_weights = (
        long_df.select(*by, entries)
        .groupBy(*by, "term")
        .agg(F.max("weight").alias("peak"))
    )
    candidates = (
        short_df.select(*by, "_row", entries)
        .join(broadcast_if_small(max_weights, "shuffle_hash"), [*by, "term"])
        .groupBy("_row")
        .agg(F.sum(col("weight") * col("peak")).alias("bound"))
        .filter(col("bound") >= threshold - 10 * TOLERANCE)
    )
    return materialize(
        short_df.join(
            broadcast_if_small(candidates.select("_row")), "_row", "left_semi"
        )
    )


def _route_long_vectors(
    short_df: DataFrame, long_df: DataFrame, by: Sequence[str], threshold: float
):
    """Hash-partition candidate matches into shards and replicate all long vectors to each shard.

    Each of these shards owns every term.
    """
    candidates = _find_long_vector_candidates(
        short_df, long_df, by, threshold
    ).withColumn("_long", lit(False))
    combined = candidates.unionByName(long_df.withColumn("_long", lit(True)))
    n_parts = (
        floor(2 * count_if(~col("_long")) / settings.tile_size(long_df.sparkSession))
        + 1
    )
    part_counts = broadcast_if_small(
        combined.groupBy(group_key(by)).agg(n_parts.alias("_n_parts"))
    )
    all_parts = sequence(lit(0), col("_n_parts") - 1)
    hashed_part = array(pmod(xxhash64("_row"), "_n_parts"))
    return (
        combined.select("*", group_key(by))
        .join(part_counts, "_group")
        .withColumn(
            "_part", explode(when(col("_long"), all_parts).otherwise(hashed_part))
        )
        .withColumn("shard", (_LAST_SHARD - col("_part")).cast("int"))
        .withColumn("shards", array_repeat("shard", F.size("terms")))
        .select(*long_df.columns)
    )


def route(
    vectors: DataFrame, by: Sequence[str], threshold: float, approximate: bool = False
) -> DataFrame:
    """Return one row per vector and ``shard``, such that any two similar vectors share a shard."""
    prefix_threshold = key_threshold(threshold, approximate)

    def extend_prefix(acc: Column, weight: Column) -> Column:
        updated = array(acc[0] + 1, acc[1] - weight * weight)
        return when(
            acc[1] >= prefix_threshold**2 - 10 * TOLERANCE, updated
        ).otherwise(acc)

    n_keys = aggregate("weights", lit([0.0, 1.0]), extend_prefix)[0].cast("int")
    defaults = {
        name: lit(value)
        for name, value in _DEFAULTS.items()
        if name not in vectors.columns
    }
    key_shards = array_distinct(F.slice("shards", 1, n_keys))
    sharded = vectors.withColumns(
        {"shard": key_shards, "_row": monotonically_increasing_id()}
    )
    materialized = materialize(sharded).withColumns(defaults)
    n_long = materialized.filter(F.size("shard") > _MAX_SHARDS_PER_VECTOR).count()
    # Long vectors are replicated across the rows and columns of their own tile grid, which must
    # cost less than routing them normally.
    is_long = F.size(
        "shard"
    ) > _MAX_SHARDS_PER_VECTOR + 2 * n_long // settings.tile_size(
        materialized.sparkSession
    )
    short_df = materialized.filter(~is_long)
    routed = short_df.withColumn("shard", explode("shard"))
    if n_long:
        routed = routed.unionByName(
            _route_long_vectors(short_df, materialized.filter(is_long), by, threshold)
        )
    return routed.drop("_row")


def find_oversized_shards(routed: DataFrame, by: Sequence[str]) -> DataFrame | None:
    """Return shards larger than a tile with ``n_probes`` and ``n_targets``, or None if all fit."""
    oversized = (
        routed.groupBy(*by, "shard")
        .agg(count_if("probe").alias("n_probes"), count_if("target").alias("n_targets"))
        .filter(
            greatest("n_probes", "n_targets") > settings.tile_size(routed.sparkSession)
        )
    )
    return None if oversized.isEmpty() else broadcast_if_small(oversized)


def assign_single_tile(routed: DataFrame) -> DataFrame:
    """Assign all rows of each shard to a single tile."""
    return routed.withColumns({"tile_row": lit(0), "tile_column": lit(0)})


def split_into_tiles(
    routed: DataFrame, by: Sequence[str], symmetric: bool
) -> DataFrame:
    """Assign rows to tiles so that each probe-target pair in a shard appears in exactly one tile.

    Probes are hashed to the rows of a grid and targets to its columns. If every vector is both
    (``symmetric``), only the upper triangle of the grid is needed.
    """
    oversized = find_oversized_shards(routed, by)
    if oversized is None:
        return assign_single_tile(routed)
    size = settings.tile_size(routed.sparkSession)
    n_rows, n_columns = (
        ceil(col(n) / size).cast("int") for n in ("n_probes", "n_targets")
    )
    row = pmod("slot", n_rows)
    column = pmod("slot", n_columns)

    def get_cells(
        role_col: str, length: Column, cell_at: Callable[[Column], tuple]
    ) -> Column:
        cells = transform(sequence(lit(0), length - 1), lambda i: array(*cell_at(i)))
        return when(col(role_col), cells).otherwise(array())

    cells = array_union(
        get_cells("probe", n_columns, lambda i: (row, i)),
        get_cells("target", n_rows, lambda i: (i, column)),
    )
    tiled = (
        routed.join(oversized, [*by, "shard"], "left")
        .fillna(1, ["n_probes", "n_targets"])
        .filter(least("n_probes", "n_targets") > 0)
        .withColumn("slot", F.hash("id", "terms"))
        .withColumn("cell", explode(cells))
        .withColumns({"tile_row": col("cell")[0], "tile_column": col("cell")[1]})
        .withColumn("probe", col("probe") & (col("tile_row") == row))
        .withColumn("target", col("target") & (col("tile_column") == column))
        .select(*routed.columns, "tile_row", "tile_column")
    )
    if symmetric:
        tiled = tiled.filter(col("tile_row") <= col("tile_column"))
    # Equal-sized tiles vary widely in cost, so run several tasks per core to balance the load.
    return tiled.repartition(
        settings.cpu_bound_task_count(routed.sparkSession), *by, *_TILE_KEY
    )


def _vector_tile(rows: pa.Table) -> Tile:
    rows = rows.sort_by("id")
    terms, weights, shards = (rows[name].combine_chunks() for name in VECTOR_COLUMNS)
    return Tile(
        ids=rows["id"].to_numpy(),
        row=terms.value_parent_indices().to_numpy(),
        term=terms.flatten().dictionary_encode().indices.to_numpy().astype(np.int64),
        weight=weights.flatten().to_numpy(),
        owned=shards.flatten().to_numpy() == rows["shard"][0].as_py(),
        **{name: rows[name].to_numpy() for name in ("probe", "target")},
        copies=rows["copies"].to_numpy().astype(np.int64),
    )


def group_tile(group: pa.Table, rule: TermRule, ids: np.ndarray) -> Tile:
    """Build a single tile from an entire small group of tokenized documents."""
    fitted = rule.weigh(group)
    return Tile(ids, fitted.doc, fitted.term, fitted.weight)


def map_tiles(
    tiled: DataFrame,
    by: Sequence[str],
    work: Callable[[Tile], Iterator[dict]],
    columns: str,
) -> DataFrame:
    """Apply ``work`` to each tile. It must yield dicts of arrays matching the DDL ``columns``."""
    rows = tiled.select(*by, *_TILE_KEY, "id", *_DEFAULTS, *VECTOR_COLUMNS)
    results = map_groups(
        rows, [*by, *_TILE_KEY], lambda tile: work(_vector_tile(tile)), columns
    )
    return results.drop(*_TILE_KEY)
