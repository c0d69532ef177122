"""Exact distributed DBSCAN for groups too large for one task.

The full set of neighbour pairs is never materialized. Exact duplicates collapse to one weighted
point, each tile of the similarity join emits a few *links* per point, and large clusters of
near-duplicates are first connected in small buckets. This avoids further comparisons within those
clusters and most comparisons between them (`newsloom.operators.masses`). A single join serves any
number of ``(eps, min_samples)`` settings.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    lit,
    pmod,
    when,
    xxhash64,
)

from newsloom import settings
from newsloom.operators import tiling
from newsloom.operators.components import (
    MAX_CONTRACTIONS,
    symmetrize_edges,
    connected_components,
)
from newsloom.operators.kernels import Density, Tile
from newsloom.operators.masses import prune_cluster_probes
from newsloom.operators.tiling import TOLERANCE, key_threshold
from newsloom.scratch import broadcast_if_small, materialize

Grid = Sequence[tuple[float, int]]

SETTING = ["eps", "min_samples"]
SETTING_SCHEMA = "eps DOUBLE, min_samples BIGINT"

_LINK_SCHEMA = (
    "src BIGINT, dst BIGINT, src_copies BIGINT, dst_copies BIGINT, dense BOOLEAN"
)


def _min_similarity(grid: Grid) -> float:
    return 1 - max(eps for eps, _ in grid)


def measure_density(tile: Tile, grid: Grid, approximate: bool = False) -> list[Density]:
    """Compare a tile's vectors once and return a density summary for each setting.

    Pairs are aggregated once per ``eps``, using its highest ``min_samples``.
    """
    densities = {
        eps: Density(tile, min_samples)
        for eps, min_samples in dict(sorted(grid)).items()
    }
    threshold = key_threshold(_min_similarity(grid), approximate)

    def is_connected(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.all([density.joined(a, b) for density in densities.values()], axis=0)

    for a, b, similarity in tile.blocks(
        _min_similarity(grid) - TOLERANCE, threshold, needless=is_connected
    ):
        for eps, density in densities.items():
            density.add(a, b, similarity >= 1 - eps - TOLERANCE)
    return [densities[eps].relaxed(min_samples) for eps, min_samples in grid]


def with_setting(setting: tuple[float, int], arrays: dict) -> dict:
    """Add constant ``eps`` and ``min_samples`` columns to a tile's results."""
    n_rows = len(next(iter(arrays.values())))
    return {
        name: np.full(n_rows, value) for name, value in zip(SETTING, setting)
    } | arrays


def _tile_links(
    tiled: DataFrame, by: Sequence[str], grid: Grid, approximate: bool
) -> DataFrame:
    def compute_links(tile: Tile) -> Iterator[dict]:
        for setting, density in zip(grid, measure_density(tile, grid, approximate)):
            yield with_setting(setting, density.links())

    return tiling.map_tiles(
        tiled, by, compute_links, f"{SETTING_SCHEMA}, {_LINK_SCHEMA}"
    )


def _split_skewed_shards(
    routed: DataFrame, skewed: DataFrame, by: Sequence[str], bucket_size: int
) -> DataFrame:
    """Hash-partition each skewed shard into small tiles using two salts, so the tiles overlap."""
    salts = when(col("n_probes").isNull(), lit([0])).otherwise(lit([0, 1]))
    n_buckets = coalesce(ceil(col("n_probes") / bucket_size), lit(1))
    return (
        routed.join(skewed, [*by, "shard"], "left")
        .withColumn("tile_row", explode(salts))
        .withColumn("tile_column", pmod(xxhash64("id", "shard", "tile_row"), n_buckets))
    )


def density_links(
    points: DataFrame, by: Sequence[str], grid: Grid, approximate: bool = False
) -> DataFrame:
    """Build a sparse set of links between vectors that clusters the same as all neighbour pairs."""
    routed = tiling.route(points, by, _min_similarity(grid), approximate)
    skewed = tiling.find_oversized_shards(routed, by)
    if skewed is None:
        return _tile_links(tiling.assign_single_tile(routed), by, grid, approximate)
    bucket_size = max(2, settings.tile_size(routed.sparkSession) // 16)
    links = materialize(
        _tile_links(
            _split_skewed_shards(routed, skewed, by, bucket_size), by, grid, approximate
        )
    )
    # Core points connected under the strictest setting are connected under every setting.
    eps_values, min_samples_values = zip(*grid)
    is_strictest = (col("eps") == min(eps_values)) & (
        col("min_samples") == max(min_samples_values)
    )
    components = connected_components(
        links.filter(is_strictest & col("dense")).select(*by, "src", "dst"), by
    )
    members = routed.join(skewed, [*by, "shard"], "left_semi")
    members = members.join(broadcast_if_small(components), [*by, "id"], "left")
    unresolved = prune_cluster_probes(members, by, max(eps_values), bucket_size)
    remaining_tiles = tiling.split_into_tiles(unresolved, by, symmetric=False)
    return links.unionByName(_tile_links(remaining_tiles, by, grid, approximate))


def _label_cores_and_borders(
    links: DataFrame, by: Sequence[str], max_contractions: int
) -> DataFrame:
    links = materialize(links)
    dense_links = links.filter("dense")
    sparse_links = links.filter(~col("dense"))
    is_src = col("id") == col("src")
    adjacency = materialize(
        symmetrize_edges(sparse_links, *sparse_links.columns)
        .select(
            *by,
            "id",
            "neighbor",
            when(is_src, col("src_copies")).otherwise(col("dst_copies")).alias("own"),
            (col("src_copies") + col("dst_copies")).alias("both"),
        )
        .distinct()
    )
    n_neighbors = first("own") + F.sum(col("both") - col("own"))
    neighbor_counts = adjacency.groupBy(*by, "id").agg(n_neighbors.alias("reach"))
    cores = broadcast_if_small(
        neighbor_counts.filter(col("reach") >= col("min_samples"))
        .select(*by, "id")
        .union(dense_links.select(*by, "src"))
        .distinct()
    )
    edges_to_cores = adjacency.join(
        cores.withColumnRenamed("id", "neighbor"), [*by, "neighbor"], "semi"
    )
    core_edges = (
        dense_links.select(*by, "src", "dst")
        .union(
            edges_to_cores.join(cores, [*by, "id"], "semi").select(
                *by, "id", "neighbor"
            )
        )
        .union(cores.select(*by, "id", "id"))
        .distinct()
    )
    clusters = materialize(connected_components(core_edges, by, max_contractions))
    borders = (
        edges_to_cores.join(cores, [*by, "id"], "anti")
        .join(
            broadcast_if_small(clusters).withColumnRenamed("id", "neighbor"),
            [*by, "neighbor"],
        )
        .groupBy(*by, "id")
        .agg(F.min("component").alias("component"), lit("border").alias("member_kind"))
    )
    return clusters.withColumn("member_kind", lit("core")).unionByName(borders)


def resolve_links(
    links: DataFrame,
    by: Sequence[str],
    min_samples: int,
    max_contractions: int = MAX_CONTRACTIONS,
) -> DataFrame:
    """Label clustered points per setting with ``member_kind`` and ``component`` (smallest core ID).

    ``min_samples`` must be the largest value in ``links``. If it is 2, every linked point is a
    core point.
    """
    group_cols = [*by, *SETTING]
    if min_samples > 2:
        return _label_cores_and_borders(links, group_cols, max_contractions)
    # Deduplicate first: a pair is emitted by every shard it shares, and graphs are split by size.
    edges = links.select(*group_cols, "src", "dst").distinct()
    cores = connected_components(edges, group_cols, max_contractions)
    return cores.withColumn("member_kind", lit("core"))
