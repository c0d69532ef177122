"""Prune comparisons between large clusters of near-duplicates in a shard using centroid bounds.

The ``mass`` column numbers large sets of vectors that are already known to form one cluster. A
cluster's *centroid* is its mean vector, restricted to terms that at least half its members contain.
A member's *margin* (``lead``) over another cluster is its dot product with its own centroid minus
that with the other centroid. Projected onto the line through two centroids, a member of each
cluster is separated by the sum of their margins divided by the centroid distance, which is a lower
bound on their true distance (Connor et al., "Hilbert Exclusion", TOIS 2016). One number per cluster
pair, the minimum margin, is therefore enough to prune all of a member's pairs with the other cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from newsloom.operators.ordering import top_n
from newsloom.scratch import broadcast_if_small, materialize

# Each member needs a dot product with every centroid in its shard. Further clusters are not pruned.
_MAX_CENTROIDS = 64


def _compute_margins(
    entries: DataFrame, centroids: DataFrame, shard_key: list[str], *key: str
) -> DataFrame:
    """Compute each vector's margin (``lead``) over every ``other`` cluster in its shard."""
    other_centroids = centroids.selectExpr(
        *shard_key, "term", "mass AS other", "weight AS pull"
    )
    vector_key = [*shard_key, "mass", "n_masses", *key]

    def dot_product(cluster: Column) -> Column:
        return zeroifnull(try_element_at("products", cluster))

    clusters = sequence(lit(1), "n_masses")
    margins = transform(
        clusters, lambda other: dot_product(col("mass")) - dot_product(other)
    )
    return (
        entries.join(other_centroids, [*shard_key, "term"], "left")
        .groupBy(*vector_key, zeroifnull("other").alias("other"))
        .agg(F.sum(col("weight") * col("pull")).alias("product"))
        .groupBy(*vector_key)
        .agg(
            map_from_entries(collect_list(struct("other", "product"))).alias("products")
        )
        .select(*shard_key, "mass", *key, posexplode(margins).alias("other", "lead"))
        .withColumn("other", col("other") + 1)
    )


def _find_prunable_members(
    members: DataFrame, shard_key: list[str], eps: float
) -> DataFrame:
    """Return the members that cannot have a neighbour in any larger cluster."""
    cluster_key = [*shard_key, "mass", "n_masses"]
    pair_key = [*shard_key, "mass", "other"]
    term_weights = inline(arrays_zip("terms", "weights")).alias("term", "weight")
    entries = members.select(*cluster_key, "count", "id", term_weights)
    centroids = broadcast_if_small(
        entries.groupBy(*cluster_key, "count", "term")
        .agg(count("*").alias("holders"), F.sum("weight").alias("total"))
        .filter("2 * holders >= count")
        .selectExpr(*cluster_key, "term", "total / count AS weight")
    )
    margins = materialize(_compute_margins(entries, centroids, shard_key, "id"))
    from_larger = margins.filter("mass < other").withColumnsRenamed({"mass": "larger"})
    min_margins = (
        from_larger.groupBy(*shard_key, "other", "larger")
        .agg(F.min("lead"))
        .toDF(*pair_key, "least")
    )
    # The margins of two centroids over each other sum to their squared distance.
    distances = (
        _compute_margins(centroids, centroids, shard_key)
        .groupBy(*shard_key, greatest("mass", "other"), least("mass", "other"))
        .agg(sqrt(greatest(F.sum("lead"), lit(0))))
        .toDF(*pair_key, "distance")
    )
    # Unit vectors at cosine distance eps are sqrt(2 * eps) apart; the tolerances allow for rounding.
    is_separated = (
        col("lead") + col("least") > math.sqrt(2 * eps + 1e-7) * col("distance") + 1e-6
    )
    return (
        margins.join(
            broadcast_if_small(min_margins.join(distances, pair_key)), pair_key
        )
        .groupBy(*shard_key, "mass", "id")
        .agg(count_if(is_separated).alias("n_cleared"))
        .filter(col("n_cleared") == col("mass") - 1)
        .select(*shard_key, "id", lit(True).alias("cleared"))
    )


def prune_cluster_probes(
    members: DataFrame, by: Sequence[str], eps: float, min_size: int
) -> DataFrame:
    """Set ``probe`` only for members of dense shards that may have an undiscovered neighbour.

    ``component`` identifies a core point's known cluster, if any. Pruning uses each shard's largest
    cluster and others with at least ``min_size`` members. Any two non-probing members are either in
    the same cluster or more than ``eps`` apart.
    """
    shard_key = [*by, "shard"]
    sizes = (
        members.filter(col("component").isNotNull())
        .groupBy(*shard_key, "component")
        .count()
    )
    ranked = top_n(
        sizes, shard_key, [desc("count"), "component"], _MAX_CENTROIDS, "mass"
    )
    large = ranked.filter((col("mass") == 1) | (col("count") >= min_size))
    n_clusters = F.max("mass").over(Window.partitionBy(*shard_key))
    clusters = materialize(large.withColumn("n_masses", n_clusters))
    labelled = members.join(
        broadcast_if_small(clusters), [*shard_key, "component"], "left"
    )
    if clusters.filter("mass > 1").isEmpty():
        return labelled.withColumn("probe", col("mass").isNull())
    prunable = broadcast_if_small(
        _find_prunable_members(labelled.filter("n_masses > 1"), shard_key, eps)
    )
    should_probe = col("cleared").isNull() & ~col("mass").eqNullSafe(1)
    return labelled.join(prunable, [*shard_key, "id"], "left").withColumn(
        "probe", should_probe
    )
