"""Story cohesion and silhouette scores (Rousseeuw, 1987), without pairwise article comparisons.

An article's mean similarity to a cluster's members equals its dot product with the centroid. Small
searches are scored in a single task. For large searches, articles and centroids are split into
blocks. Each pair of blocks is a bounded task that receives only terms shared by multiple clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom import settings
from newsloom.operators.groups import map_groups_with_lookup, union_with_lookup
from newsloom.operators.kernels import SparseMatrix, sparse_products, to_sparse_matrices
from newsloom.operators.members import MEMBER_KEY, MemberVectors, compute_member_weights
from newsloom.operators.stories import STORY_KEY, cluster_members, story_sums
from newsloom.operators.tfidf import STORY_TERMS, TermRule
from newsloom.operators.tiling import TOLERANCE
from newsloom.scratch import broadcast_if_small, materialize

_TILE_KEY = ["spec_id", "tile_row", "tile_column"]


def _max_other_similarity(
    articles: SparseMatrix,
    labels: np.ndarray,
    means: SparseMatrix,
    cluster_ids: np.ndarray,
):
    """Return each article's maximum dot product with the centroid of any other cluster."""
    max_similarity = np.zeros(articles.size)
    for rows, products in sparse_products(articles, means):
        max_similarity[rows] = products.max(
            axis=1, initial=0, where=labels[rows, None] != cluster_ids
        )
    return max_similarity


def _score_small(members: MemberVectors) -> dict:
    sums = members.sums
    means = sums._replace(weight=sums.weight / members.sizes[sums.row])
    other_similarity = _max_other_similarity(
        members.vectors, members.cluster_id, means, members.stories
    )
    return members.typicality() | {"other": other_similarity}


def _score_tile(articles: pa.Table, means: pa.Table) -> Iterator[dict]:
    labels, cluster_ids = (
        table["cluster_id"].to_numpy() for table in (articles, means)
    )
    left, right = to_sparse_matrices(articles, means)
    yield {
        "row": np.arange(len(articles)),
        "other": _max_other_similarity(left, labels, right, cluster_ids),
    }


def _assign_tiles(articles: DataFrame, means: DataFrame, sizes: DataFrame) -> DataFrame:
    """Replicate each article across a row of its search's grid and each centroid down a column."""
    spark = articles.sparkSession
    grid = broadcast_if_small(
        sizes.groupBy("spec_id").agg(
            ceil(F.sum("n_articles") / settings.tile_size(spark)).alias("n_tile_row"),
            ceil(count("*") / settings.tile_size(spark)).alias("n_tile_column"),
        )
    )

    def replicate(
        vectors: DataFrame, key_col: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return vectors.join(grid, "spec_id").select(
            *vectors.columns,
            pmod(xxhash64(key_col), f"n_{hash_axis}").alias(hash_axis),
            explode(sequence(lit(0), col(f"n_{replica_axis}") - 1)).alias(replica_axis),
        )

    return union_with_lookup(
        replicate(articles, "seq", "tile_row", "tile_column"),
        replicate(means, "cluster_id", "tile_column", "tile_row"),
    ).repartition(settings.cpu_bound_task_count(spark), *_TILE_KEY)


def _score_large(weights: DataFrame, sizes: DataFrame) -> DataFrame:
    weights = materialize(weights)
    term_key = ["spec_id", "term"]
    sums = materialize(story_sums(weights))
    shared_terms = (
        sums.groupBy(*term_key).agg((count("*") > 1).alias("shared")).filter("shared")
    )
    sums = materialize(sums.join(broadcast_if_small(shared_terms), term_key, "left"))
    vector = collect_list(when(col("shared"), struct("term", "weight"))).alias("vector")
    vector_cols = col("vector.term").alias("terms"), col("vector.weight").alias(
        "weights"
    )
    articles = materialize(
        weights.join(broadcast_if_small(sums), [*STORY_KEY, "term"])
        .groupBy(*MEMBER_KEY)
        .agg(F.sum(col("weight") * col("total")).alias("typicality"), vector)
        .select(*MEMBER_KEY, "typicality", *vector_cols)
    )
    means = (
        sums.filter("shared")
        .join(broadcast_if_small(sizes), STORY_KEY)
        .withColumn("weight", col("total") / col("n_articles"))
        .groupBy(*STORY_KEY)
        .agg(vector)
        .select(*STORY_KEY, *vector_cols)
    )
    tiles = _assign_tiles(articles.drop("typicality"), means, sizes)
    tile_scores = map_groups_with_lookup(
        tiles, _TILE_KEY, _score_tile, "other DOUBLE", ["cluster_id", "seq"]
    )
    return (
        articles.select(*MEMBER_KEY, "typicality", lit(0.0).alias("other"))
        .unionByName(tile_scores.select(*MEMBER_KEY, "other"), allowMissingColumns=True)
        .groupBy(*MEMBER_KEY)
        .agg(F.max("typicality").alias("typicality"), F.max("other").alias("other"))
    )


def story_quality(clustered: DataFrame, rule: TermRule = STORY_TERMS) -> DataFrame:
    """Compute each story's ``cohesion``, ``silhouette`` and count of members closer to another story.

    Cohesion is the mean pairwise member similarity. Silhouette is null if a search has only one story.
    """
    clustered = materialize(clustered)
    sizes = (
        cluster_members(clustered)
        .groupBy(*STORY_KEY)
        .agg(count("*").alias("n_articles"))
    )
    sizes = materialize(sizes)
    size = col("n_articles")
    schema = "cluster_id INT, seq BIGINT, typicality DOUBLE, other DOUBLE"
    scores, large_search_weights = compute_member_weights(
        clustered, rule, _score_small, schema
    )
    if large_search_weights is not None:
        scores = scores.unionByName(_score_large(large_search_weights, sizes))
    # The cluster's vector sum includes the article itself, so subtract its self-similarity of 1.
    intra_dist = greatest(
        1 - (col("typicality") - 1) / greatest(size - 1, lit(1)), lit(0)
    )
    inter_dist = 1 - col("other")
    silhouette = zeroifnull(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
    )
    story_counts = sizes.groupBy("spec_id").agg(count("*").alias("n_stories"))
    stories = broadcast_if_small(
        sizes.join(broadcast_if_small(story_counts), "spec_id")
    )
    return (
        scores.join(stories, STORY_KEY)
        .groupBy(*STORY_KEY, "n_articles")
        .agg(
            avg(1 - intra_dist).alias("cohesion"),
            avg(when(col("n_stories") > 1, silhouette)).alias("silhouette"),
            count_if(intra_dist > inter_dist + TOLERANCE).alias("n_misplaced"),
        )
    )
