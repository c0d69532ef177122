"""Story clustering with DBSCAN (Ester et al., KDD 1996) on the cosine distance of TF-IDF vectors.

A document is a *core* point if it has at least ``min_samples`` neighbours, counting itself.
Clusters are the connected components of core points, numbered from 0 in order of their first core
point. A non-core neighbour of a core point is a *border* point and gets the lowest adjacent cluster
ID. All other documents are noise, labelled -1.

Groups that fit in one tile are clustered locally. Larger groups use `newsloom.operators.density`,
which produces the same labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from newsloom.operators.components import MAX_CONTRACTIONS
from newsloom.operators.density import (
    SETTING,
    SETTING_SCHEMA,
    Grid,
    density_links,
    measure_density,
    resolve_links,
    with_setting,
)
from newsloom.operators.groups import map_groups
from newsloom.operators.ordering import number_rows
from newsloom.operators.tfidf import (
    STORY_TERMS,
    TermRule,
    document_key,
    split_documents,
    tokenize,
)
from newsloom.operators.tiling import group_tile
from newsloom.operators.vectors import (
    collapse_duplicates,
    document_vectors,
    fingerprint,
)
from newsloom.scratch import broadcast_if_small, materialize

NOISE = -1


@dataclass(frozen=True)
class ClusteringConfig:
    """Parameters for clustering documents into stories.

    ``eps`` is the maximum cosine distance between neighbours. ``approximate`` compares fewer pairs,
    so a story may split or lose members, but two stories never merge.
    """

    eps: float = 0.3
    min_samples: int = 2
    terms: TermRule = STORY_TERMS
    approximate: bool = False
    max_contractions: int = MAX_CONTRACTIONS

    def __post_init__(self):
        if not 0 <= self.eps < 1 or self.min_samples < 2:
            raise ValueError("A story needs 0 <= eps < 1 and min_samples >= 2.")

    def grid(self) -> Grid:
        return [(float(self.eps), self.min_samples)]


LOOSE = ClusteringConfig()
DENSE = ClusteringConfig(min_samples=6)


def _assign_cluster_ids(members: DataFrame, by: Sequence[str]) -> DataFrame:
    members = materialize(members.select(*by, "id", "component", "member_kind"))
    roots = members.filter(col("id") == col("component")).select(*by, "component")
    cluster_ids = number_rows(roots, by, start=0, cluster_id=["component"])
    return members.join(broadcast_if_small(cluster_ids), [*by, "component"]).select(
        *by, "id", col("cluster_id").cast("int"), "member_kind"
    )


def dbscan(edges: DataFrame, by: Sequence[str], min_samples: int = 2) -> DataFrame:
    """Run DBSCAN on precomputed neighbour pairs ``(src, dst)`` from any distance metric.

    Returns labels for `attach_clusters`.
    """
    constants = {
        "eps": 0.0,
        "min_samples": min_samples,
        "src_copies": 1,
        "dst_copies": 1,
    }
    links = (
        edges.filter(col("src") != col("dst"))
        .select(*by, "src", "dst", lit(False).alias("dense"))
        .withColumns({name: lit(value) for name, value in constants.items()})
    )
    return _assign_cluster_ids(resolve_links(links, by, min_samples), by)


def attach_clusters(
    documents: DataFrame, labels: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``cluster_id`` and ``member_kind`` to documents, marking unlabelled ones as noise."""
    labelled = documents.join(labels, list(join_keys), "left")
    return labelled.fillna({"cluster_id": NOISE, "member_kind": "noise"})


def _cluster_small_groups(
    tokens: DataFrame, by: Sequence[str], order: Sequence[str], rule: ClusteringConfig
) -> DataFrame:
    def cluster_group(group: pa.Table) -> Iterator[dict]:
        indices = pc.sort_indices(group, [(name, "ascending") for name in order])
        tile = group_tile(
            group.select(["tokens"]).take(indices), rule.terms, np.arange(len(indices))
        )
        (density,) = measure_density(tile, rule.grid(), rule.approximate)
        cluster_id = density.clusters()
        kind = np.select(
            [density.is_core(), cluster_id > NOISE], ["core", "border"], "noise"
        )
        yield {"row": indices, "cluster_id": cluster_id, "member_kind": kind}

    keep_cols = [name for name in document_key(tokens) if name not in by]
    return map_groups(
        tokens, by, cluster_group, "cluster_id INT, member_kind STRING", keep_cols
    )


def _cluster_texts(
    texts: DataFrame, by: Sequence[str], rule: ClusteringConfig, grid: Grid
) -> DataFrame:
    points = document_vectors(texts, by, rule.terms)
    links = density_links(points, by, grid, rule.approximate)
    return resolve_links(links, by, max(m for _, m in grid), rule.max_contractions)


def _cluster_large_groups(
    tokens: DataFrame, by: Sequence[str], order: Sequence[str], rule: ClusteringConfig
) -> DataFrame:
    if [dtype for _, dtype in tokens.select(*order).dtypes] == ["bigint"]:
        numbered = tokens.withColumn("_id", col(order[0]))
    else:
        projected = tokens.select(*dict.fromkeys([*by, *order]), "tokens")
        numbered = number_rows(projected, by, _id=order)
    documents = numbered.select(*by, col("_id").alias("id"), "tokens")
    texts = materialize(collapse_duplicates(documents, by, ["tokens"]))
    labels = _assign_cluster_ids(_cluster_texts(texts, by, rule, rule.grid()), by)
    fingerprints = texts.select(*by, "id", fingerprint("tokens"))
    label_lookup = broadcast_if_small(fingerprints.join(labels, [*by, "id"]).drop("id"))
    keyed_docs = tokens.select(*document_key(tokens), fingerprint("tokens"))
    return attach_clusters(keyed_docs, label_lookup, [*by, "fingerprint"]).drop(
        "fingerprint"
    )


def cluster_tokens(
    tokens: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    rule: ClusteringConfig = LOOSE,
) -> DataFrame:
    """Cluster tokenized documents as in `cluster_documents`, replacing ``tokens`` with labels."""
    small_groups, large_groups = split_documents(tokens, by)
    labelled = _cluster_small_groups(small_groups, by, order, rule)
    if large_groups is None:
        return labelled
    return labelled.unionByName(_cluster_large_groups(large_groups, by, order, rule))


def cluster_documents(
    documents: DataFrame,
    by: Sequence[str] = ("spec_id",),
    order: Sequence[str] = ("seq",),
    rule: ClusteringConfig = LOOSE,
    keep_nouns: bool = False,
) -> DataFrame:
    """Cluster each group's documents by their ``nouns``, adding ``cluster_id`` and ``member_kind``.

    The ``order`` columns uniquely identify a document within its group and determine the order of
    core points. Articles with no nouns are dropped.
    """
    keep_cols = [name for name in documents.columns if keep_nouns or name != "nouns"]
    return cluster_tokens(tokenize(documents, *keep_cols), by, order, rule)


def _cluster_sizes(
    tokens: DataFrame, by: Sequence[str], grid: Grid, rule: ClusteringConfig
) -> DataFrame:
    """Return one row per parameter setting and cluster, with its ``size`` and ``cores`` count."""

    def compute_sizes(group: pa.Table) -> Iterator[dict]:
        tile = group_tile(group, rule.terms, group["id"].to_numpy())
        for setting, density in zip(grid, measure_density(tile, grid)):
            cluster_id = density.clusters()
            size = np.bincount(cluster_id[cluster_id > NOISE])
            cores = np.bincount(cluster_id[density.is_core()])
            yield with_setting(setting, {"size": size, "cores": cores})

    small_groups, large_groups = split_documents(tokens, by)
    sizes = map_groups(
        small_groups, by, compute_sizes, f"{SETTING_SCHEMA}, size BIGINT, cores BIGINT"
    )
    if large_groups is None:
        return sizes
    texts = materialize(collapse_duplicates(large_groups, by, ["tokens"]))
    core_copies = when(col("member_kind") == "core", col("copies"))
    return sizes.unionByName(
        _cluster_texts(texts, by, rule, grid)
        .join(texts, [*by, "id"])
        .groupBy(*by, *SETTING, "component")
        .agg(F.sum("copies").alias("size"), F.sum(core_copies).alias("cores"))
        .drop("component")
    )


def sweep_settings(
    tokens: DataFrame,
    by: Sequence[str],
    eps_values: Sequence[float],
    min_samples_values: Sequence[int],
    terms: TermRule = STORY_TERMS,
) -> DataFrame:
    """Count each group's clusters and core, border and noise points per parameter combination.

    ``tokens`` must contain the group columns, a ``bigint`` ``id`` and a ``tokens`` column.
    """
    configs = [
        ClusteringConfig(eps, m, terms)
        for eps, m in product(eps_values, min_samples_values)
    ]
    grid = sorted({setting for config in configs for setting in config.grid()})
    tokens = materialize(tokens)
    counts = (
        _cluster_sizes(tokens, by, grid, configs[0])
        .groupBy(*by, *SETTING)
        .agg(
            count("*").alias("n_clusters"),
            F.sum("cores").alias("n_core"),
            F.sum(col("size") - col("cores")).alias("n_border"),
            F.max("size").alias("largest_cluster"),
        )
    )
    grid_rows = [
        struct(*(lit(v).alias(k) for k, v in zip(SETTING, setting))) for setting in grid
    ]
    return (
        tokens.groupBy(*by)
        .count()
        .select("*", inline(array(*grid_rows)))
        .join(counts, [*by, *SETTING], "left")
        .fillna(0, ["n_clusters", "n_core", "n_border", "largest_cluster"])
        .withColumn("n_noise", col("count") - col("n_core") - col("n_border"))
        .drop("count")
    )
