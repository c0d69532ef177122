"""Compute connected components of many graphs at once, regardless of their size or diameter."""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from newsloom.operators.groups import map_groups, split_by_size
from newsloom.operators.kernels import union_sets
from newsloom.scratch import broadcast_if_small, materialize, materialize_step

MAX_CONTRACTIONS = 100

_log = logging.getLogger(__name__)


class NotConvergedError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def symmetrize_edges(edges: DataFrame, *keep_cols: str) -> DataFrame:
    """Emit each ``(src, dst)`` edge in both directions as ``(id, neighbor)``."""
    directions = (("src", "dst"), ("dst", "src"))
    pairs = [
        struct(col(a).alias("id"), col(b).alias("neighbor")) for a, b in directions
    ]
    return edges.select(*keep_cols, inline(array(*pairs)))


def _label_small_graphs(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    def label_graph(graph: pa.Table) -> Iterator[dict]:
        endpoints = np.concatenate([graph["src"].to_numpy(), graph["dst"].to_numpy()])
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(ids))
        union_sets(roots, *np.split(node_indices, 2))
        yield {"id": ids, "component": ids[roots]}

    return map_groups(edges, by, label_graph, "id BIGINT, component BIGINT")


def _contract(
    edges: DataFrame, by: Sequence[str], step: int
) -> tuple[DataFrame, DataFrame]:
    """Map each node to a representative and return the mapping and the contracted edges.

    The representative is the node itself or a neighbour. The first step picks the smallest ID,
    which collapses the star graphs that callers pass in. Later steps pick by a per-step hash, which
    shrinks any graph by a constant fraction (Bögeholz et al., ICDE 2020).
    """
    priority = xxhash64("neighbor", lit(step)) if step else col("neighbor")
    node_mapping = materialize(
        symmetrize_edges(edges, *by)
        .withColumn("neighbor", explode(array("id", "neighbor")))
        .groupBy(*by, "id")
        .agg(min_by("neighbor", priority).alias("moved_to"))
    )
    for endpoint in ("src", "dst"):
        lookup = broadcast_if_small(node_mapping).withColumnRenamed("id", endpoint)
        edges = (
            edges.join(lookup, [*by, endpoint])
            .drop(endpoint)
            .withColumnRenamed("moved_to", endpoint)
        )
    remaining_edges = edges.filter(col("src") != col("dst")).select(
        *by, least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return node_mapping, remaining_edges.distinct()


def _label_large_graphs(
    edges: DataFrame, by: Sequence[str], step: int, max_steps: int
) -> DataFrame:
    if step == max_steps:
        raise NotConvergedError(
            f"Components have not settled after {max_steps} contractions."
        )
    _log.info("Contracting the large graphs, step %d", step + 1)
    node_mapping, remaining_edges = _contract(edges, by, step)
    merged = _components(remaining_edges, by, step + 1, max_steps).withColumnRenamed(
        "id", "moved_to"
    )
    labels = node_mapping.join(
        broadcast_if_small(merged), [*by, "moved_to"], "left"
    ).select(*by, "id", coalesce("component", "moved_to").alias("component"))
    if step:
        return labels
    labels = materialize(labels)
    min_ids = labels.groupBy(*by, "component").agg(F.min("id").alias("smallest"))
    return labels.join(broadcast_if_small(min_ids), [*by, "component"]).select(
        *by, "id", col("smallest").alias("component")
    )


def _components(
    edges: DataFrame, by: Sequence[str], step: int, max_steps: int
) -> DataFrame:
    small, large = split_by_size(edges, by)
    if large is None:
        return _label_small_graphs(small, by)
    labels = materialize_step(
        edges.sparkSession, lambda: _label_large_graphs(large, by, step, max_steps)
    )
    return _label_small_graphs(small, by).unionByName(labels)


def connected_components(
    edges: DataFrame, by: Sequence[str], max_contractions: int = MAX_CONTRACTIONS
) -> DataFrame:
    """Label each node of the ``bigint`` edges ``(src, dst)`` with the smallest ID in its component.

    Returns the group columns, ``id`` and ``component``. Graphs whose measured size fits in one task
    are solved locally. Larger graphs are contracted with joins until they fit, so the number of
    steps is logarithmic in graph size rather than proportional to diameter.
    """
    return _components(edges, by, 0, max_contractions)
