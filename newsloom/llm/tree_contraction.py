"""Compute subtree sums over a forest using tree contraction (Miller and Reif, FOCS 1985).

Each round takes one join. *Compress* shortens chains by splicing out up to half of the single-child
nodes, and *rake* removes the leaves. A removed node's weights are added to its parent, so a subtree
sum always equals the root's weight plus the sums of its remaining children. The number of rounds
is logarithmic in the size of the forest, regardless of its depth.

Expansion then undoes the rounds in reverse order. A raked node already has its full sum, while a
spliced node adds the sum of the child it had when it was removed. Children are aggregated before
being joined to their parent and all join keys are unique, so there is no limit on fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    getbit,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.llm.rows import store, store_step


def _single_node_agg(forest: DataFrame, col_name: str) -> Column:
    """Aggregate to the node in ``col_name`` if the group has exactly one, otherwise null.

    Aggregating each field separately lets Spark use hash aggregation; a struct would force a sort.
    """
    fields = forest.schema["node"].dataType.names
    node = struct(*(F.min(col(col_name)[field]).alias(field) for field in fields))
    return when(count(col_name) == 1, node)


def with_children(forest: DataFrame) -> DataFrame:
    """Add ``n_children`` to each ``node``, and ``child`` for nodes with exactly one child."""
    edges = forest.selectExpr("parent AS node", "node AS child")
    child_stats = edges.groupBy("node").agg(
        count("*").alias("n_children"), _single_node_agg(forest, "child").alias("child")
    )
    return forest.join(child_stats, "node", "left").fillna({"n_children": 0})


def _is_leaf() -> Column:
    return col("n_children") == 0


def _choose_splices(forest: DataFrame, round_no: int) -> DataFrame:
    """Mark chain nodes as ``spliced`` when their priority exceeds that of both neighbours.

    Adjacent nodes are therefore never both spliced. Prioritizing by one bit of the depth halves
    chains from the original forest, and a hash tie-breaker randomly shortens all other chains.
    """

    def priority(col_name: str) -> Column:
        depth_bit = getbit(col(col_name)["depth"], lit(round_no % 64))
        return array(depth_bit, xxhash64(lit(round_no), col_name))

    in_chain = (col("n_children") == 1) & col("parent").isNotNull()
    is_local_max = (priority("node") > priority("parent")) & (
        priority("node") > priority("child")
    )
    return forest.withColumn("spliced", in_chain & is_local_max)


def _rake(forest: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Emit parent updates for unspliced nodes: weights for leaves, a child reference otherwise."""
    return forest.filter("NOT spliced").select(
        col("parent").alias("node"),
        when(~_is_leaf(), col("node")).alias("child"),
        *(when(_is_leaf(), col(name)).alias(name) for name in weight_cols),
    )


def _compress(forest: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Emit updates that link each spliced node's parent and child and move its weights up."""
    spliced = forest.filter("spliced")
    parent_updates = spliced.selectExpr("parent AS node", "child", *weight_cols)
    child_updates = spliced.selectExpr("child AS node", "parent AS grandparent")
    return parent_updates.unionByName(child_updates, allowMissingColumns=True)


def _next_round(forest: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Apply one round of rake and compress.

    A leaf whose parent was spliced out is marked ``held_over`` and later raked into its new parent.
    """
    updates = (
        _rake(forest, weight_cols)
        .unionByName(_compress(forest, weight_cols), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            count("child").alias("n_children"),
            *(
                _single_node_agg(forest, name).alias(name)
                for name in ("child", "grandparent")
            ),
            struct(*(F.sum(name).alias(name) for name in weight_cols)).alias("handed"),
        )
    )
    return (
        forest.filter("NOT spliced")
        .select("node", "parent", *weight_cols, _is_leaf().alias("held_over"))
        .join(updates, "node", "left")
        .filter("NOT held_over OR grandparent IS NOT NULL")
        .withColumns(
            {name: col(name) + zeroifnull(col("handed")[name]) for name in weight_cols}
        )
        .withColumn("parent", coalesce("grandparent", "parent"))
        .drop("grandparent", "handed")
    )


def contract(forest: DataFrame, weight_cols: Sequence[str]) -> list[DataFrame]:
    """Return the forest at the start of each contraction round. The last contains only roots."""
    rounds = [_choose_splices(forest.withColumn("held_over", lit(False)), 0)]
    while not rounds[-1].filter(~_is_leaf()).isEmpty():
        rounds.append(
            _choose_splices(store(_next_round(rounds[-1], weight_cols)), len(rounds))
        )
    return rounds


def _undo_round(
    resolved: DataFrame, forest: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Extend ``resolved`` with the subtree sums of the nodes raked or spliced in one round.

    A leaf is emitted only for the first round in which it is a leaf. In later rounds it is used
    only to compute its parent's sum.
    """
    parent = col("above")
    leaves = forest.filter(_is_leaf()).select("node", *weight_cols, "held_over")
    spliced = forest.filter("spliced").select("child", struct("node", *weight_cols))
    node_row = struct(when(~col("held_over"), col("node")).alias("node"), *weight_cols)
    sums = ((parent[name] + col(name)).alias(name) for name in weight_cols)
    return (
        resolved.withColumn("held_over", lit(False))
        .union(leaves)
        .join(spliced.toDF("node", "above"), "node", "left")
        .select(inline(array(node_row, struct(parent["node"].alias("node"), *sums))))
        .filter(col("node").isNotNull())
    )


def expand(rounds: Sequence[DataFrame], weight_cols: Sequence[str]) -> DataFrame:
    """Undo the contraction rounds and return every ``node`` with its subtree sums.

    Each step reads the previous one once, so the result is a single plan over the stored rounds.
    """
    resolved = rounds[-1].select("node", *weight_cols)
    for forest in reversed(rounds[:-1]):
        resolved = _undo_round(resolved, forest, weight_cols)
    return resolved


def subtree_sums(forest: DataFrame, **weights: Column) -> DataFrame:
    """Sum each weight over every ``node`` and its descendants, as one ``bigint`` column per weight.

    ``forest`` must be a materialized result of `with_children`. ``node`` and ``parent`` are structs
    with a ``bigint`` field ``depth``; ``parent`` is null for roots. Null weights count as 0.
    """
    tree_cols = ["node", "parent", "n_children", "child"]
    weight_cols = [f"weight_{n}" for n in range(len(weights))]
    weight_exprs = (zeroifnull(weight.cast("bigint")) for weight in weights.values())
    weighted = forest.select(*tree_cols, *weight_exprs).toDF(*tree_cols, *weight_cols)
    sums = store_step(
        forest.sparkSession,
        lambda: expand(contract(weighted, weight_cols), weight_cols),
    )
    return sums.toDF("node", *weights)
