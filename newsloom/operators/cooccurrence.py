"""Count co-occurrences in baskets: keywords per link, publishers per story, terms per article.

Only pairs that actually co-occur are generated. Items below the minimum count are filtered out
first, identical baskets are deduplicated and weighted, and large baskets are split into blocks
whose combinations run as separate tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from newsloom.scratch import broadcast_if_small, materialize

BLOCK_SIZE = 256


def _block_pairs(
    members: DataFrame, basket_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Return ``left`` and ``right`` item arrays whose cross products give each basket's pairs.

    When ``right`` is null, the items in ``left`` are paired with each other.
    """
    n_blocks = ceil(count("*") / block_size).cast("int").alias("n_blocks")
    large_baskets = (
        members.groupBy(*basket_cols).agg(n_blocks).filter(col("n_blocks") > 1)
    )
    blocks = materialize(
        members.join(broadcast_if_small(large_baskets), list(basket_cols), "left")
        .fillna({"n_blocks": 1})
        .groupBy(
            *basket_cols, "n_blocks", pmod(F.hash("item"), "n_blocks").alias("block")
        )
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    replicated = blocks.filter(col("n_blocks") > 1).withColumn(
        "partner", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    block, partner = col("block"), col("partner")
    tiles = replicated.withColumn("tile", sort_array(array(block, partner)))
    left = tiles.filter(block < partner).select(
        *basket_cols, "tile", col("items").alias("left")
    )
    right = tiles.filter(block > partner).select(
        *basket_cols, "tile", col("items").alias("right")
    )
    within_block = blocks.filter(size("items") > 1).select(
        *basket_cols, col("items").alias("left")
    )
    cross_block = left.join(right.hint("merge"), [*basket_cols, "tile"]).drop("tile")
    return cross_block.unionByName(within_block, allowMissingColumns=True)


def count_pairs(
    members: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    by: Sequence[str] = (),
    min_count: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Count item pairs that co-occur in at least ``min_count`` baskets within a group.

    ``members`` must have one row per group, basket and item, with no nulls. Returns the group
    columns, ``item_a`` < ``item_b``, ``n_both``, and the per-item counts ``n_a`` and ``n_b``.
    """
    members = materialize(
        members.select(*by, *basket_cols, col(item_col).alias("name"))
    )
    # Count pairs by integer ID, which takes far less space than item names.
    items = broadcast_if_small(
        members.groupBy(*by, "name")
        .count()
        .filter(col("count") >= min_count)
        .withColumn("item", monotonically_increasing_id())
    )
    encoded = members.join(items, [*by, "name"])
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    following_items = F.slice("left", col("at") + 2, size("left"))
    pair_counts = (
        _block_pairs(encoded, [*by, *basket_cols], block_size)
        .groupBy("left", "right")
        .agg(count("*").alias("weight"))
        .repartition(n_partitions)
        .select("*", posexplode("left").alias("at", "one"))
        .withColumn("other", explode(coalesce("right", following_items)))
        .groupBy(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        .agg(F.sum("weight").alias("n_both"))
        .filter(col("n_both") >= min_count)
    )
    item_struct = struct("name", "count")
    left_items = items.select(*by, col("item").alias("one"), item_struct.alias("x"))
    right_items = items.select(col("item").alias("other"), item_struct.alias("y"))
    decoded = pair_counts.join(left_items, "one").join(right_items, "other")
    a, b = least("x", "y"), greatest("x", "y")
    return decoded.select(
        *by,
        a["name"].alias("item_a"),
        b["name"].alias("item_b"),
        "n_both",
        a["count"].alias("n_a"),
        b["count"].alias("n_b"),
    )


def jaccard() -> Column:
    """Compute a counted pair's Jaccard similarity: baskets with both items / baskets with either."""
    return (col("n_both") / (col("n_a") + col("n_b") - col("n_both"))).alias("jaccard")
