"""Prefix trie of conversation turns, for measuring shared prefixes and deduplication savings.

A node ID consists of its depth and a 128-bit hash: the XOR of the turns on its path, each hashed
with its position (Zobrist, 1970). All IDs can therefore be computed without a level-by-level
traversal, and a parent ID is obtained by XORing out the last turn. Subtree sums are computed by
`newsloom.llm.tree_contraction`.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    octet_length,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom import settings
from newsloom.llm.rows import materialize_lookup, store, store_step
from newsloom.llm.tree_contraction import subtree_sums, with_children
from newsloom.operators.groups import split_by_size
from newsloom.operators.ordering import distributed_row_number, number_rows

_TURN_ORDER = ["turn", "role", "text"]
_HASH_FIELDS = ("high", "low")
_PAGE_BITS = 12
_DIGESTS_PER_BATCH = 4096


class PrefixTrie(NamedTuple):
    """A trie stored as three DataFrames that share the join key ``node``.

    ``nodes`` has one row per ``node`` with its ``parent``, ``depth`` and ``n_children``.
    ``n_convs`` is the number of conversations with that prefix, ``conv_id`` is their minimum ID,
    and ``parent_conv_id`` is the parent's ``conv_id``. ``n_leaves`` and ``saved_bytes`` (text bytes
    saved by storing shared turns once) are summed over the subtree, including the node itself.

    ``turns`` has one row per turn with its ``conv_id``, one-based ``depth``, ``role``, ``text`` and
    ``node``. Look up a node's text here by the node's ``conv_id`` and ``depth``.

    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    turns: DataFrame
    ends: DataFrame


def _make_node_id(*parts: Column) -> Column:
    fields = zip(parts, ("depth", *_HASH_FIELDS), strict=True)
    return struct(*(part.cast("bigint").alias(name) for part, name in fields))


def _valid_turns(conversations: DataFrame) -> DataFrame:
    filled_cols = (
        coalesce(col(n).cast("string"), lit("")).alias(n) for n in ("role", "text")
    )
    turns = conversations.select(col("conv_id").cast("bigint"), "turn", *filled_cols)
    return turns.filter(col("conv_id").isNotNull())


def order_turns(conversations: DataFrame) -> DataFrame:
    """Number each conversation's turns in the order used by `build_prefix_trie`.

    Returns ``conv_id``, one-based ``depth``, ``role`` and ``text``.
    """
    return number_rows(
        _valid_turns(conversations), ["conv_id"], depth=_TURN_ORDER
    ).drop("turn")


def _with_hashes(turns: DataFrame) -> DataFrame:
    return turns.withColumns(
        {h: xxhash64(lit(h), "depth", "role", "text") for h in _HASH_FIELDS}
    )


def _scan_blocks(hashed_turns: DataFrame, block_keys: list[str]) -> DataFrame:
    """Compute ``node`` and ``parent`` IDs from each block's running XOR and carry-in hashes."""
    prefix_window = Window.partitionBy(*block_keys).orderBy("depth")
    node_hashes = (
        bit_xor(h).over(prefix_window).bitwiseXOR(zeroifnull(f"{h}_carry"))
        for h in _HASH_FIELDS
    )
    parent_hashes = (col("node")[h].bitwiseXOR(col(h)) for h in _HASH_FIELDS)
    node = _make_node_id(col("depth"), *node_hashes)
    parent = _make_node_id(col("depth") - 1, *parent_hashes)
    turns_with_ids = hashed_turns.withColumn("node", node).withColumn("parent", parent)
    return turns_with_ids.select(
        "conv_id", "depth", "role", "text", "size", "node", "parent"
    )


def _hash_short_conversations(turns: DataFrame) -> DataFrame:
    """Sort, hash and scan conversations that fit in one task, using a single shuffle."""
    depth = row_number().over(Window.partitionBy("conv_id").orderBy(*_TURN_ORDER))
    hashed_turns = _with_hashes(turns.withColumn("depth", depth.cast("bigint")))
    return _scan_blocks(
        hashed_turns.withColumns({f"{h}_carry": lit(0) for h in _HASH_FIELDS}),
        ["conv_id"],
    )


def _hash_long_conversations(turns: DataFrame) -> DataFrame:
    """Hash conversations too large for one task, using a distributed sort and a blockwise scan."""
    block = expr(f"(depth - 1) div {settings.max_group_rows(turns.sparkSession)}")
    numbered_turns = distributed_row_number(turns, ["conv_id"], _TURN_ORDER, "depth")
    hashed_turns = _with_hashes(numbered_turns).withColumn("block", block)
    carry_window = Window.partitionBy("conv_id").orderBy("block")
    carries = (
        hashed_turns.groupBy("conv_id", (col("block") + 1).alias("block"))
        .agg(*(bit_xor(h).alias(h) for h in _HASH_FIELDS))
        .withColumns(
            {f"{h}_carry": bit_xor(h).over(carry_window) for h in _HASH_FIELDS}
        )
        .drop(*_HASH_FIELDS)
    )
    block_keys = ["conv_id", "block"]
    return _scan_blocks(
        hashed_turns.join(materialize_lookup(carries), block_keys, "left"), block_keys
    )


def _assign_prefix_ids(conversations: DataFrame) -> DataFrame:
    """Return the turns with ``depth``, ``size``, ``node`` and ``parent`` added."""
    turns = _valid_turns(conversations).withColumn("size", octet_length("text"))
    short_convs, long_convs = split_by_size(turns, ["conv_id"])
    return (
        _hash_short_conversations(short_convs)
        if long_convs is None
        else _hash_short_conversations(short_convs).union(
            _hash_long_conversations(long_convs)
        )
    )


def _compute_node_stats(paths: DataFrame) -> DataFrame:
    node_counts = paths.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    nodes = store_step(paths.sparkSession, lambda: with_children(store(node_counts)))
    subtree_stats = subtree_sums(
        nodes,
        n_leaves=col("n_children") == 0,
        saved_bytes=(col("n_convs") - 1) * col("size"),
    )
    # A parent with only one conversation has the same conv_id as its child, so it needs no lookup.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS least_above"
    )
    parent_conv_id = when(col("depth") > 0, coalesce("least_above", "conv_id"))
    return (
        nodes.join(materialize_lookup(shared_parents), "parent", "left")
        .join(subtree_stats.hint("merge"), "node")
        .select(
            *(
                "node",
                "parent",
                "conv_id",
                "depth",
                parent_conv_id.alias("parent_conv_id"),
            ),
            *("n_convs", "n_children", "n_leaves", "saved_bytes"),
        )
    )


def build_prefix_trie(
    conversations: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct conversation prefix is a node. The root is at depth 0 and has no text.
    ``conv_ids`` may list additional conversations; those without turns end at the root.

    Null roles and texts are treated as empty strings. Texts are compared by hash, without
    truncation. Turns are ordered by ``turn`` (nulls first), then role and text, and duplicate rows
    count as separate turns. Rows with a null ``conv_id`` are dropped. Other columns are ignored
    regardless of name. If there are no conversations, the trie is empty and has no root.
    """
    turns = _assign_prefix_ids(conversations)
    turn_nodes = store(turns.drop("role", "text"))
    ids = turn_nodes.filter("depth = 1").select("conv_id")
    if conv_ids is not None:
        extra_ids = conv_ids.select(col("conv_id").cast("bigint"))
        ids = store(ids.union(extra_ids).dropna().distinct())
    zero = lit(0)
    roots = ids.withColumns(
        {"depth": zero, "size": zero, "node": _make_node_id(zero, zero, zero)}
    )
    paths = turn_nodes.unionByName(roots, allowMissingColumns=True)
    end_hashes = (max_by(col("node")[h], "depth") for h in _HASH_FIELDS)
    ends = paths.groupBy("conv_id").agg(
        _make_node_id(F.max("depth"), *end_hashes).alias("node")
    )
    return PrefixTrie(_compute_node_stats(paths), turns.drop("size", "parent"), ends)


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, pages in groupby(rows, lambda row: row[:-1]):
            digest = hashlib.sha256(next(pages)[-1])
            for *_, ids in pages:
                digest.update(b"," + ids)
            yield *node, digest.hexdigest()

    digests = iter_digests()
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), ["depth", *_HASH_FIELDS, "ends_sha256"]
        )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversations ending at each node.

    The digest is the SHA-256 of their comma-separated IDs in ascending order, or of the empty
    string if there are none. IDs are sorted and serialized in parallel, in pages of up to 4,096.
    Only the hashing, which cannot be parallelized, reads a node's pages sequentially, holding one
    batch in memory at a time.
    """
    serialized_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    digests = (
        trie.ends.groupBy("node", shiftright("conv_id", _PAGE_BITS).alias("page"))
        .agg(serialized_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "page")
        .select("node.*", "ids")
        .mapInArrow(
            _hash_pages, "depth BIGINT, high BIGINT, low BIGINT, ends_sha256 STRING"
        )
        .select(struct("depth", *_HASH_FIELDS).alias("node"), "ends_sha256")
    )
    nodes = trie.nodes.join(digests.hint("merge"), "node", "left")
    return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def node_report(trie: PrefixTrie) -> DataFrame:
    """Return `with_end_digests` without the hashed node IDs, keyed by ``conv_id`` and ``depth``.

    ``saved_tokens`` assumes a byte-level model with one token per byte.
    """
    return with_end_digests(trie).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        col("saved_bytes").alias("saved_tokens"),
        "ends_sha256",
    )
