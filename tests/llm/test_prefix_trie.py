"""Prefix trie tests. All chat turns are synthetic."""

import hashlib
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from newsloom.llm import jobs
from newsloom.llm.prefix_trie import build_prefix_trie, node_report
from newsloom.llm.tree_contraction import contract, expand, with_children
from newsloom.scratch import materialize
from tests.llm.samples import in_order, read_parquet_tuples, rows

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"


def build_reference_paths(turns: list[tuple], conv_ids=()) -> dict[int, tuple]:
    turns_by_conv = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            turns_by_conv.setdefault(conv_id, []).append(
                (turn is not None, turn, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(conv_turns))
        for conv_id, conv_turns in turns_by_conv.items()
    }


def build_reference_report(paths: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    report = []
    for node in sorted(members, key=len, reverse=True):
        ids, child_stats = members[node], children[node]
        n_leaves = sum(n for n, _ in child_stats) or 1
        saved_bytes = sum(n for _, n in child_stats) + (len(ids) - 1) * len(
            node and node[-1][1].encode()
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if paths[conv_id] == node
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        report.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(child_stats),
                n_leaves,
                saved_bytes,
                digest,
            )
        )
        if node:
            children[node[:-1]].append((n_leaves, saved_bytes))
    return in_order(report)


def test_tree_contraction_computes_subtree_sums_in_logarithmic_rounds(spark):
    rng, parents = random.Random(0), {
        0: None,
        1000: None,
        2000: None,
        3000: None,
        4000: None,
    }
    parents |= {n: n - 1 for n in range(1, 200)}
    parents |= {n: 1000 for n in range(1001, 1500)}
    parents |= {n: n - 1 - (n + 1) % 2 for n in range(2001, 2200)}
    parents |= {n: rng.randrange(max(3000, n - 9), n) for n in range(3001, 3400)}
    sums = {node: rng.randrange(-5, 100) for node in parents}
    node_keys = {None: None}
    for node, parent in sorted(parents.items()):
        node_keys[node] = (0 if parent is None else node_keys[parent][0] + 1, node)
    forest_df = spark.createDataFrame(
        [
            (node_keys[node], node_keys[parent], sums[node])
            for node, parent in parents.items()
        ],
        "node STRUCT<depth: LONG, id: LONG>, parent STRUCT<depth: LONG, id: LONG>, w LONG",
    )
    for node in sorted(parents, reverse=True):
        if parents[node] is not None:
            sums[parents[node]] += sums[node]
    rounds = contract(materialize(with_children(forest_df)), ["w"])
    assert len(rounds) <= 2 * math.log2(200)
    assert rows(expand(rounds, ["w"]), "node.id", "w") == in_order(sums.items())


EDGE_CASE_TURNS = [
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "héllo"),
    (1, 5, "user", "x" * 2**21),
    (2, 7, "assistant", "héllo"),
    (2, None, "user", "hello"),
    (3, 0, "user", "hello"),
    (3, 0, "user", "hello"),
    (4, 0, "userh", "ello"),
    (5, 0, None, None),
    (6, 0, "", ""),
    (7, 1, "b", "tie"),
    (7, 1, "a", "tie"),
    (8, 1, "b", "tie"),
    (8, 2, "a", "tie"),
    (-9, 0, "user", "hello"),
    (10, 0, "user", "hello"),
    (2**62, 0, "user", "hello"),
    (None, 0, "user", "nobody's"),
    *(
        (conv_id, turn, "user", f"{turn}")
        for conv_id in (11, 12)
        for turn in range(conv_id)
    ),
]


@pytest.mark.parametrize("group_rows", [3, 1000])
def test_edge_case_rows_match_reference(spark, limits, group_rows):
    limits(group_rows=group_rows)
    conflicting_cols = {
        name: lit("clash") for name in ("depth", "node", "parent", "size", "block")
    }
    turns_df = spark.createDataFrame(EDGE_CASE_TURNS, TURNS_SCHEMA).withColumns(
        conflicting_cols
    )
    trie = build_prefix_trie(
        turns_df, spark.createDataFrame([(1,), (20,), (None,)], "conv_id LONG")
    )
    paths = build_reference_paths(EDGE_CASE_TURNS, [20])
    assert rows(node_report(trie)) == build_reference_report(paths)
    texts_df = trie.nodes.join(trie.turns.drop("node"), ["conv_id", "depth"])
    turn_by_node = {
        node: turn for node, *turn in rows(texts_df, "node", "parent", "role", "text")
    }

    def reconstruct_path(node: tuple) -> tuple:
        return (
            (*reconstruct_path(turn_by_node[node][0]), tuple(turn_by_node[node][1:]))
            if node in turn_by_node
            else ()
        )

    assert {
        conv_id: reconstruct_path(node) for conv_id, node in rows(trie.ends)
    } == paths


def test_empty_input_produces_no_root_node(spark):
    assert (
        rows(node_report(build_prefix_trie(spark.createDataFrame([], TURNS_SCHEMA))))
        == []
    )


def test_hot_node_terminal_ids_are_hashed_across_pages_and_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    turns = [(7 * n - 9000, 0, "user", f"{n % 3 and n % 50}") for n in range(6000)]
    trie = build_prefix_trie(session.createDataFrame(turns, TURNS_SCHEMA))
    assert rows(node_report(trie)) == build_reference_report(
        build_reference_paths(turns)
    )


def test_job_matches_reference(spark, corpus_dir):
    turns = read_parquet_tuples(
        f"{corpus_dir}/conversations.parquet", "conv_id", "turn", "role", "text"
    )
    assert rows(jobs.shared_prefixes(spark, corpus_dir)) == build_reference_report(
        build_reference_paths(turns)
    )
