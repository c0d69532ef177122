"""Term co-occurrence and centrality for each search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
)

from newsloom import settings
from newsloom.functions.terms import non_empty_nouns
from newsloom.operators.components import symmetrize_edges
from newsloom.operators.cooccurrence import count_pairs
from newsloom.operators.groups import map_groups, split_by_load, split_by_size
from newsloom.operators.kernels import expand_ranges
from newsloom.scratch import broadcast_if_small, materialize, release

DAMPING = 0.85
RANK_STEPS = 20

# A term pair is encoded as one integer, so a task can count this many per row of its row limit.
_PAIRS_PER_ROW = 32


def _count_pairs_small(documents: DataFrame, min_docs: int) -> DataFrame:
    def count_group_pairs(group: pa.Table) -> Iterator[dict]:
        term_lists = group["terms"].combine_chunks()
        encoded = term_lists.flatten().dictionary_encode()
        term = encoded.indices.to_numpy().astype(np.int64)
        vocab = encoded.dictionary
        doc_freq = np.bincount(term)
        is_frequent = doc_freq[term] >= min_docs
        term = term[is_frequent]
        doc = term_lists.value_parent_indices().to_numpy()[is_frequent]
        next_pos = np.arange(len(term)) + 1
        right, left = expand_ranges(
            next_pos, np.searchsorted(doc, doc, "right") - next_pos
        )
        pairs, counts = np.unique(
            term[left] * len(vocab) + term[right], return_counts=True
        )
        (a, b), counts = (
            np.divmod(pairs[counts >= min_docs], len(vocab)),
            counts[counts >= min_docs],
        )
        lift = len(group) * counts / doc_freq[a] / doc_freq[b]
        yield {
            "term_a": vocab.take(a),
            "term_b": vocab.take(b),
            "n_docs": counts,
            "lift": lift,
        }

    schema = "term_a STRING, term_b STRING, n_docs BIGINT, lift DOUBLE"
    return map_groups(documents, ["spec_id"], count_group_pairs, schema)


def _count_pairs_large(documents: DataFrame, min_docs: int) -> DataFrame:
    doc_terms = documents.withColumn("term", explode("terms"))
    lift = col("count").cast("double") * col("n_both") / col("n_a") / col("n_b")
    return (
        count_pairs(doc_terms, ["seq"], "term", ["spec_id"], min_docs)
        .join(broadcast_if_small(documents.groupBy("spec_id").count()), "spec_id")
        .select("spec_id", "item_a", "item_b", "n_both", lift)
    )


def term_cooccurrence(documents: DataFrame, min_docs: int = 5) -> DataFrame:
    """Return the noun pairs that co-occur in at least ``min_docs`` of a search's documents.

    ``lift`` is the ratio of the observed count to the count expected under independence. Most pairs
    fall below ``min_docs``, so small searches count them in a single task to avoid shuffling them.
    """
    terms = sort_array(array_distinct(non_empty_nouns("nouns"))).alias("terms")
    pair_load = F.pow(size("terms"), 2) / 2 + _PAIRS_PER_ROW
    limit = settings.max_group_rows(documents.sparkSession) * _PAIRS_PER_ROW
    documents = documents.select("spec_id", "seq", terms)
    small, large = split_by_load(documents, ["spec_id"], pair_load, limit)
    counts = _count_pairs_small(small, min_docs)
    return (
        counts if large is None else counts.union(_count_pairs_large(large, min_docs))
    )


def adjacency_graph(articles: DataFrame) -> DataFrame:
    """Build undirected edges (``src`` < ``dst``) weighted by how often two nouns are adjacent."""
    term = col("term")
    next_term = get("nouns", col("at") + 1)
    return (
        articles.select("spec_id", non_empty_nouns("nouns").alias("nouns"))
        .select("*", posexplode("nouns").alias("at", "term"))
        .filter(term != next_term)
        .groupBy(
            "spec_id",
            least(term, next_term).alias("src"),
            greatest(term, next_term).alias("dst"),
        )
        .agg(count("*").alias("weight"))
    )


def _rank_small(edges: DataFrame, steps: int) -> DataFrame:
    def rank_terms(graph: pa.Table) -> Iterator[dict]:
        terms = pa.concat_arrays(
            [*graph["src"].chunks, *graph["dst"].chunks]
        ).dictionary_encode()
        src = terms.indices.to_numpy()
        dst = np.roll(src, len(graph))
        weight = np.tile(graph["weight"].to_numpy(), 2)
        strength = np.bincount(src, weight)
        transition_prob = weight / strength[src]
        score = np.ones(len(strength))
        for _ in range(steps):
            score = (
                1 - DAMPING + DAMPING * np.bincount(dst, score[src] * transition_prob)
            )
        yield {
            "term": terms.dictionary,
            "strength": strength.astype(np.int64),
            "score": score,
        }

    return map_groups(
        edges, ["spec_id"], rank_terms, "term STRING, strength BIGINT, score DOUBLE"
    )


def _rank_large(edges: DataFrame, steps: int) -> DataFrame:
    links = materialize(symmetrize_edges(edges, "spec_id", "weight"))
    strength = F.sum("weight").alias("strength")
    incoming_score = F.sum(col("score") * col("weight") / col("strength"))
    scores = materialize(
        links.groupBy("spec_id", "id").agg(strength, lit(1.0).alias("score"))
    )
    for _ in range(steps):
        prev_scores = scores
        scores = materialize(
            links.join(broadcast_if_small(prev_scores), ["spec_id", "id"])
            .groupBy("spec_id", "neighbor")
            .agg(strength, (1 - DAMPING + DAMPING * incoming_score).alias("score"))
            .withColumnRenamed("neighbor", "id")
        )
        release(prev_scores)
    release(links)
    return scores.withColumnRenamed("id", "term")


def term_centrality(articles: DataFrame, steps: int = RANK_STEPS) -> DataFrame:
    """Run TextRank (Mihalcea and Tarau, EMNLP 2004) on each search's `adjacency_graph`.

    Scores are initialized to 1, so they sum to the number of terms in the search. A graph whose
    measured size fits one task runs all iterations there; larger graphs use one join per iteration.
    """
    small, large = split_by_size(adjacency_graph(articles), ["spec_id"])
    ranked = _rank_small(small, steps)
    return ranked if large is None else ranked.unionByName(_rank_large(large, steps))
