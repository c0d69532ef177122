"""Term weights of the documents in each story, and their per-story sums.

A small search is aggregated in the same task that computes its weights. Only large searches are
exploded to one row per weight, with hashed terms. Noise still counts towards the vocabulary.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from newsloom.operators.clustering import NOISE
from newsloom.operators.groups import map_groups
from newsloom.operators.kernels import SparseMatrix, TermWeights
from newsloom.operators.tfidf import TermRule, split_documents, tokenize
from newsloom.operators.vectors import document_vectors

MEMBER_KEY = ["spec_id", "cluster_id", "seq"]


class MemberVectors:
    """The ``vectors`` of the story members in one small search, and their per-story ``sums``.

    ``seq`` and ``cluster_id`` label the rows of ``vectors``; ``stories`` labels those of ``sums``.
    """

    def __init__(self, search: pa.Table, weights: TermWeights):
        cluster_id = search["cluster_id"].to_numpy()
        n_terms = len(weights.idf)
        in_story = cluster_id[weights.doc] > NOISE
        rows, member_idx = np.unique(weights.doc[in_story], return_inverse=True)
        self.names = weights.names
        self.seq = search["seq"].take(rows)
        self.cluster_id = cluster_id[rows]
        self.vectors = SparseMatrix(
            member_idx, weights.term[in_story], weights.weight[in_story], len(rows)
        )
        self.stories, story_idx = np.unique(self.cluster_id, return_inverse=True)
        flat_idx = story_idx[member_idx] * n_terms + self.vectors.term
        cells, self._cell = np.unique(flat_idx, return_inverse=True)
        totals = np.bincount(self._cell, self.vectors.weight)
        self.sums = SparseMatrix(*np.divmod(cells, n_terms), totals, len(self.stories))
        self.sizes = np.bincount(cluster_id[cluster_id > NOISE])[self.stories]

    def typicality(self) -> dict:
        """Return each member's dot product with the sum of its story's vectors."""
        products = self.vectors.weight * self.sums.weight[self._cell]
        totals = np.bincount(self.vectors.row, products)
        return {"cluster_id": self.cluster_id, "seq": self.seq, "typicality": totals}


def compute_member_weights(
    clustered: DataFrame,
    rule: TermRule,
    summarise: Callable[[MemberVectors], dict],
    schema: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Return summaries of small searches, and ``term`` and ``weight`` rows for any large ones."""

    def summarise_search(search: pa.Table) -> Iterator[dict]:
        weights = rule.weigh(search)
        if (search["cluster_id"].to_numpy()[weights.doc] > NOISE).any():
            yield summarise(MemberVectors(search, weights))

    key = ("spec_id", col("cluster_id").cast("int"), col("seq").cast("bigint"))
    small, large = split_documents(tokenize(clustered, *key), ["spec_id"])
    summaries = map_groups(small, ["spec_id"], summarise_search, schema)
    if large is None:
        return summaries, None
    vectors = document_vectors(large, ["spec_id"], rule).filter(
        col("cluster_id") > NOISE
    )
    entries = inline(arrays_zip("terms", "weights")).alias("term", "weight")
    return summaries, vectors.select(*MEMBER_KEY, entries)
