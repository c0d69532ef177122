"""Dictionary-encoded document blocks for algorithms that make repeated passes over the archive.

Documents are hash-partitioned into blocks of bounded size, each with its own term dictionary. A
pass joins a table keyed by ``term`` to each block's distinct terms instead of to every occurrence,
and aggregates its results within the block.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, pmod, row_number, struct, xxhash64

from newsloom import settings
from newsloom.operators.centres import per_centre_array
from newsloom.operators.groups import map_groups_with_lookup, union_with_lookup
from newsloom.operators.kernels import group_into_lists, compute_normalized_weights
from newsloom.operators.tfidf import document_key, token_load
from newsloom.scratch import broadcast_if_small, materialize, release

# Min and max tokens per block, as multiples of the tile size. The default max is four million.
_LEAST_TOKENS, _MOST_TOKENS = 8, 512
_DOCUMENT_BATCH_SIZE = 4096

BlockFunction = Callable[[pa.ListArray, pa.Table], Iterator[dict]]


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_by_term(partial_sums: DataFrame, size: int) -> DataFrame:
    """Sum the per-block ``weights`` arrays element-wise for each ``term``."""
    return partial_sums.groupBy("term").agg(
        per_centre_array("sum(weights[{0}])", size).alias("weights")
    )


def unit_vectors(
    documents: pa.ListArray, words: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a block's normalized TF-IDF entries as (document, word, weight) arrays, in batches."""
    idf = words["idf"].to_numpy()
    for start in range(0, len(documents), _DOCUMENT_BATCH_SIZE):
        batch = documents[start : start + _DOCUMENT_BATCH_SIZE]
        doc_idx = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        doc_idx, word_idx, weight = compute_normalized_weights(
            doc_idx, batch.flatten().to_numpy(), idf
        )
        yield doc_idx + start, word_idx, weight


class WordBlocks:
    """Encoded blocks of the documents that contain a term in ``vocabulary`` (``term``, ``idf``)."""

    def __init__(self, tokens: DataFrame, vocabulary: DataFrame):
        def encode(documents: pa.Table, words: pa.Table) -> Iterator[dict]:
            token_lists = documents["tokens"].combine_chunks()
            terms = words.sort_by("word")["term"].combine_chunks()
            word_idx = (
                pc.index_in(token_lists.flatten(), terms).fill_null(-1).to_numpy()
            )
            doc_idx = token_lists.value_parent_indices().to_numpy()
            row_idx, encoded = group_into_lists(
                doc_idx[word_idx >= 0], words=word_idx[word_idx >= 0]
            )
            yield {"row": row_idx, **encoded}

        tokens, spark = materialize(tokens), tokens.sparkSession
        load = (
            tokens.select(F.sum(token_load())).first()[0] or 1
        ) / settings.tile_size(spark)
        parallelism = min(
            spark.sparkContext.defaultParallelism, math.ceil(load / _LEAST_TOKENS)
        )
        self._n_blocks = parallelism * math.ceil(load / _MOST_TOKENS / parallelism)
        key = document_key(tokens)
        block_tokens = tokens.withColumn(
            "block", pmod(xxhash64(*key), self._n_blocks).cast("int")
        )
        self._words = materialize(
            block_tokens.select("block", explode("tokens").alias("term"))
            .distinct()
            .join(vocabulary.select("term", "idf").hint("merge"), "term")
            .withColumn(
                "word", row_number().over(Window.partitionBy("block").orderBy("term"))
            )
        )
        self._documents = materialize(
            self._map_blocks(block_tokens, self._words, encode, "words ARRAY<INT>", key)
        )

    def _map_blocks(
        self,
        documents: DataFrame,
        words: DataFrame,
        func: Callable,
        schema: str,
        keep_cols: Sequence,
    ) -> DataFrame:
        """Apply ``func`` to each block, passing its documents and words as separate tables."""

        def process_block(rows: pa.Table, lookup: pa.Table) -> Iterator[dict]:
            return func(
                rows, pa.Table.from_struct_array(lookup["_word"].combine_chunks())
            )

        word_structs = words.select(
            "block", struct(*words.drop("block").columns).alias("_word")
        )
        combined = union_with_lookup(documents, word_structs).repartitionById(
            self._n_blocks, "block"
        )
        return map_groups_with_lookup(
            combined, ["block"], process_block, schema, keep_cols
        )

    def words(self, centroids: DataFrame, size: int) -> DataFrame:
        """Return each block's words with their ``idf`` and centroid ``weights`` (0 if missing)."""
        joined = self._words.join(broadcast_if_small(centroids), "term", "left")
        return joined.withColumn(
            "weights", per_centre_array("nvl(weights[{0}], 0D)", size)
        )

    def map(
        self,
        words: DataFrame,
        func: BlockFunction,
        schema: str,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to each block's documents, encoded as indices into its ``words`` rows."""

        def process_block(documents: pa.Table, lookup: pa.Table) -> Iterator[dict]:
            return func(documents["words"].combine_chunks(), lookup.sort_by("word"))

        documents = self._documents.select("block", "words", *keep_cols)
        return self._map_blocks(
            documents, words, process_block, schema, keep_cols
        ).drop("block")

    def weights(self, key: Sequence[str]) -> DataFrame:
        """Return unit-length TF-IDF vectors in long format: ``key``, ``term`` and ``weight``."""

        def compute_weights(documents: pa.ListArray, words: pa.Table) -> Iterator[dict]:
            for doc_idx, word_idx, weight in unit_vectors(documents, words):
                yield {
                    "row": doc_idx,
                    "term": words["term"].take(word_idx),
                    "weight": weight,
                }

        return self.map(self._words, compute_weights, "term STRING, weight DOUBLE", key)

    def release(self) -> None:
        """Delete the materialized blocks. Call only when no query plan will read them again."""
        release(self._documents, self._words)
