"""Helpers to key documents, materialize per-document results, and join them back.

Operators shuffle narrow result tables rather than texts. Results are keyed by `KEY`, which is
derived from the id *and* the text, so that null or duplicate ids never conflate different texts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from newsloom import settings
from newsloom.scratch import broadcast_if_small, materialize, materialize_step

KEY = ["_row_id", "_row_hash"]

_MATERIALIZE_CONF = {
    # Nothing reads a step's shuffle files once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return (
        unique_column_name(df, f"{name}_")
        if name in map(str.lower, df.columns)
        else name
    )


def with_row_key(docs: DataFrame, key_cols: Sequence[str] = KEY) -> DataFrame:
    """Add the non-null `KEY` columns to ``docs``, using the names in ``key_cols``."""
    doc_id = col("doc_id").cast("bigint")
    key_exprs = coalesce(doc_id, lit(0)), xxhash64(doc_id.isNull(), "text")
    return docs.withColumns(dict(zip(key_cols, key_exprs)))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with settings.with_defaults(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def store_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` like `store`, and release its intermediate tables."""
    with settings.with_defaults(spark, _MATERIALIZE_CONF):
        return materialize_step(spark, step)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join, broadcasting it only if its measured size is small."""
    return broadcast_if_small(store(df))


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which has at most one row per `KEY`, onto ``docs``.

    Results grow with the corpus, so they are never broadcast: a trial run uses the same plan as
    a full run, with proportional disk usage.
    """
    result_cols = [name for name in results.columns if name not in KEY]
    key_cols = [unique_column_name(docs, name) for name in KEY]
    results = store(results).withColumnsRenamed(dict(zip(KEY, key_cols))).hint("merge")
    return (
        with_row_key(docs, key_cols)
        .drop(*result_cols)
        .join(results, key_cols, "left")
        .drop(*key_cols)
    )


def with_label(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner-join ``docs`` with ``labels``, adding ``label_col`` as a binary ``label`` column.

    Null labels and null ids are ignored. If a document has conflicting labels, 1 takes precedence.
    """
    doc_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col(label_col).cast("int") != 0).cast("int")).alias("label"))
    )
    return docs.drop("label").join(materialize_lookup(doc_labels), "doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. True for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % n_folds == fold, lit(True))
