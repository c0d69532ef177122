"""Readers for the tables in a corpus directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from newsloom import files

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Compressed input sizes needed to justify a separate task and to keep one core busy, respectively.
_BYTES_PER_TASK = 2**20
_BYTES_PER_CORE = 4 * 2**20


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a document table, repartitioning across cores if it is too small for Spark to split."""
    docs = spark.read.parquet(path)
    size = files.size_in_bytes(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(n_cores, size // _BYTES_PER_TASK)
    return (
        docs.repartition(n_tasks)
        if n_tasks > 1 and size < n_cores * _BYTES_PER_CORE
        else docs
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, which has the columns in `DOCUMENT_COLUMNS`."""
    return read_texts(spark, f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, plus 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test items that must not leak into training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations with one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
