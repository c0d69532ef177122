"""Readers for the input tables in a data directory, stored as ``NAME.parquet`` or ``NAME.csv``."""

from pyspark.sql import DataFrame, SparkSession

from newsloom import files
from newsloom.sources.csv_format import read_csv
from newsloom.sources.schemas import ARTICLE_KEY, SCHEMAS

# Compressed input size that keeps one core busy with text processing; see `read_repartitioned`.
_BYTES_PER_CORE = 8 * 2**20


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir`` as Parquet or CSV."""
    return any(
        files.exists(spark, f"{data_dir}/{name}.{ext}") for ext in ("parquet", "csv")
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    parquet = f"{data_dir}/{name}.parquet"
    csv = f"{data_dir}/{name}.csv"
    return (
        csv
        if not files.exists(spark, parquet) and files.exists(spark, csv)
        else parquet
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so that numeric keywords remain strings.

    CSV input needs a header row and is intended for manually edited sheets.
    """
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def get_table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return files.size_in_bytes(spark, _resolve_table_path(spark, data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for processing that costs much more than the scan, such as HTML parsing.

    A table too small to provide one input split per core is repartitioned across all cores.
    A large table keeps its input partitioning to avoid shuffling its HTML.
    """
    table = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    size = get_table_bytes(spark, data_dir, name)
    return table.repartition(cores) if size < cores * _BYTES_PER_CORE else table


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read extracted articles, deduplicated by ``ARTICLE_KEY``."""
    return read_table(spark, data_dir, "articles").dropDuplicates(ARTICLE_KEY)


def read_noun_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read articles with their extracted nouns, deduplicated by ``ARTICLE_KEY``."""
    return read_table(spark, data_dir, "noun_docs").dropDuplicates(ARTICLE_KEY)
