"""A lossless, spreadsheet-compatible CSV dialect.

Quotes are escaped by doubling, quoted values may contain line breaks, and leading and trailing
whitespace is preserved. An empty field is null and ``""`` is the empty string.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV files in this dialect, matching columns to the schema by position."""
    # Spark reads any value equal to nullValue as null, by default even a quoted empty string.
    # With a sentinel that appears in no file, only unquoted empty fields become null.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, **options)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel)
