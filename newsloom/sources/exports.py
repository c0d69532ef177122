"""Report exports: one directory per run and search, with analyst-facing column headers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
)

from newsloom import settings
from newsloom.functions.dates import compact_date
from newsloom.operators.groups import split_by_size
from newsloom.operators.ordering import number_rows
from newsloom.scratch import broadcast_if_small
from newsloom.sources.csv_format import CSV_OPTIONS, read_csv
from newsloom.sources.versions import VersionStore, new_run_id

FORMATS = ("csv", "json", "parquet")

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_INDEX_SCHEMA = "sheet STRING, keyword STRING"
# On a local file system Hadoop writes a hidden checksum file next to every file, and a sheet's cost
# depends more on file count than on size. Other file systems handle checksums themselves.
_ONE_FILE_PER_SHEET = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Field(NamedTuple):
    name: str
    header: str
    type: str = "STRING"


# The ordered columns of each layout, with the headers that analysts expect.
LAYOUTS = {
    "clustered": (
        Field("crawl_date", "수집일자"),
        Field("pub_date", "발행일자"),
        Field("keyword", "검색어"),
        Field("press_id", "언론사ID"),
        Field("press_name", "언론사"),
        Field("cluster_id", "군집그룹", "INT"),
        Field("title", "기사제목"),
        Field("link", "기사링크"),
        Field("snippet", "본문요약"),
        Field("page_offset", "페이지", "INT"),
        Field("nouns", "분석키워드", "ARRAY<STRING>"),
    ),
    "plain": (
        Field("crawl_date", "수집일자"),
        Field("keyword", "검색어"),
        Field("pub_date", "기사일자"),
        Field("press_name", "언론사"),
        Field("title", "기사제목"),
        Field("link", "기사링크"),
        Field("snippet", "본문요약"),
        Field("page_offset", "페이지", "INT"),
    ),
    "basic": (
        Field("date_label", "date"),
        Field("title", "title"),
        Field("source", "source"),
        Field("contents", "contents"),
        Field("link", "link"),
    ),
    "monitor": (
        Field("title", "제목"),
        Field("press_name", "매체명"),
        Field("pub_date", "날짜", "DATE"),
        Field("link", "링크"),
    ),
    "keywords": (Field("term", "키워드"), Field("frequency", "빈도수", "BIGINT")),
}
LAYOUTS["indexed"] = (Field("row_idx", "index", "BIGINT"), *LAYOUTS["basic"])
LAYOUTS["archive"] = tuple(
    field
    for field in LAYOUTS["clustered"]
    if field.name not in ("crawl_date", "keyword", "page_offset", "nouns")
)


def _is_json_cell(field: Field, file_format: str) -> bool:
    return file_format == "csv" and field.type.startswith("ARRAY")


def article_layout(df: DataFrame, layout: str, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, then the layout aliased to headers. String dates use ``yyyyMMdd``."""
    dtypes = dict(df.dtypes)

    def cast_field(field: Field) -> Column:
        needs_format = dtypes[field.name] == "date" and field.type == "STRING"
        return (
            compact_date(field.name)
            if needs_format
            else col(field.name).cast(field.type)
        )

    return df.select(
        *extra_cols,
        *(cast_field(field).alias(field.header) for field in LAYOUTS[layout]),
    )


def write_sheets(
    df: DataFrame,
    path: str,
    position: str,
    layout: str,
    file_format: str,
    key: str = "spec_id",
) -> None:
    """Write ``df`` partitioned by ``key`` (the search by default) and sorted by ``position``.

    A sheet is normally a single file. One that is too large for a task is split across several
    files, ordered by file name. CSV has no array type, so arrays are serialized as JSON.
    """
    if layout not in LAYOUTS or file_format not in FORMATS:
        raise ValueError(
            f"Choose a layout of {list(LAYOUTS)} and a format of {list(FORMATS)}."
        )
    json_cols = [
        field.header for field in LAYOUTS[layout] if _is_json_cell(field, file_format)
    ]
    sheet_df = article_layout(
        df.withColumn("_line", col(position)), layout, key, "_line"
    )
    sheet_df = sheet_df.withColumns({header: to_json(header) for header in json_cols})
    regular_df, oversized_df = split_by_size(sheet_df, [key])
    repartitioned_dfs = (
        [] if oversized_df is None else [oversized_df.repartitionByRange(key, "_line")]
    )
    options = _ONE_FILE_PER_SHEET | (CSV_OPTIONS if file_format == "csv" else {})
    for subset_df in (regular_df, *repartitioned_dfs):
        sorted_df = subset_df.sortWithinPartitions(key, "_line").drop("_line")
        sorted_df.write.save(
            path, file_format, mode="append", partitionBy=key, **options
        )


def read_sheets(
    spark: SparkSession,
    path: str,
    layout: str,
    file_format: str,
    key_ddl: str = "spec_id BIGINT",
) -> DataFrame:
    """Read sheets with internal column names. ``key_ddl`` is the partition key's name and type."""

    def to_ddl(field: Field) -> str:
        return f"`{field.header}` {'STRING' if _is_json_cell(field, file_format) else field.type}"

    def parse_field(field: Field) -> Column:
        column = col(field.header)
        return (
            from_json(column, field.type)
            if _is_json_cell(field, file_format)
            else column
        )

    fields = LAYOUTS[layout]
    schema = ", ".join([*map(to_ddl, fields), key_ddl])
    # Limit listing parallelism; Spark would otherwise start one task per directory.
    with settings.with_defaults(
        spark, {_LISTING_PARALLELISM: str(settings.cpu_bound_task_count(spark))}
    ):
        if file_format == "csv":
            df = read_csv(spark, path, schema, lineSep="\n")
        else:
            df = spark.read.schema(schema).format(file_format).load(path)
    return df.select(
        key_ddl.split()[0], *(parse_field(field).alias(field.name) for field in fields)
    )


class Export:
    """Versioned exports at ``root`` in one layout and format. Earlier runs are never modified."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: str = "plain",
        file_format: str = "csv",
    ):
        self._spark = spark
        self._versions = VersionStore(spark, root)
        self._layout, self._format = layout, file_format

    def write(self, df: DataFrame, position: str, run_id: str | None = None) -> str:
        """Publish a run's export and return its directory."""
        with self._versions.publish(run_id or new_run_id()) as version_dir:
            write_sheets(df, version_dir, position, self._layout, self._format)
        return version_dir

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read a run's export, defaulting to the latest."""
        version_dir = self._versions.require(run_id).path
        return read_sheets(self._spark, version_dir, self._layout, self._format)


def _sheet_name(keyword: Column) -> Column:
    """Build a human-readable directory name that is unique to the keyword on any file system."""
    prefix = regexp_replace(substring(keyword, 1, 20), "[^0-9A-Za-z]", "_")
    return concat_ws("-", prefix, substring(sha2(keyword, 256), 1, 32))


class HistoryExport:
    """Exports the history as one CSV sheet per keyword. Each export fully replaces the last.

    The ``index`` CSV table next to ``sheets`` maps each directory to its keyword.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionStore(spark, root)

    def write(self, lines: DataFrame) -> str:
        """Publish rows with the ``link_history`` schema and return the export directory."""
        sheets_df = lines.withColumn("sheet", _sheet_name(col("keyword")))
        with self._versions.publish(new_run_id()) as version_dir:
            write_sheets(
                sheets_df, f"{version_dir}/sheets", "seq", "monitor", "csv", "sheet"
            )
            sheets_df.select("sheet", "keyword").distinct().write.csv(
                f"{version_dir}/index", **CSV_OPTIONS
            )
        return version_dir

    def sheet_folder(self, keyword: str) -> str:
        """Return the keyword's sheet directory in the latest export. It may not exist."""
        (name,) = self._spark.range(1).select(_sheet_name(lit(keyword))).first()
        return f"{self._versions.require().path}/sheets/sheet={name}"

    def read(self, keyword: str | None = None) -> DataFrame:
        """Read all sheets, or one keyword's, with the ``link_history`` schema (0-based ``seq``)."""
        version_dir = self._versions.require().path
        path = (
            f"{version_dir}/sheets" if keyword is None else self.sheet_folder(keyword)
        )
        # Multiline CSV files are not splittable, so the IDs follow row order within each file.
        sort_key = struct("_metadata.file_name", monotonically_increasing_id())
        df = read_sheets(self._spark, path, "monitor", "csv", "sheet STRING")
        df = number_rows(
            df.withColumn("place", sort_key), ["sheet"], start=0, seq=["place"]
        )
        if keyword is None:
            index_df = read_csv(
                self._spark, f"{version_dir}/index", _INDEX_SCHEMA, lineSep="\n"
            )
            df = df.join(broadcast_if_small(index_df), "sheet")
        else:
            df = df.withColumn("keyword", lit(keyword))
        return df.select(
            "keyword", "seq", *(field.name for field in LAYOUTS["monitor"])
        )
