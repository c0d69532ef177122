"""Incremental ingestion of a fetcher's archived result pages into a table.

``json`` and ``parquet`` files contain records with the ``result_pages`` schema. ``html`` files
contain one page each, with the other fields encoded in the file name as a query string::

    fetch_id=7&spec_id=3&keyword=R%26D&page_offset=11&crawled_at=2024-03-08T07%3A14%3A50.html

New files are read twice. The first pass keeps a narrow row per record and deduplicates by fetch ID,
producing a bitmap with one bit per record. The second writes the records whose bit is set. This way
the HTML is written once and never shuffled.

To detect new data, a load checks two narrow metadata tables: the file ledger and the fetch IDs.
Every eighth load compacts the metadata of the last eight into its own, every sixty-fourth that of
the last sixty-four, and so on. A load thus opens only a few dozen directories, even after a million
earlier loads.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    bit_xor,
    call_function,
    col,
    concat,
    getbit,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    replace,
    shiftright,
    size,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsloom.functions.checks import failed_checks
from newsloom.functions.urls import url_param
from newsloom.scratch import broadcast_if_small, materialize, scratch_scope
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.versions import VersionStore, retry_on_conflict

IDENTIFYING_FIELDS = ("fetch_id", "spec_id", "keyword", "page_offset", "crawled_at")

_TABLES = {
    "pages": SCHEMAS["result_pages"],
    "rejects": f"{SCHEMAS['result_pages']}, unreadable STRING, file STRING, problems ARRAY<STRING>",
    "ledger": "path STRING, length BIGINT, modified_at TIMESTAMP",
    "fetches": "fetch_id BIGINT",
}
_LOADS_PER_TIER = 8
_MAX_JSON_STRING_LENGTH = 2**31 - 1
# An empty Parquet file is barely larger than its footer.
_MAX_EMPTY_FILE_BYTES = 2**16

_log = logging.getLogger(__name__)


class PageScan(NamedTuple):
    """Deduplicated pages, rejected records with their file and reasons, and the pages' IDs."""

    pages: DataFrame
    rejects: DataFrame
    fetch_ids: DataFrame


@dataclass(frozen=True)
class LoadLimits:
    """Size limits for one load. A larger backlog is split into separately committed loads.

    This bounds the number of paths held on the driver and the size of the broadcast bitmap.
    """

    most_files: int = 100_000
    most_bytes: int = 32 * 2**30


def _file() -> Column:
    return col("_metadata.file_path").alias("file")


def _list_files(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.load(list(paths), "binaryFile")


def _read_json_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(f"{SCHEMAS['result_pages']}, unreadable STRING").options(
        columnNameOfCorruptRecord="unreadable",
        maxStringLen=_MAX_JSON_STRING_LENGTH,
        recursiveFileLookup=True,
    )
    return reader.json(paths).select("*", _file())


def _read_parquet_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    unreadable = lit(None).cast("string").alias("unreadable")
    return (
        reader.schema(SCHEMAS["result_pages"])
        .parquet(*paths)
        .select("*", unreadable, _file())
    )


def _read_html_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.options(pathGlobFilter="*.html", recursiveFileLookup=True)
    # Spark reports the path as a URI, so percent signs in the file name are encoded again.
    stem = replace(regexp_extract(_file(), r"([^/]*)\.html$", 1), lit("%25"), lit("%"))
    query_string = concat(lit("?"), stem)
    columns = {
        field.name: url_param(query_string, field.name).try_cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS["result_pages"])
    }
    columns["html"] = try_validate_utf8("value")
    columns["unreadable"] = when(~is_valid_utf8("value"), make_valid_utf8("value"))
    pages_df = reader.text(paths, wholetext=True)
    return pages_df.select(
        *(column.alias(name) for name, column in columns.items()), _file()
    )


_READERS = {
    "json": _read_json_records,
    "parquet": _read_parquet_records,
    "html": _read_html_records,
}


def _is_empty_parquet(content: bytes) -> bool:
    try:
        return pq.read_metadata(pa.BufferReader(content)).num_rows == 0
    except (pa.ArrowException, OSError):
        return False


def _find_corrupt_files(
    spark: SparkSession, paths: list[str], records: DataFrame
) -> DataFrame:
    """Return a reject row for each Parquet file that was not fully read into ``records``."""

    @arrow_udf("boolean")
    def is_empty(contents: pa.Array) -> pa.Array:
        return pa.array(map(_is_empty_parquet, contents.to_pylist()), pa.bool_())

    # A count reads only the footers, so it gives each file's expected row count.
    expected_counts_df = _read_parquet_records(spark, paths).groupBy("file").count()
    complete_df = expected_counts_df.intersect(records.groupBy("file").count()).select(
        "file"
    )
    files_df = _list_files(spark, paths).select("*", _file())
    empty_df = files_df.filter(col("length") <= _MAX_EMPTY_FILE_BYTES).filter(
        is_empty("content")
    )
    corrupt_df = files_df.select("file").subtract(
        complete_df.union(empty_df.select("file"))
    )
    reasons = {"unreadable": lit("damaged file"), "problems": lit(["unreadable"])}
    return corrupt_df.withColumns(reasons)


def _filter_records(records: DataFrame, selected_df: DataFrame) -> DataFrame:
    word = shiftright("record", 6).alias("word")
    bit = pmod("record", 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    bitmap_df = broadcast_if_small(
        selected_df.groupBy(word).agg(bit_or(mask).alias("bits"))
    )
    return (
        records.select("*", word)
        .join(bitmap_df, "word")
        .filter(getbit("bits", bit) == 1)
    )


def page_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str = "json",
    held: DataFrame | None = None,
) -> PageScan:
    """Read pages from a directory or a list of files, preserving their content exactly.

    Keeps the earliest record for each ``fetch_id`` and skips IDs that are already in ``held``.
    """
    if file_format not in _READERS:
        raise ValueError(
            f"An archive's format is one of {list(_READERS)}, not {file_format!r}."
        )
    paths = [paths] if isinstance(paths, str) else list(paths)
    problems = failed_checks(
        unreadable=col("unreadable").isNotNull(),
        **{f"no_{name}": col(name).isNull() for name in IDENTIFYING_FIELDS},
    )
    checked_df = _READERS[file_format](spark, paths).withColumn("problems", problems)
    # Both passes use the same file listing and input splits, so they assign the same record IDs.
    records_df = checked_df.withColumn("record", monotonically_increasing_id())
    reject = when(size("problems") > 0, struct(*checked_df.columns)).alias("reject")
    first_pass_df = materialize(
        records_df.select("record", "fetch_id", "stored_at", "file", reject)
    )
    valid_df = first_pass_df.filter(col("reject").isNull())
    earliest_record = F.min(struct("stored_at", "record"))["record"].alias("record")
    selected_df = valid_df.groupBy("fetch_id").agg(earliest_record)
    if held is not None:
        id_range = valid_df.select(F.min("fetch_id"), F.max("fetch_id")).first()
        existing_ids_df = held.select("fetch_id").filter(
            col("fetch_id").between(*id_range)
        )
        selected_df = selected_df.join(
            existing_ids_df.hint("merge"), "fetch_id", "left_anti"
        )
    rejects_df = first_pass_df.filter(col("reject").isNotNull()).select("reject.*")
    if file_format == "parquet":
        rejects_df = rejects_df.unionByName(
            _find_corrupt_files(spark, paths, first_pass_df), allowMissingColumns=True
        )
    pages_df = _filter_records(records_df, selected_df).to(
        StructType.fromDDL(SCHEMAS["result_pages"])
    )
    return PageScan(pages_df, rejects_df, selected_df.select("fetch_id"))


def _split_into_loads(files_df: DataFrame, limits: LoadLimits) -> Iterator[list[str]]:
    paths, total_bytes = [], 0
    for path, length in (
        files_df.select("path", "length").orderBy("path").toLocalIterator()
    ):
        if paths and (
            len(paths) == limits.most_files or total_bytes + length > limits.most_bytes
        ):
            yield paths
            paths, total_bytes = [], 0
        paths.append(path)
        total_bytes += length
    if paths:
        yield paths


def _get_covered_loads(load_id: int) -> range:
    """Return the range of loads covered by this load's metadata tables."""
    span = 1
    while (load_id + 1) % (span * _LOADS_PER_TIER) == 0:
        span *= _LOADS_PER_TIER
    return range(load_id + 1 - span, load_id + 1)


def _find_covering_loads(load_ids: range) -> Iterator[int]:
    """Yield the loads whose compacted metadata covers each of ``load_ids`` exactly once."""
    while load_ids:
        yield load_ids[-1]
        load_ids = range(load_ids.start, _get_covered_loads(load_ids[-1]).start)


class PageArchive:
    """The ingested pages, deduplicated by fetch ID, with a ledger of their source files.

    A load publishes its pages, rejects and ledger entries atomically, so a failure neither loses
    nor duplicates data. Loads are numbered from 0 and may run concurrently.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionStore(spark, root)

    def n_loads(self) -> int:
        version = self._versions.latest()
        return version.number + 1 if version else 0

    def _read(self, table: str, load_ids: Iterable[int] | None = None) -> DataFrame:
        load_ids = range(self.n_loads()) if load_ids is None else load_ids
        paths = (
            f"{self._versions.numbered(load_id).path}/{table}" for load_id in load_ids
        )
        return self._spark.read.schema(_TABLES[table]).parquet(*paths)

    def pages(self, load_ids: range | None = None) -> DataFrame:
        """Return all pages, or those added by the given loads, with the ``result_pages`` schema."""
        return self._read("pages", load_ids)

    def rejects(self) -> DataFrame:
        """Return the rejected records, with their ``file`` and ``problems``."""
        return self._read("rejects")

    def ledger(self) -> DataFrame:
        """Return the ``path``, ``length`` and ``modified_at`` of every ingested file."""
        return self._read("ledger", _find_covering_loads(range(self.n_loads())))

    def load(
        self,
        source_dir: str,
        file_format: str = "json",
        limits: LoadLimits = LoadLimits(),
    ) -> None:
        """Ingest the files under ``source_dir`` that are not in the ledger; no others are opened.

        A file that has grown or changed is treated as new, but only its unseen fetches are added.
        """
        files_df = _list_files(
            self._spark, [source_dir], "*.html" if file_format == "html" else "*"
        )
        entries = files_df.select(
            "path", "length", col("modificationTime").alias("modified_at")
        )
        with scratch_scope(self._spark):
            new_entries = materialize(
                entries.join(self.ledger(), entries.columns, "left_anti")
            )
            for paths in _split_into_loads(new_entries, limits):
                _log.info("Loading %d new files from %s", len(paths), source_dir)
                batch_entries = new_entries.filter(
                    col("path").between(paths[0], paths[-1])
                )
                retry_on_conflict(
                    partial(self._take_in, paths, file_format, batch_entries)
                )

    def _take_in(self, paths: list[str], file_format: str, entries: DataFrame) -> None:
        version = self._versions.latest()
        load_id = version.number + 1 if version else 0
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        with scratch_scope(self._spark), self._versions.publish_after(
            version, "load"
        ) as version_dir:
            existing_ids_df = (
                self._read("fetches", _find_covering_loads(range(load_id)))
                if load_id
                else None
            )
            scan = page_scan(self._spark, escaped_paths, file_format, existing_ids_df)
            scan.pages.write.parquet(f"{version_dir}/pages")
            scan.rejects.write.parquet(f"{version_dir}/rejects")
            for table, metadata_df in (
                ("ledger", entries),
                ("fetches", scan.fetch_ids),
            ):
                if earlier_loads := _get_covered_loads(load_id)[:-1]:
                    # Sort so that later loads can skip data outside their own ID range.
                    metadata_df = metadata_df.union(
                        self._read(table, _find_covering_loads(earlier_loads))
                    ).sort(metadata_df.columns[0])
                metadata_df.write.parquet(f"{version_dir}/{table}")
            written_df = self._spark.read.schema("fetch_id BIGINT").parquet(
                f"{version_dir}/pages"
            )
            if (
                written_df.union(scan.fetch_ids)
                .select(bit_xor(xxhash64("fetch_id")))
                .first()[0]
            ):
                raise RuntimeError(
                    f"Files from {paths[0]} on changed while they were being read."
                )
