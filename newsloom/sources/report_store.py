"""Report storage keyed by run and search. All datasets of a run are published atomically."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from newsloom.scratch import broadcast_if_small, materialize
from newsloom.sources.bucketed import BucketedTable
from newsloom.sources.exports import FORMATS, write_sheets
from newsloom.sources.keyed_files import compute_num_buckets, read_keyed, write_keyed
from newsloom.sources.versions import (
    VersionStore,
    validate_label,
    parse_label,
    new_run_id,
)

_CATALOGUE_SCHEMA = "report_name STRING, spec_id BIGINT, run STRING"


class DatasetSpec(NamedTuple):
    """A dataset's per-search sort column, column DDL after ``spec_id``, and sheet export layout."""

    position: str
    columns: str
    layout: str | None = None

    def schema(self) -> StructType:
        return StructType.fromDDL(f"spec_id BIGINT, {self.columns}")


DATASETS = {
    "articles": DatasetSpec(
        "report_pos",
        """report_pos BIGINT, crawl_date STRING, pub_date STRING, keyword STRING, press_id STRING,
        press_name STRING, cluster_id INT, title STRING, link STRING, snippet STRING,
        page_offset INT, nouns ARRAY<STRING>""",
        "clustered",
    ),
    "keywords": DatasetSpec(
        "sheet_pos",
        "term STRING, frequency BIGINT, sheet_pos BIGINT, term_rank BIGINT",
        "keywords",
    ),
    "cloud": DatasetSpec("cloud_pos", "cloud_pos BIGINT, term STRING, weight DOUBLE"),
    "index": DatasetSpec(
        "job_id",
        """job_id BIGINT, report_name STRING, n_pages BIGINT, n_articles BIGINT, n_clusters BIGINT,
        n_noise BIGINT, n_terms BIGINT""",
    ),
    "refreshed": DatasetSpec(
        "n_pages",
        """n_new_pages BIGINT, n_pages BIGINT, n_articles BIGINT, n_clusters BIGINT, n_noise BIGINT,
        n_terms BIGINT""",
    ),
    "plain_articles": DatasetSpec(
        "report_pos",
        """report_pos BIGINT, crawl_date STRING, keyword STRING, pub_date STRING, press_name STRING,
        title STRING, link STRING, snippet STRING, page_offset INT""",
        "plain",
    ),
    "archive_articles": DatasetSpec(
        "report_pos",
        """report_pos BIGINT, src_spec_id BIGINT, seq BIGINT, pub_date DATE, press_id STRING,
        press_name STRING, cluster_id INT, title STRING, link STRING, snippet STRING""",
        "archive",
    ),
    "listing": DatasetSpec(
        "row_idx",
        """row_idx BIGINT, date_label STRING, title STRING, source STRING, contents STRING,
        link STRING, listing_name STRING""",
        "indexed",
    ),
    "rejects": DatasetSpec(
        "fetch_id",
        """fetch_id BIGINT, page_offset INT, n_titles INT, n_sources INT, n_dates INT,
        n_summaries INT""",
    ),
}


@dataclass(frozen=True)
class RunOptions:
    """Output options for a run.

    ``run_id`` defaults to the run timestamp. If ``sheet_format`` (CSV, JSON or Parquet) is set,
    each search is also exported to its own files with analyst-facing headers.
    """

    run_id: str | None = None
    sheet_format: str | None = None

    def __post_init__(self):
        if self.run_id:
            validate_label(self.run_id)
        if self.sheet_format not in (None, *FORMATS):
            raise ValueError(
                f"Sheets come as one of {list(FORMATS)}, not {self.sheet_format!r}."
            )


DEFAULT_RUN_OPTIONS = RunOptions()


class Run:
    """The datasets of one run. Rows are keyed by ``spec_id``, never by keyword or report name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder

    def read(self, name: str, spec_id: int | DataFrame | None = None) -> DataFrame:
        """Read a dataset, optionally filtered to one ``spec_id`` or a DataFrame of ids.

        Rows are sorted only when a single id is given.
        """
        dataset = DATASETS[name]
        is_single_id = isinstance(spec_id, int)
        ids = [spec_id] if is_single_id else spec_id
        df = read_keyed(
            self._spark, f"{self.folder}/{name}", dataset.schema(), "spec_id", ids
        )
        return df.orderBy(dataset.position) if is_single_id else df


class RunWriter(Run):
    """Writer for the datasets of a run that is not yet published."""

    def __init__(
        self, spark: SparkSession, folder: str, sheet_format: str | None, buckets: int
    ):
        super().__init__(spark, folder)
        self._sheet_format = sheet_format
        self._buckets = buckets

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a dataset and read it back, so that downstream datasets can be built from it."""
        dataset = DATASETS[name]
        df = df.select(*dataset.schema().names)
        write_keyed(
            df, f"{self.folder}/{name}", "spec_id", [dataset.position], self._buckets
        )
        stored = self.read(name)
        if self._sheet_format and dataset.layout:
            sheets_dir = f"{self.folder}/sheets/{name}"
            write_sheets(
                stored, sheets_dir, dataset.position, dataset.layout, self._sheet_format
            )
        return stored


class ReportStore:
    """Versioned runs of one report type, with a catalogue that maps each report to its run.

    ``found_by`` is the catalogue's lookup key: ``report_name`` or ``spec_id``.
    """

    def __init__(self, spark: SparkSession, root: str, found_by: str = "report_name"):
        self._spark = spark
        self._versions = VersionStore(spark, root)
        self._catalogue = BucketedTable(
            spark, f"{root}/catalogue", _CATALOGUE_SCHEMA, [found_by]
        )

    def run_ids(self) -> list[str]:
        """Return the ids of published runs, oldest first."""
        return list(
            dict.fromkeys(version.label for version in self._versions.published())
        )

    def run(self, run_id: str | None = None) -> Run:
        """Return a published run, by default the latest."""
        return Run(self._spark, self._versions.require(run_id).path)

    @contextmanager
    def new_run(
        self, options: RunOptions = DEFAULT_RUN_OPTIONS, input_bytes: int = 0
    ) -> Iterator[RunWriter]:
        """Yield a run writer and publish the run on success, replacing any run with the same id.

        ``input_bytes`` determines the number of buckets per dataset.
        """
        buckets = compute_num_buckets(self._spark, input_bytes)
        with self._versions.publish(options.run_id or new_run_id()) as folder:
            yield RunWriter(self._spark, folder, options.sheet_format, buckets)

    def last_entered(self) -> str | None:
        """Return the id of the run most recently registered in the catalogue."""
        return self._catalogue.label()

    def enter(self, run: Run, index_dataset: str = "index") -> None:
        """Atomically upsert the reports in a published run's ``index_dataset`` into the catalogue.

        Earlier entries with the same ``report_name`` and ``spec_id`` are replaced; others are kept.
        """

        def get_latest_entries(entries: DataFrame) -> DataFrame:
            return entries.groupBy("report_name", "spec_id").agg(
                F.max("run").alias("run")
            )

        entries = run.read(index_dataset).withColumn(
            "run", lit(run.folder.rpartition("/")[2])
        )
        self._catalogue.update(entries, get_latest_entries, parse_label(run.folder))

    def fetch(
        self, dataset: str, keys: str | int | DataFrame | None = None
    ) -> DataFrame:
        """Read a dataset across reports, optionally filtered by one key or a DataFrame of keys.

        A report name shared by several searches matches them all. Only matching buckets are read.
        """
        lookup_keys = [keys] if isinstance(keys, str | int) else keys
        entries = materialize(self._catalogue.read(lookup_keys))
        combined = self._spark.createDataFrame(
            [], DATASETS[dataset].schema().add("run", "string")
        )
        for folder_name in entries.select(collect_set("run")).first()[0]:
            run = Run(self._spark, f"{self._versions.root}/{folder_name}")
            df = run.read(dataset, entries.filter(col("run") == folder_name))
            combined = combined.union(df.withColumn("run", lit(folder_name)))
        joined = combined.join(broadcast_if_small(entries), ["spec_id", "run"])
        return joined.select("report_name", *DATASETS[dataset].schema().names)
