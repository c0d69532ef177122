"""Incremental refresh: ingest a fetcher's new files and rebuild only the affected reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from newsloom.operators import extraction, report
from newsloom.operators.clustering import LOOSE, ClusteringConfig
from newsloom.operators.report import NounSource
from newsloom.plans import inputs
from newsloom.plans.reports import write_bundle
from newsloom.scratch import materialize, scratch_scope, stored_bytes
from newsloom.sources.bucketed import BucketedTable
from newsloom.sources.page_archive import PageArchive
from newsloom.sources.report_store import DATASETS, ReportStore, Run, RunOptions
from newsloom.sources.versions import resolve_output_path

_PARSED_PAGES_SCHEMA = f"""
    spec_id BIGINT, fetch_id BIGINT, keyword STRING, page_offset INT, crawled_at TIMESTAMP_NTZ,
    items {extraction.ITEMS_SCHEMA}"""
_LOADS_PREFIX = "loads_"


class ReportRefresh:
    """Maintains each search's latest report and its incremental state under ``root``.

    A run has three steps: load files into the ``archive``, parse the new pages and bucket them by
    search, and replace the ``reports`` of the affected searches. Each step commits atomically,
    along with the number of loads it has processed. A restart therefore resumes where the last run
    stopped, and no page is parsed twice. Do not run refreshes concurrently.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.archive = PageArchive(spark, f"{root}/archive")
        self.reports = ReportStore(spark, f"{root}/reports", found_by="spec_id")
        self._parsed = BucketedTable(
            spark,
            f"{root}/parsed",
            _PARSED_PAGES_SCHEMA,
            ["spec_id"],
            spread=["fetch_id"],
        )

    def run(
        self,
        input_dir: str,
        press_directory: DataFrame,
        file_format: str = "json",
        rule: ClusteringConfig = LOOSE,
        nouns: NounSource = None,
    ) -> DataFrame:
        """Process new files in ``input_dir`` and return refreshed searches with report counts."""
        self.archive.load(input_dir, file_format)
        n_loads = self.archive.n_loads()

        def get_pending_loads(label: str | None) -> range:
            return range(
                int(label.removeprefix(_LOADS_PREFIX)) if label else 0, n_loads
            )

        if loads := get_pending_loads(self._parsed.label()):
            parsed = self.archive.pages(loads).withColumn(
                "items", extraction.page_items("html")
            )
            self._parsed.update(parsed, None, f"{_LOADS_PREFIX}{n_loads}")
        if loads := get_pending_loads(self.reports.last_entered()):
            with scratch_scope(self._spark):
                return self._remake(loads, press_directory, rule, nouns).read(
                    "refreshed"
                )
        return self._spark.createDataFrame([], DATASETS["refreshed"].schema())

    def _remake(
        self,
        loads: range,
        press_directory: DataFrame,
        rule: ClusteringConfig,
        nouns: NounSource,
    ) -> Run:
        new_pages = self.archive.pages(loads).groupBy("spec_id")
        affected_searches = materialize(new_pages.agg(count("*").alias("n_new_pages")))
        pages = materialize(self._parsed.read(affected_searches))
        items = extraction.explode_items(pages)
        articles = report.clustered_report(
            items, press_directory, story_rule=rule, nouns=nouns
        )
        with self.reports.new_run(
            RunOptions(f"{_LOADS_PREFIX}{loads.stop}"), stored_bytes(pages)
        ) as run:
            write_bundle(run, articles)
            counts = report.with_report_counts(
                affected_searches, pages, run.read("articles"), run.read("keywords")
            )
            run.write("refreshed", counts)
        self.reports.enter(run, "refreshed")
        return run


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    file_format: str = "json",
    rule: ClusteringConfig = LOOSE,
    noun_model: str | None = None,
) -> DataFrame:
    """Ingest page files that arrived since the last run and rebuild the affected reports.

    Files are read from ``inbox``, which defaults to ``<data_dir>/inbox``. Affected reports are built
    as in `news_report`; all others are left unchanged. Returns one row per refreshed search.
    """
    refresh = ReportRefresh(
        spark, resolve_output_path(spark, out_dir, "refresh_reports")
    )
    nouns = inputs.noun_source(spark, data_dir, noun_model=noun_model)
    press_directory = inputs.directory(spark, data_dir)
    return refresh.run(
        inbox or f"{data_dir}/inbox", press_directory, file_format, rule, nouns
    )
