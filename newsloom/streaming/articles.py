"""Streaming jobs over result pages, extracted articles and analysed articles.

Every job exposes ``start``, which also resumes from a checkpoint, and ``read``. Results are
independent of arrival order, batch boundaries and restarts. Redelivered rows are deduplicated
within and across batches, and late rows are never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.text import clean_press_name, is_filled
from newsloom.operators import search
from newsloom.operators.clustering import LOOSE, ClusteringConfig, cluster_documents
from newsloom.operators.counts import (
    CLOUD_WORDS,
    by_frequency,
    cloud_weights,
    keyword_frequency,
)
from newsloom.operators.extraction import extract_articles
from newsloom.operators.groups import deduplicate
from newsloom.operators.matching import TermIndex
from newsloom.operators.report import enrich_items
from newsloom.operators.tfidf import drop_empty_nouns
from newsloom.scratch import broadcast_if_small, materialize
from newsloom.sources.schemas import ARTICLE_KEY, SEARCH_KEY
from newsloom.sources.text_index import TextIndex
from newsloom.streaming.sinks import (
    AppendTable,
    UpsertTable,
    for_each_batch,
    make_latest_batch_merge,
)


class ArticleIngest:
    """Ingest result pages as cleaned, deduplicated articles with dates, publisher IDs and nouns."""

    SCHEMA = """
        fetch_id BIGINT, item_pos INT, spec_id BIGINT, keyword STRING, crawled_at TIMESTAMP_NTZ,
        pub_date DATE, press_id STRING, press_name STRING, title STRING, link STRING,
        snippet STRING, nouns ARRAY<STRING>"""

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendTable(spark, root, self.SCHEMA)

    def start(
        self, pages: DataFrame, press_directory: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return self._table.start(
            enrich_items(extract_articles(pages), press_directory), every
        )

    def read(self) -> DataFrame:
        return self._table.read()


class SearchAlerts:
    """Maintain one hit per search spec and link, with its first observation and observation count.

    Observations of a link with the same publication date and terms match the same searches, so
    they are pre-aggregated before matching.
    """

    SCHEMA = """
        spec_id BIGINT, link STRING, n_sightings BIGINT,
        first STRUCT<crawled_at: TIMESTAMP_NTZ, src_spec_id: BIGINT, seq: BIGINT, title: STRING>"""

    def __init__(self, spark: SparkSession, root: str):
        self._table = UpsertTable(spark, root, self.SCHEMA, ["link"], self._add_up)

    @staticmethod
    def _add_up(hits: DataFrame, group_cols: Sequence[str] = ("spec_id",)) -> DataFrame:
        # Group by link first to keep each link's hits adjacent: the repeated values compress well
        # in the shuffle, and rows arrive already in the table's sort order.
        return hits.groupBy("link", *group_cols).agg(
            F.sum("n_sightings").alias("n_sightings"), F.min("first").alias("first")
        )

    def start(
        self, articles: DataFrame, specs: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        searches = search.with_queries(specs)
        matcher = search.SearchMatcher(searches)

        def match_batch(corpus: DataFrame, _: int) -> DataFrame:
            first_observation = struct("crawled_at", *search.SOURCE_KEY, "title")
            observations = matcher.index(corpus).rows.withColumns(
                {
                    "first": first_observation,
                    "n_sightings": lit(1),
                    "terms": sort_array("terms"),
                }
            )
            aggregated_index = TermIndex(
                self._add_up(observations, ["pub_date", "terms"])
            )
            return search.join_matches_to_searches(
                matcher.match(aggregated_index), searches
            )

        corpus = search.build_corpus(
            articles.filter(is_filled("link")), "link", "crawled_at", "title"
        )
        return self._table.start(
            deduplicate(corpus, search.SOURCE_KEY), match_batch, every
        )

    def read(self) -> DataFrame:
        first_seen = col("first.crawled_at").alias("first_seen")
        hits = self._table.read()
        return hits.select("spec_id", "link", first_seen, "first.title", "n_sightings")


class LiveSearch:
    """Add incoming articles to the text index and query it with the searches in ``specs``.

    Unlike `SearchAlerts`, a search added later also matches earlier articles. The stream is
    stateless: the index skips articles it already contains, so replaying a batch is idempotent.
    """

    def __init__(self, index: TextIndex, root: str, specs: DataFrame):
        self._index = index
        self._root = root
        self._specs = specs

    def start(self, articles: DataFrame, every: str | None = None) -> StreamingQuery:
        def index_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._index.add(
                materialize(batch_df, articles.sparkSession), f"batch_{batch_id}"
            )
            self._index.compact()

        return for_each_batch(articles, self._root, index_batch, every)

    def read(self) -> DataFrame:
        return self._index.search(self._specs)


class WindowVolume:
    """Count articles, distinct links and distinct publishers per keyword over a sliding window.

    Windows span one day by default. Distinct counts are not additive, so the columns they need
    are stored and every window affected by a batch is recomputed, regardless of its age.
    """

    SIGHTINGS = """
        spec_id BIGINT, seq BIGINT, keyword STRING, crawled_at TIMESTAMP_NTZ, link STRING,
        press_name STRING, period TIMESTAMP_NTZ"""
    SCHEMA = """
        keyword STRING, window_start TIMESTAMP_NTZ, n_articles BIGINT, n_links BIGINT,
        n_publishers BIGINT, batch_id BIGINT"""
    KEY = ["keyword", "window_start"]
    # Observations are bucketed by window-length periods, so a window spans at most two periods.
    PERIOD = ["keyword", "period"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        slide_hours: int = 6,
        slides_per_window: int = 4,
    ):
        self._sightings = UpsertTable(
            spark, f"{root}/sightings", self.SIGHTINGS, self.PERIOD
        )
        self._counts = UpsertTable(
            spark, root, self.SCHEMA, self.KEY, make_latest_batch_merge(self.KEY)
        )
        self._slide = f"{slide_hours} hours"
        self._length = f"{slide_hours * slides_per_window} hours"

    def _period(self, time_col: str) -> Column:
        return F.window(time_col, self._length).start

    def _in_windows(self, observations: DataFrame) -> DataFrame:
        window = F.window("crawled_at", self._length, self._slide)
        return observations.withColumn("window_start", window.start)

    def _recount(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self._sightings.upsert(batch_df, batch_id)
        affected_windows = broadcast_if_small(
            self._in_windows(batch_df).select(*self.KEY).distinct()
        )
        start = col("window_start")
        bounds = explode(array(start, start + expr(f"INTERVAL {self._length}"))).alias(
            "end"
        )
        periods = affected_windows.select("keyword", bounds).withColumn(
            "period", self._period("end")
        )
        return (
            self._in_windows(self._sightings.read(periods).distinct())
            .join(affected_windows, self.KEY, "left_semi")
            .groupBy(*self.KEY)
            .agg(
                count("*").alias("n_articles"),
                count_distinct("link").alias("n_links"),
                count_distinct("press_name").alias("n_publishers"),
                lit(batch_id).alias("batch_id"),
            )
        )

    def start(self, articles: DataFrame, every: str | None = None) -> StreamingQuery:
        observations = articles.select(
            *ARTICLE_KEY,
            "keyword",
            "crawled_at",
            when(is_filled("link"), col("link")).alias("link"),
            clean_press_name("press_raw").alias("press_name"),
            self._period("crawled_at").alias("period"),
        )
        return self._counts.start(observations, self._recount, every)

    def read(self) -> DataFrame:
        return self._counts.read().drop("batch_id")


class WordCloudWeights:
    """Maintain word cloud weights for each keyword.

    The streaming aggregation counts all terms and emits those updated by a batch. Counts never
    decrease, so the new cloud is a subset of the previous cloud plus the top updated terms.
    """

    SCHEMA = "keyword STRING, term STRING, frequency BIGINT, weight DOUBLE"

    def __init__(self, spark: SparkSession, root: str, max_words: int = CLOUD_WORDS):
        self._table = UpsertTable(spark, root, self.SCHEMA, ["keyword"], self._leaders)
        self._max_words = max_words

    def _leaders(self, counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy("keyword", "term").agg(
            F.max("frequency").alias("frequency")
        )
        return cloud_weights(
            latest_counts, ["keyword"], by_frequency(), self._max_words
        )

    def start(self, noun_docs: DataFrame, every: str | None = None) -> StreamingQuery:
        documents = deduplicate(
            noun_docs.select(*ARTICLE_KEY, "keyword", "nouns"), ARTICLE_KEY
        )
        return self._table.start(keyword_frequency(documents, ["keyword"]), every=every)

    def read(self) -> DataFrame:
        return self._table.read()


class StoryLabels:
    """Maintain story cluster labels for each search.

    A new document changes the term weights of its entire search, so every search affected by a
    batch is reclustered from its stored documents. Labels of other searches are unchanged.
    """

    DOCUMENTS = "spec_id BIGINT, seq BIGINT, nouns ARRAY<STRING>"
    SCHEMA = "spec_id BIGINT, seq BIGINT, cluster_id INT, batch_id BIGINT"

    def __init__(self, spark: SparkSession, root: str, rule: ClusteringConfig = LOOSE):
        self._documents = UpsertTable(
            spark, f"{root}/documents", self.DOCUMENTS, SEARCH_KEY, spread=["seq"]
        )
        merge_latest = make_latest_batch_merge(ARTICLE_KEY)
        self._labels = UpsertTable(
            spark, root, self.SCHEMA, SEARCH_KEY, merge_latest, spread=["seq"]
        )
        self._rule = rule

    def _relabel(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self._documents.upsert(batch_df, batch_id)
        documents = self._documents.read(only=batch_df)
        return cluster_documents(documents, rule=self._rule).withColumn(
            "batch_id", lit(batch_id)
        )

    def start(self, noun_docs: DataFrame, every: str | None = None) -> StreamingQuery:
        documents = drop_empty_nouns(noun_docs).select(*ARTICLE_KEY, "nouns")
        return self._labels.start(
            deduplicate(documents, ARTICLE_KEY), self._relabel, every
        )

    def read(self) -> DataFrame:
        return self._labels.read().drop("batch_id")
