"""A persistent inverted index of the article archive. Search cost scales roughly with result size.

Each load appends one immutable *segment* per publication month. A segment stores its articles in
blocks sorted by id, and its postings (`newsloom.operators.postings`) in the same number of buckets
sorted by gram. A search prunes to the months in its date range, then to the buckets of its grams,
and then to the blocks of its candidates. Within those files, Parquet's page index skips the rest.

Frequent loads create many small segments, each of which a search would have to open. A month's
segments are therefore merged by size-tiered compaction (Bentley and Saxe, J. Algorithms 1980).
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    dense_rank,
    explode,
    from_json,
    lit,
    lower,
    nullif,
    pmod,
    rank,
    row_number,
    shiftleft,
    shiftright,
    struct,
    trunc,
    unix_date,
    xxhash64,
)

from newsloom import files, settings
from newsloom.functions.ranges import bucket_index, constant_array
from newsloom.operators import postings, search
from newsloom.operators.groups import drop_duplicates_per_batch
from newsloom.operators.matching import build_query
from newsloom.operators.search import SOURCE_KEY
from newsloom.operators.sheets import result_limit
from newsloom.scratch import broadcast_if_small, materialize
from newsloom.sources.versions import (
    Version,
    VersionStore,
    parse_label,
    retry_on_conflict,
)

_ARTICLES_SCHEMA = """
    id BIGINT, month INT, src_spec_id BIGINT, seq BIGINT, text STRING, pub_date DATE, link STRING,
    title STRING"""
_SEGMENTS_FILE = "_shelves.json"
_SEGMENTS_SCHEMA = "ARRAY<STRUCT<month: INT, first_block: BIGINT, n_blocks: BIGINT>>"

# A month key is the epoch day of the month's first day. This sentinel marks undated articles.
_UNDATED_MONTH = -(2**31)
# An article id is its block number, followed by this many bits for its position in the block.
_POSITION_BITS = 32
# Approximate size of an article in a block. Its postings take about the same space.
_ARTICLE_BYTES = 512
_PAGE_BITS = 8
# Use small pages for page-level skipping, and the v2 writer to delta-encode increasing integers.
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2**_PAGE_BITS,
    "parquet.enable.dictionary": False,
    "parquet.writer.version": "v2",
}
# Maximum number of gram or page ranges pushed down to a scan. Above this, whole files are read.
_MAX_PUSHDOWN_RANGES = 128


class Segment(NamedTuple):
    """Metadata for one month of one load. Block and bucket numbers are unique across segments."""

    load: str
    month: int
    first_block: int
    n_blocks: int
    n_articles: int
    n_characters: int

    @property
    def blocks(self) -> range:
        return range(self.first_block, self.first_block + self.n_blocks)


def _to_month_key(date_col: str) -> Column:
    return unix_date(trunc(date_col, "month"))


def _block(segments: Sequence[Segment], *hash_cols: Column | str) -> Column:
    """Hash a row to its block or bucket. ``segments`` must be from one load, sorted by month."""
    segment_index = (
        bucket_index([segment.month for segment in segments], col("month")) - 1
    )
    first_blocks, block_counts = zip(*((s.first_block, s.n_blocks) for s in segments))
    offset = pmod(xxhash64(*hash_cols), constant_array(block_counts)[segment_index])
    return constant_array(first_blocks)[segment_index] + offset


def _map_blocks_to_segments(
    blocks: Iterable[int], segments: Sequence[Segment]
) -> list[tuple[Segment, int]]:
    first_blocks = [segment.first_block for segment in segments]
    return [
        (segments[bisect_right(first_blocks, block) - 1], block) for block in blocks
    ]


def _sum_sizes_by_month(segments: Iterable[Segment]) -> dict[int, tuple[int, int]]:
    """Return the total article and character counts per month."""
    sizes = {}
    for segment in segments:
        n_articles, n_characters = sizes.get(segment.month, (0, 0))
        sizes[segment.month] = (
            n_articles + segment.n_articles,
            n_characters + segment.n_characters,
        )
    return sizes


def _compute_corpus_stats(corpus: DataFrame) -> tuple[dict[int, tuple[int, int]], bool]:
    """Return deduplicated article and character counts per month, and a consistency flag.

    The flag is true if all rows with the same key agree on month and text length.
    """
    length = F.length("text").alias("length")
    variants = corpus.select(*SOURCE_KEY, "month", length).distinct()
    stats = (
        variants.groupBy(*SOURCE_KEY)
        .agg(
            F.min("month").alias("month"),
            F.min("length").alias("size"),
            count("*").alias("n"),
        )
        .groupBy("month")
        .agg(struct(count("*"), F.sum("size")), F.max("n"))
        .collect()
    )
    return {month: size for month, size, _ in stats}, all(n == 1 for *_, n in stats)


def select_segments_to_merge(segments: Iterable[Segment], fan_in: int) -> list[Segment]:
    """Select segments to merge so that every month has fewer than ``fan_in`` per size tier.

    The selected segments are to be merged into one per month. Each tier is ``fan_in`` times larger
    than the previous one. A merge promotes all its articles to a higher tier, so write
    amplification is logarithmic.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two shelves.")

    def get_tier(n_articles: int) -> int:
        return 1 + get_tier(n_articles // fan_in) if n_articles else 0

    to_merge = []
    sorted_segments = sorted(segments, key=attrgetter("month", "n_articles"))
    for _, month_group in groupby(sorted_segments, attrgetter("month")):
        seen, selected = [], []
        for tier, tier_group in groupby(
            month_group, lambda segment: get_tier(segment.n_articles)
        ):
            tier_group = list(tier_group)
            merged_tier = get_tier(sum(s.n_articles for s in selected))
            seen = seen + tier_group
            if len(tier_group) + (merged_tier == tier) >= fan_in:
                selected = seen
        to_merge += selected
    return to_merge


def _write_blocks(df: DataFrame, path: str, sort_col: str) -> None:
    sorted_df = df.sortWithinPartitions("block", sort_col)
    sorted_df.write.options(**_PARQUET_OPTIONS).partitionBy("block").parquet(path)


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _push_down_ranges(df: DataFrame, column: str, ranges: DataFrame) -> DataFrame:
    """Filter ``column`` to ``ranges`` for predicate pushdown, unless there are too many ranges."""
    distinct_ranges = ranges.distinct().take(_MAX_PUSHDOWN_RANGES + 1)
    if len(distinct_ranges) > _MAX_PUSHDOWN_RANGES:
        return df
    return df.filter(
        _any_of([col(column).between(*bounds) for bounds in distinct_ranges])
    )


def _build_unbounded_queries(df: DataFrame, query: Column) -> DataFrame:
    null_bounds = (
        lit(None).cast("date").alias(name) for name in ("start_date", "end_date")
    )
    return df.select(query.alias("query"), *null_bounds)


class TextIndex:
    """The inverted index stored at ``root``. A missing index is treated as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionStore(spark, root)

    def _shelves(self, version: Version | None) -> list[Segment]:
        manifest = (
            files.read_text(self._spark, f"{version.path}/{_SEGMENTS_FILE}")
            if version
            else "[]"
        )
        return [Segment(*entry) for entry in json.loads(manifest)]

    def shelves(self) -> list[Segment]:
        """Return the segments of the latest published version."""
        return self._shelves(self._versions.latest())

    def _scan(self, table: str, blocks: Iterable[tuple[Segment, int]]) -> DataFrame:
        partitions = defaultdict(set)
        for segment, block in blocks:
            partitions[f"{self._versions.root}/{segment.load}/{table}"].add(
                f"block={block}"
            )
        paths = [
            f"{folder}/{name}"
            for folder, names in partitions.items()
            for name in names.intersection(files.list_names(self._spark, folder))
        ]
        schema = _ARTICLES_SCHEMA if table == "articles" else postings.SCHEMA
        return self._spark.read.schema(schema).parquet(*paths)

    def _scan_whole(self, table: str, segments: Iterable[Segment]) -> DataFrame:
        return self._scan(table, ((s, block) for s in segments for block in s.blocks))

    def add(self, articles: DataFrame, label: str = "load") -> int:
        """Deduplicate ``articles``, index those not yet indexed, and return the number added.

        Only keys in the same months are read from earlier loads, filtered by ``src_spec_id`` if
        the articles come from few searches. The load is published atomically, so an interrupted
        load leaves the index unchanged. It is retried on a write conflict.
        """
        month = coalesce(_to_month_key("pub_date"), lit(_UNDATED_MONTH))
        corpus = search.build_corpus(articles, "link", "title").withColumn(
            "month", month
        )
        return retry_on_conflict(lambda: self._add(corpus, label))

    def _not_held(self, corpus: DataFrame, segments: Sequence[Segment]) -> DataFrame:
        if not segments:
            return corpus
        months = set(corpus.select(collect_set("month")).first()[0])
        indexed = self._scan_whole(
            "articles", (s for s in segments if s.month in months)
        )
        spec_ranges = corpus.select("src_spec_id", col("src_spec_id").alias("last"))
        keys = _push_down_ranges(indexed, "src_spec_id", spec_ranges).select(
            *SOURCE_KEY
        )
        duplicates = keys.join(
            corpus.select(*SOURCE_KEY).hint("merge"), SOURCE_KEY, "left_semi"
        )
        return corpus.join(broadcast_if_small(duplicates), SOURCE_KEY, "left_anti")

    def _add(self, corpus: DataFrame, label: str) -> int:
        version = self._versions.latest()
        existing_segments = self._shelves(version)
        new_articles = self._not_held(corpus, existing_segments)
        sizes, is_consistent = _compute_corpus_stats(new_articles)
        if not is_consistent:
            new_articles = materialize(new_articles.dropDuplicates(SOURCE_KEY))
            sizes, _ = _compute_corpus_stats(new_articles)
        if sizes:
            self._publish(version, label, existing_segments, new_articles, sizes)
        return sum(n_articles for n_articles, _ in sizes.values())

    def compact(self, fan_in: int = 4) -> int:
        """Merge the segments chosen by `select_segments_to_merge` and return their count.

        Only those segments are read. Search results are the same before, during and after
        compaction, and concurrent loads are not lost.
        """

        def try_compact() -> int:
            version = self._versions.latest()
            segments = self._shelves(version)
            if to_merge := set(select_segments_to_merge(segments, fan_in)):
                retained = [segment for segment in segments if segment not in to_merge]
                corpus = self._scan_whole("articles", to_merge).drop("id")
                self._publish(
                    version, "merged", retained, corpus, _sum_sizes_by_month(to_merge)
                )
            return len(to_merge)

        return retry_on_conflict(try_compact)

    def _publish(
        self,
        version: Version | None,
        label: str,
        retained: list[Segment],
        corpus: DataFrame,
        sizes: dict[int, tuple[int, int]],
    ) -> None:
        """Publish the next version: the ``retained`` segments plus one per month of ``corpus``."""
        rows_per_block = max(settings.bucket_bytes(self._spark) // _ARTICLE_BYTES, 1)
        with self._versions.publish_after(version, label) as folder:
            segments, block = [], retained[-1].blocks.stop if retained else 0
            for month, size in sorted(sizes.items()):
                n_blocks = math.ceil(size[0] / rows_per_block)
                segments.append(
                    Segment(folder.rpartition("/")[2], month, block, n_blocks, *size)
                )
                block += n_blocks
            self._write_shelves(corpus, segments, folder)
            files.create_file(
                self._spark,
                f"{folder}/{_SEGMENTS_FILE}",
                json.dumps(retained + segments),
            )

    def _write_shelves(
        self, corpus: DataFrame, segments: Sequence[Segment], folder: str
    ) -> None:
        # Consecutive results of a search often match together again, so co-locate them in a page.
        block = _block(segments, "src_spec_id", shiftright("seq", _PAGE_BITS))
        block_window = Window.partitionBy("block").orderBy(*SOURCE_KEY)
        # Duplicates are adjacent in this window, so deduplication needs no extra shuffle.
        columns = {
            "id": shiftleft("block", _POSITION_BITS)
            + dense_rank().over(block_window)
            - 1,
            "is_first": row_number().over(block_window) == rank().over(block_window),
        }
        with_blocks = drop_duplicates_per_batch(corpus, SOURCE_KEY).withColumn(
            "block", block
        )
        with_ids = with_blocks.withColumns(columns).filter("is_first").drop("is_first")
        _write_blocks(with_ids, f"{folder}/articles", "id")
        postings_df = postings.list_postings(self._scan_whole("articles", segments))
        bucketed = postings_df.withColumn("block", _block(segments, "gram")).hint(
            "rebalance", "block"
        )
        _write_blocks(bucketed, f"{folder}/postings", "gram")

    def gram_counts(self, label: str) -> DataFrame:
        """Count articles per ``pub_month`` and ``gram``.

        ``n_articles`` is the total and ``n_added`` is the number loaded under ``label``.
        Articles in segments created by `compact` count under the label ``merged``.
        """
        segments = self.shelves()
        block_ranges = [s.blocks for s in segments if parse_label(s.load) == label]
        edges = [
            edge << _POSITION_BITS
            for blocks in block_ranges
            for edge in (blocks.start, blocks.stop)
        ]
        n_added = col("n_articles") * (bucket_index(edges, col("first_id")) % 2)
        pub_month = date_from_unix_date(nullif("month", lit(_UNDATED_MONTH))).alias(
            "pub_month"
        )
        return (
            self._scan_whole("postings", segments)
            .groupBy(pub_month, "gram")
            .agg(
                F.sum("n_articles").alias("n_articles"), F.sum(n_added).alias("n_added")
            )
        )

    def _postings_for(
        self, lookups: DataFrame, segments: Sequence[Segment]
    ) -> DataFrame:
        grams = lookups.select("month", explode("grams").alias("gram"))
        manifest = from_json(
            lit(json.dumps([s._asdict() for s in segments])), _SEGMENTS_SCHEMA
        )
        month_segment = explode(
            F.filter(manifest, lambda s: s["month"] == col("month"))
        )
        bucket = col("shelf.first_block") + pmod(xxhash64("gram"), "shelf.n_blocks")
        (buckets,) = (
            grams.withColumn("shelf", month_segment).select(collect_set(bucket)).first()
        )
        postings_df = self._scan("postings", _map_blocks_to_segments(buckets, segments))
        return _push_down_ranges(
            postings_df, "gram", grams.select("gram", col("gram").alias("last"))
        )

    def _articles_with(self, ids: DataFrame, segments: Sequence[Segment]) -> DataFrame:
        (blocks,) = ids.select(collect_set(shiftright("id", _POSITION_BITS))).first()
        df = self._scan("articles", _map_blocks_to_segments(blocks, segments))
        page_start = col("id").bitwiseAND(-(2**_PAGE_BITS))
        pruned = _push_down_ranges(
            df, "id", ids.select(page_start, page_start + 2**_PAGE_BITS - 1)
        )
        return pruned.join(broadcast_if_small(ids), "id", "left_semi")

    def candidates(self, searches: DataFrame) -> DataFrame:
        """Return a superset of the articles that match ``searches``, as built by `with_queries`.

        A search whose required terms yield no grams needs a full scan of its months.
        """
        return self._candidates(searches, self.shelves()).drop("title")

    def _candidates(
        self, searches: DataFrame, segments: Sequence[Segment]
    ) -> DataFrame:
        def is_in_range(month: Column) -> Column:
            day = nullif(month, lit(_UNDATED_MONTH))
            start = _to_month_key("start_date")
            end = _to_month_key("end_date")
            return (start.isNull() | (day >= start)) & (end.isNull() | (day <= end))

        months = constant_array(sorted({segment.month for segment in segments})).cast(
            "array<int>"
        )
        month = explode(F.filter(months, is_in_range)).alias("month")
        grams = postings.distinct_grams("query.required").alias("grams")
        lookups = materialize(searches.select(grams, month).distinct())
        full_scan_months = set(
            lookups.filter(F.size("grams") == 0).select(collect_set("month")).first()[0]
        )
        lookup_segments = [
            segment for segment in segments if segment.month not in full_scan_months
        ]
        ids = materialize(
            postings.find_candidate_ids(
                lookups, self._postings_for(lookups, lookup_segments)
            )
        )
        scanned = self._scan_whole(
            "articles", (s for s in segments if s.month in full_scan_months)
        )
        return (
            self._articles_with(ids, lookup_segments)
            .unionByName(scanned)
            .drop("id", "month")
        )

    def search(self, specs: DataFrame) -> DataFrame:
        """Run the equivalent of `newsloom.operators.search.keyword_search` on the index."""
        searches = search.with_queries(specs)
        return search.match_searches(self.candidates(searches), searches, "link")

    def first_pages(self, specs: DataFrame) -> DataFrame:
        """Run the equivalent of `newsloom.operators.search.search_top_n` on the index."""
        searches = search.with_queries(specs.filter(result_limit() > 0))
        return search.search_corpus_top_n(self.candidates(searches), searches)

    def best_pages(self, specs: DataFrame) -> DataFrame:
        """Run the equivalent of `newsloom.operators.search.relevance_search` on the index.

        Corpus statistics come from the segment manifest. A term's weight depends on its global
        document frequency, so each required term is looked up separately across all months.
        """
        searches = search.with_queries(specs.filter(result_limit() > 0))
        segments = self.shelves()
        terms = searches.select(explode("query.required").alias("term"))
        term_queries = _build_unbounded_queries(
            terms, struct(array("term").alias("required"))
        )
        corpus = self._candidates(term_queries, segments).select(
            *SOURCE_KEY,
            "text",
            "pub_date",
            lower("title").alias("heading"),
            "title",
            "link",
        )
        n_articles = sum(s.n_articles for s in segments)
        mean_length = (
            sum(s.n_characters for s in segments) / n_articles if segments else None
        )
        return search.rank_searches(corpus, searches, n_articles, mean_length)

    def funnel(self, specs: DataFrame) -> DataFrame:
        """Run the equivalent of `newsloom.operators.search.search_funnel` on the index.

        Every step is a subset of the first, so only the keywords are looked up, across all months.
        """
        corpus = self.candidates(
            _build_unbounded_queries(specs, build_query(array("keyword")))
        )
        return search.count_funnel_steps(corpus.drop("link"), specs)
