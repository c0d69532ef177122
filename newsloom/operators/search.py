"""Run the searches from all job sheets against the article archive in a single job.

Articles delivered more than once are deduplicated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    log1p,
    lower,
    map_from_entries,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from newsloom.functions.dates import item_pub_date
from newsloom.functions.text import occurrences
from newsloom.operators.intervals import join_date_ranges, join_range_sums
from newsloom.operators.matching import TermIndex, build_query, create_matcher
from newsloom.operators.ordering import rank_limits, top_n_with_group_limits
from newsloom.operators.sheets import (
    NEWEST_FIRST,
    OLDEST_FIRST,
    PAGE_SIZE,
    result_limit,
)
from newsloom.scratch import broadcast_if_small, materialize, estimate_num_tasks

SOURCE_KEY = ["src_spec_id", "seq"]

_MAX_EPOCH_DAY = 2**31 - 1

# Standard BM25 parameters (Robertson and Zaragoza, 2009). Title matches get double weight.
BM25_K1, BM25_B, TITLE_WEIGHT = 1.2, 0.75, 2


def in_date_range() -> Column:
    """Check that ``start_date <= pub_date <= end_date``, treating null bounds as unbounded."""
    day = col("pub_date")
    start = col("start_date")
    end = col("end_date")
    return (start.isNull() | (day >= start)) & (end.isNull() | (day <= end))


def date_range_filter(articles: DataFrame, specs: DataFrame) -> DataFrame:
    """Keep articles whose ``pub_date`` is in the date range of the search that fetched them."""
    ranges = broadcast_if_small(specs.select("spec_id", "start_date", "end_date"))
    return (
        articles.join(ranges, "spec_id")
        .filter(in_date_range())
        .select(*articles.columns)
    )


def build_corpus(articles: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Build a search corpus with each article's key, lowercase ``text`` and ``pub_date``."""
    title, snippet = (coalesce(name, lit("")) for name in ("title", "snippet_raw"))
    return articles.select(
        col("spec_id").alias("src_spec_id"),
        "seq",
        lower(concat(title, lit(" "), snippet)).alias("text"),
        item_pub_date().alias("pub_date"),
        *extra_cols,
    )


def with_queries(specs: DataFrame) -> DataFrame:
    """Add ``query`` and ``query_id`` to each search and materialize the result."""
    searches = specs.withColumn("query", build_query("include_terms", "exclude_terms"))
    return materialize(searches.withColumn("query_id", col("query.id")))


class SearchMatcher:
    """Matches a corpus against the distinct queries in the output of `with_queries`.

    Each query uses the date range spanning its searches and their maximum result limit (``most``).
    """

    def __init__(self, searches: DataFrame):
        def aggregate_bound(name: str, agg_func: Callable[[str], Column]) -> Column:
            return when(count(name) == count("*"), agg_func(name)).alias(name)

        self._matcher = create_matcher(searches)
        self._queries = searches.groupBy("query").agg(
            aggregate_bound("start_date", F.min),
            aggregate_bound("end_date", F.max),
            F.max(result_limit()).alias("most"),
        )

    def index(self, corpus: DataFrame, **derived_cols: Column) -> TermIndex:
        return self._matcher.index(corpus, SOURCE_KEY, **derived_cols)

    def match(self, corpus: DataFrame | TermIndex) -> DataFrame:
        """Return one row per article and matching ``query_id`` in date range, without the text."""
        index = corpus if isinstance(corpus, TermIndex) else self.index(corpus)
        return (
            index.match(self._queries)
            .filter(in_date_range())
            .drop("start_date", "end_date")
        )


def join_matches_to_searches(matches: DataFrame, searches: DataFrame) -> DataFrame:
    """Join matches to searches on ``query_id`` and each search's date range."""
    search_ranges = searches.select(
        "spec_id", "query_id", "start_date", "end_date", "max_pages", "sort_mode"
    )
    return join_date_ranges(matches, search_ranges, "query_id")


def match_searches(
    corpus: DataFrame, searches: DataFrame, *extra_cols: str
) -> DataFrame:
    """Like `keyword_search`, but takes the outputs of `build_corpus` and `with_queries`."""
    matches = SearchMatcher(searches).match(corpus)
    return join_matches_to_searches(matches, searches).select(
        "spec_id", *SOURCE_KEY, "pub_date", *extra_cols
    )


def keyword_search(
    articles: DataFrame, specs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return all matching articles per ``spec_id``, regardless of which search fetched them."""
    return match_searches(
        build_corpus(articles, *extra_cols), with_queries(specs), *extra_cols
    )


def _limit_to_max_pages(
    matches: DataFrame, searches: DataFrame, day_order: Column, sort_key: Column
) -> DataFrame:
    """Limit each search to ``max_pages``, ascending by ``day_order`` and then ``sort_key``.

    ``sort_key`` must be unique. To avoid a Cartesian product of a popular query's matches and
    searches, each day's sorted matches are split into blocks of 1, 2, 4, ... rows. Each search uses
    only the bounds and sizes of the blocks in its date range to find the cutoff key that satisfies
    its limit. It then joins the blocks starting at or before that cutoff, reading only a small
    multiple of the rows it returns.
    """
    limits = rank_limits(searches, result_limit())
    columns = [name for name in matches.columns if name not in ("query_id", "most")]
    keyed = matches.withColumn("key", sort_key)
    block = struct("query_id", "pub_date", length(F.bin("nth")).alias("number")).alias(
        "block"
    )
    daily_top_n = top_n_with_group_limits(
        keyed, ["query_id", "pub_date"], ["key"], "most", limits, "nth"
    )
    candidates = materialize(daily_top_n.select(block, "key", *columns))
    block_stats = (
        candidates.repartition(estimate_num_tasks(candidates), "block")
        .groupBy("block")
        .agg(
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            count("*").alias("size"),
        )
        .select("*", "block.query_id", "block.pub_date")
    )
    block_start, block_end = (
        struct("day", col(bound).alias("key")) for bound in ("first", "last")
    )
    window = Window.partitionBy("spec_id")
    selected_blocks = (
        join_matches_to_searches(block_stats, searches)
        .withColumns({"day": day_order, "limit": result_limit()})
        .withColumn(
            "enough", F.sum("size").over(window.orderBy("day", "last")) >= col("limit")
        )
        .withColumn("cutoff", F.min(when(col("enough"), block_end)).over(window))
        .filter(col("cutoff").isNull() | (block_start <= col("cutoff")))
        .select("spec_id", "block", "day", "limit")
    )
    selected_rows = selected_blocks.join(candidates, "block")
    rank = col("result_rank")
    return (
        top_n_with_group_limits(
            selected_rows, ["spec_id"], ["day", "key"], "limit", limits, "result_rank"
        )
        .withColumn("page_offset", (rank - (rank - 1) % PAGE_SIZE).cast("int"))
        .select("spec_id", rank, "page_offset", *columns)
    )


def search_corpus_top_n(corpus: DataFrame, searches: DataFrame) -> DataFrame:
    """Like `search_top_n`, but takes the outputs of `build_corpus` and `with_queries`."""
    matches = SearchMatcher(searches).match(corpus)
    mode = col("sort_mode")
    day = unix_date("pub_date")
    direction = when(mode == NEWEST_FIRST, -1).when(mode == OLDEST_FIRST, 1)
    day_order = coalesce(direction * day, lit(_MAX_EPOCH_DAY))
    return _limit_to_max_pages(matches, searches, day_order, struct(*SOURCE_KEY))


def search_top_n(articles: DataFrame, specs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return up to ``max_pages`` per search, in the requested date order or else source order."""
    return search_corpus_top_n(
        build_corpus(articles, *extra_cols),
        with_queries(specs.filter(result_limit() > 0)),
    )


def _term_weights(index: TermIndex, searches: DataFrame, n_articles: int) -> DataFrame:
    """Return each query's required terms with their BM25 inverse document frequencies."""
    idf = log1p((n_articles - col("count") + 0.5) / (col("count") + 0.5))
    return (
        searches.select("query_id", explode("query.required").alias("term"))
        .distinct()
        .join(broadcast_if_small(index.counts), "term")
        .groupBy("query_id")
        .agg(
            sort_array(collect_list(struct("term", idf.alias("idf")))).alias(
                "term_weights"
            )
        )
    )


def rank_searches(
    corpus: DataFrame, searches: DataFrame, n_articles: int, mean_length: float | None
) -> DataFrame:
    """Like `relevance_search`, but takes archive statistics and the output of `with_queries`.

    ``corpus`` must come from `build_corpus` and include the lowercase title as ``heading``. It may
    omit articles that contain no required term from any search.
    """
    saturation = BM25_K1 * (1 - BM25_B + BM25_B * length("text") / lit(mean_length))

    def build_term_freq_entry(term: Column) -> Column:
        title_freq = zeroifnull(occurrences(col("heading"), term))
        return struct(
            term, occurrences(col("text"), term) + (TITLE_WEIGHT - 1) * title_freq
        )

    def add_term_score(score: Column, term_weight: Column) -> Column:
        tf = col("hits")[term_weight["term"]]
        return score + term_weight["idf"] * tf * (BM25_K1 + 1) / (
            tf + col("saturation")
        )

    matcher = SearchMatcher(searches)
    term_freqs = map_from_entries(transform("terms", build_term_freq_entry))
    index = matcher.index(corpus, hits=term_freqs, saturation=saturation)
    scored = (
        matcher.match(index)
        .join(
            broadcast_if_small(_term_weights(index, searches, n_articles)), "query_id"
        )
        .withColumn("score", aggregate("term_weights", lit(0.0), add_term_score))
        .drop("term_weights", "heading", "hits", "saturation")
    )
    return _limit_to_max_pages(
        scored, searches, lit(0), struct(-col("score"), *SOURCE_KEY)
    )


def relevance_search(
    articles: DataFrame, specs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return up to ``max_pages`` per search by BM25 ``score``, using archive-wide statistics."""
    searches = with_queries(specs.filter(result_limit() > 0))
    corpus = build_corpus(articles, lower("title").alias("heading"), *extra_cols)
    lengths = corpus.select(*SOURCE_KEY, length("text").alias("length")).distinct()
    return rank_searches(
        corpus, searches, *lengths.select(count("*"), avg("length")).first()
    )


def count_funnel_steps(corpus: DataFrame, specs: DataFrame) -> DataFrame:
    """Like `search_funnel`, but takes the output of `build_corpus`.

    Match counts are pre-aggregated by query and by date bin before the join to searches.
    """
    steps = {
        "n_keyword": build_query(array("keyword")),
        "n_required": build_query("include_terms"),
        "n_allowed": build_query("include_terms", "exclude_terms"),
    }
    step_structs = [
        struct(lit(k).alias("step"), query.alias("query")) for k, query in steps.items()
    ]
    search_steps = materialize(specs.select("*", inline(array(*step_structs))))
    matches = create_matcher(search_steps).match(corpus, SOURCE_KEY)
    daily_counts = materialize(matches.groupBy("query_id", "pub_date").count())
    query_counts = daily_counts.groupBy("query_id").agg(F.sum("count").alias("count"))
    step = col("step")
    search_cols = ["spec_id", "keyword", "max_pages"]
    step_queries = search_steps.selectExpr(
        *search_cols, "step", "query.id AS query_id", "start_date", "end_date"
    )
    range_queries = step_queries.filter(step == "n_allowed").withColumn(
        "step", lit("n_in_range")
    )

    def sum_step_counts(name: str) -> Column:
        return zeroifnull(F.sum(when(step == name, col("count")))).alias(name)

    return (
        step_queries.join(broadcast_if_small(query_counts), "query_id", "left")
        .unionByName(join_range_sums(daily_counts, range_queries, "query_id", "count"))
        .groupBy(*search_cols)
        .agg(*map(sum_step_counts, [*steps, "n_in_range"]))
        .withColumn("n_returned", least("n_in_range", result_limit()))
        .drop("max_pages")
    )


def search_funnel(articles: DataFrame, specs: DataFrame) -> DataFrame:
    """Count articles per search after each filter: keyword, terms, exclusions, dates, page limit."""
    return count_funnel_steps(build_corpus(articles), specs)
