"""Article history, deduplicated by keyword and link, and change tracking across polls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    asc_nulls_last,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    hour,
    lit,
    make_dt_interval,
    max_by,
    posexplode,
    size,
    struct,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from newsloom.functions.dates import item_pub_date, pub_date_calendar
from newsloom.functions.text import is_filled
from newsloom.operators.extraction import extract_articles_without_dedup
from newsloom.operators.ordering import number_rows, top_n, with_adjacent_row
from newsloom.scratch import broadcast_if_small, materialize

HISTORY_KEY = ["keyword", "link"]
DETAIL_COLUMNS = ["title", "press_name", "pub_date"]

# Each row records its source, so that a late-arriving crawl never overwrites a newer one: a poll,
# a backfilled article, or a row (``seq``) of the pre-existing history. ``added_by`` is the run that
# first inserted the link, and ``won_by`` is the run that supplied the current row.
SCHEMA = """
    keyword STRING, link STRING, title STRING, press_name STRING, pub_date DATE,
    added_by STRING, won_by STRING, crawled_at TIMESTAMP_NTZ, poll_id BIGINT, item_pos INT,
    src_spec_id BIGINT, src_seq BIGINT, seq BIGINT"""

# Run names.
STORED = "stored"
BATCH = "batch"
STREAM = "stream"
BACKFILL = "backfill"

SESSION_GAP_HOURS = 12


def _with_details(items: DataFrame) -> DataFrame:
    """Derive the history detail columns, using the raw publisher and the calendar date rule."""
    dated_df = items.withColumn("pub_date", item_pub_date(pub_date_calendar))
    return dated_df.withColumnRenamed("press_raw", "press_name").drop(
        "info_spans", "snippet_raw"
    )


def extract_polled_rows(polls: DataFrame) -> DataFrame:
    """Extract the articles listed on polled pages. Supports streaming input."""
    return _with_details(extract_articles_without_dedup(polls))


def prepare_backfill_rows(articles: DataFrame) -> DataFrame:
    """Prepare extracted articles for merging into the history."""
    return _with_details(articles).withColumnsRenamed(
        {"spec_id": "src_spec_id", "seq": "src_seq"}
    )


def from_run(crawled_df: DataFrame, run_name: str) -> DataFrame:
    """Tag polled or backfilled rows with ``run_name`` and conform them to the history `SCHEMA`."""
    return crawled_df.withColumn("won_by", lit(run_name)).to(StructType.fromDDL(SCHEMA))


def from_link_history(lines: DataFrame) -> DataFrame:
    """Convert the rows of a ``link_history`` table to the history `SCHEMA`."""
    return from_run(lines.withColumn("added_by", lit(STORED)), STORED)


def drop_blank_rows(history: DataFrame) -> DataFrame:
    """Drop manually cleared rows (link and all details null), keeping partially filled ones."""
    return history.dropna(how="all", subset=["link", *DETAIL_COLUMNS])


def _filter_merge_candidates(rows: DataFrame) -> DataFrame:
    """Drop blank stored rows. Crawled items are kept even if their link and details are null."""
    return rows.dropna(how="all", subset=["link", *DETAIL_COLUMNS, "crawled_at"])


def _merge_priority() -> Column:
    """Build the sort key that resolves merge conflicts; the highest value takes precedence.

    The latest crawl ranks first; pre-existing rows have no crawl time. Ties go to the latest poll,
    which also outranks any backfill, then to the first item, article or stored row. Between
    duplicates, the row already in the history is kept.
    """
    tie_breakers = (
        bitwise_not(name) for name in ("item_pos", "src_seq", "src_spec_id", "seq")
    )
    return struct("crawled_at", "poll_id", *tie_breakers, "added_by")


def winners(rows: DataFrame) -> DataFrame:
    """Select the complete highest-priority row per keyword and link from a history plus one run.

    Null links are treated as equal, rows never expire, and the merge is idempotent.
    """
    value_cols = [
        name for name in rows.columns if name not in (*HISTORY_KEY, "added_by")
    ]
    added_by = coalesce(F.max("added_by"), F.max("won_by")).alias("added_by")
    return (
        _filter_merge_candidates(rows)
        .groupBy(*HISTORY_KEY)
        .agg(max_by(struct(*value_cols), _merge_priority()).alias("winner"), added_by)
        .select(*HISTORY_KEY, "winner.*", "added_by")
    )


def to_link_history(rows: DataFrame, renumber: bool = True) -> DataFrame:
    """Convert to the ``link_history`` schema, optionally renumbering ``seq`` (0 = top priority)."""
    if renumber:
        numbered_df = number_rows(
            rows, ["keyword"], start=0, line=[_merge_priority().desc()]
        )
        rows = numbered_df.withColumn("seq", col("line"))
    return rows.select("keyword", "seq", *DETAIL_COLUMNS, "link")


def _compute_changes(rows: DataFrame, in_old: Column, in_new: Column) -> DataFrame:
    def select_by_priority(value: Column, condition: Column) -> Column:
        return max_by(value, when(condition, _merge_priority()))

    old = col("old")
    new = col("new")
    details = struct(*DETAIL_COLUMNS)
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        _filter_merge_candidates(rows)
        .groupBy(*HISTORY_KEY)
        .agg(
            select_by_priority(details, in_old).alias("old"),
            select_by_priority(details, in_new).alias("new"),
            select_by_priority(col("won_by"), in_new).alias("won_by"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *HISTORY_KEY,
            change_type.alias("change_type"),
            *(
                col(side)[c].alias(f"{side}_{c}")
                for c in DETAIL_COLUMNS
                for side in ("old", "new")
            ),
            "won_by",
        )
    )


def history_changes(crawled_df: DataFrame, history: DataFrame) -> DataFrame:
    """Return the inserts and detail updates that merging ``crawled_df`` would produce."""
    combined_df = from_run(crawled_df, BATCH).unionByName(history)
    return _compute_changes(combined_df, col("added_by").isNotNull(), lit(True)).drop(
        "won_by"
    )


def diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the links inserted, updated or deleted between two history snapshots.

    Links that were only observed again, or were edited and then reverted, count as unchanged.
    ``won_by`` is the run that supplied the new details.
    """
    old_df, new_df = (
        df.withColumn("side", lit(side))
        for side, df in enumerate((before_df, after_df))
    )
    return _compute_changes(
        old_df.unionByName(new_df), col("side") == 0, col("side") == 1
    )


def monitor_digest(
    changes: DataFrame, watched_keywords: DataFrame, n_headlines: int
) -> DataFrame:
    """Summarize `diff_snapshots` output as counts and headlines per ``monitor_id`` and keyword.

    New links get a ``rank`` by publication date descending, then by link, with nulls last. A
    keyword with changes but no new links gets one row with null headline columns. Each keyword is
    aggregated once, before the join with the monitors that watch it.
    """
    changes = materialize(changes)
    change_type = col("change_type")
    count_cols = {"insert": "n_inserted", "update": "n_updated", "delete": "n_deleted"}
    counts = changes.groupBy("keyword").agg(
        *(count_if(change_type == k).alias(count_cols[k]) for k in count_cols)
    )
    inserts = changes.filter(change_type == "insert").select(
        *HISTORY_KEY, *(col(f"new_{name}").alias(name) for name in DETAIL_COLUMNS)
    )
    order = [desc_nulls_last("pub_date"), asc_nulls_last("link")]
    summaries = counts.join(
        top_n(inserts, ["keyword"], order, n_headlines, "rank"), "keyword", "left"
    )
    subscriptions = watched_keywords.select("monitor_id", "keyword").distinct()
    return subscriptions.join(broadcast_if_small(summaries), "keyword").select(
        *subscriptions.columns, *count_cols.values(), "rank", "link", *DETAIL_COLUMNS
    )


def split_by_arrival(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those up to and after the midpoint of their group's ``stored_at`` range."""
    bounds = rows.groupBy(*group_cols).agg(
        array(F.min("stored_at"), F.max("stored_at")).alias("ends")
    )
    if group_cols:
        with_bounds = rows.join(broadcast_if_small(bounds), list(group_cols))
    else:
        with_bounds = rows.withColumn("ends", materialize(bounds).scalar())
    stored_at = col("stored_at")
    is_early = stored_at - col("ends")[0] <= col("ends")[1] - stored_at
    return with_bounds.filter(is_early).select(*rows.columns), with_bounds.filter(
        ~is_early
    ).select(*rows.columns)


def extract_link_observations(parsed_polls: DataFrame) -> DataFrame:
    """Return each poll's first item per non-empty link, with ``item_pos``. Supports streaming."""
    link = col("item.link")
    return (
        parsed_polls.select("*", posexplode("items").alias("item_pos", "item"))
        .filter(
            is_filled(link)
            & (array_position("items.link", link) == col("item_pos") + 1)
        )
        .select("keyword", link, "poll_id", "crawled_at", "item_pos", "item.title")
    )


def title_versions(sightings: DataFrame) -> DataFrame:
    """Collapse consecutive observations of a link with the same title into SCD Type 2 versions."""
    sightings = materialize(sightings)
    with_previous_title = with_adjacent_row(
        sightings,
        HISTORY_KEY,
        ["crawled_at", "poll_id"],
        "nth",
        {"title_before": "title"},
        -1,
    )
    title_changes = with_previous_title.filter(
        (col("nth") == 1) | ~col("title").eqNullSafe(col("title_before"))
    )
    lead_cols = {"valid_to": "crawled_at", "next_nth": "nth"}
    versions = with_adjacent_row(
        title_changes, HISTORY_KEY, ["nth"], "version_no", lead_cols, 1
    )
    end_position = coalesce("next_nth", col("count") + 1)
    return versions.join(
        broadcast_if_small(sightings.groupBy(*HISTORY_KEY).count()), HISTORY_KEY
    ).select(
        *HISTORY_KEY,
        col("version_no").cast("int"),
        "title",
        col("crawled_at").alias("valid_from"),
        "valid_to",
        (end_position - col("nth")).alias("n_polls"),
    )


def poll_overflow(parsed_polls: DataFrame) -> DataFrame:
    """Count total and new links per poll. If all links are new, articles were probably missed."""
    links = array_distinct(F.filter("items.link", is_filled)).alias("links")
    polls = materialize(parsed_polls.select("poll_id", "keyword", "crawled_at", links))
    first_poll = F.min(struct("crawled_at", "poll_id"))["poll_id"].alias("poll_id")
    new_link_counts = (
        polls.withColumn("link", explode("links"))
        .groupingSets([HISTORY_KEY, ["keyword"]], *HISTORY_KEY)
        .agg(first_poll)
        .groupBy("poll_id")
        .agg(count("link").alias("n_new"), bool_or(col("link").isNull()).alias("opens"))
    )
    n_links = size("links")
    n_new = zeroifnull("n_new").cast("int")
    return polls.join(new_link_counts, "poll_id", "left").select(
        *("poll_id", "keyword", "crawled_at"),
        n_links.alias("n_links"),
        n_new.alias("n_new"),
        ((n_links > 0) & (n_new == n_links) & ~col("opens")).alias("overflowed"),
    )


def to_sessions(sightings: DataFrame) -> DataFrame:
    """Convert each observation to a single-poll session."""
    return sightings.select(
        *HISTORY_KEY,
        col("crawled_at").alias("first_seen"),
        col("crawled_at").alias("last_seen"),
        lit(1).cast("bigint").alias("n_polls"),
        col("item_pos").alias("best_pos"),
    )


def merge_spells(spells: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Merge the sessions of a link that overlap or are at most ``gap_hours`` (1 or more) apart.

    Sessions that start in the same hour always merge, so they are pre-aggregated. This limits the
    window to one row per hour regardless of polling frequency. Merging is associative.
    """

    def aggregate_sessions(df: DataFrame, session_key: Column | str) -> DataFrame:
        return df.groupBy(*HISTORY_KEY, session_key).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_polls").alias("n_polls"),
            F.min("best_pos").alias("best_pos"),
        )

    if gap_hours < 1:
        raise ValueError("The gap between spells is at least one hour.")
    hourly_df = aggregate_sessions(
        spells, struct(to_date("first_seen"), hour("first_seen")).alias("hour")
    )
    window = Window.partitionBy(*HISTORY_KEY).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_seen") > previous_end + make_dt_interval(
        hours=lit(gap_hours)
    )
    sessionized_df = hourly_df.withColumn("after_gap", is_new_session).withColumn(
        "spell", count_if("after_gap").over(window)
    )
    return aggregate_sessions(sessionized_df, "spell").drop("spell")
