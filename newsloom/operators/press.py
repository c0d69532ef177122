"""Parse the portal's publisher directory and look up publisher IDs for articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    posexplode,
    sequence,
    to_date,
)

from newsloom.functions.text import clean_press_name, strip
from newsloom.functions.urls import url_param
from newsloom.operators.extraction import DIRECTORY_ENTRY_CLASS, anchors_of_class
from newsloom.operators.ordering import first_row, with_adjacent_row
from newsloom.scratch import broadcast_if_small, materialize

# The query parameter that holds a publisher's ID, and the ID of publishers not in the directory.
ID_PARAMETER = "officeId"
UNKNOWN_PRESS_ID = "999"


def directory_entries(
    directory_pages: DataFrame, entry_class: str = DIRECTORY_ENTRY_CLASS
) -> DataFrame:
    """Extract the names and IDs from every directory snapshot, skipping entries without an ID."""
    anchors = posexplode(anchors_of_class("html", entry_class)).alias("pos", "anchor")
    return (
        directory_pages.select("copy_id", "fetched_at", anchors)
        .withColumn("press_name", strip("anchor.text"))
        .withColumn("press_id", url_param("anchor.href", ID_PARAMETER))
        .filter(col("press_id").isNotNull())
        .drop("anchor")
    )


def dedup_press(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate entries by name and any ``group_cols``, keeping the latest ID."""
    latest_first = [desc("fetched_at"), desc("copy_id"), desc("pos")]
    key = [*group_cols, "press_name"]
    return first_row(entries, key, latest_first).select(*key, "press_id")


def press_directory(directory_pages: DataFrame) -> DataFrame:
    """Return the latest known ``press_id`` for every ``press_name`` in any snapshot."""
    return dedup_press(directory_entries(directory_pages))


def press_lookup(
    articles: DataFrame, directory: DataFrame, trim: bool = False
) -> DataFrame:
    """Add the cleaned ``press_name`` and its ``press_id``. ``articles`` may be a stream.

    Names must match exactly, so without ``trim`` a space left before a badge gives the unknown ID.
    """
    return (
        articles.withColumn("press_name", clean_press_name("press_raw", trim))
        .join(broadcast_if_small(directory), "press_name", "left")
        .fillna({"press_id": UNKNOWN_PRESS_ID})
    )


def press_lookup_as_of(articles: DataFrame, entries: DataFrame) -> DataFrame:
    """Like `press_lookup`, but use the snapshot (``copy_id``) that was current at ``crawled_at``.

    The as-of join is an equi-join on the day: each snapshot is exploded to one row per day on which
    it was current, and crawl days after the last snapshot are clamped to that snapshot's day.
    """
    entries = materialize(entries)
    snapshots = entries.select("copy_id", "fetched_at").distinct()
    intervals = with_adjacent_row(
        snapshots, [], ["fetched_at", "copy_id"], "n", {"until": "fetched_at"}, 1
    )
    days = sequence(to_date("fetched_at"), to_date(coalesce("until", "fetched_at")))
    snapshot_days = intervals.select(
        explode(days).alias("day"), "copy_id", "fetched_at", "until"
    )
    last_day = entries.select(F.max(to_date("fetched_at"))).scalar()
    press_ids = dedup_press(entries, "copy_id")
    crawled_at = col("crawled_at")
    valid_until = col("until")
    is_current = (col("fetched_at") <= crawled_at) & (
        valid_until.isNull() | (crawled_at < valid_until)
    )
    return (
        articles.withColumn("crawl_day", least(to_date(crawled_at), last_day))
        .withColumn("press_name", clean_press_name("press_raw"))
        .join(
            broadcast_if_small(snapshot_days),
            (col("crawl_day") == col("day")) & is_current,
            "left",
        )
        .join(broadcast_if_small(press_ids), ["copy_id", "press_name"], "left")
        .fillna({"press_id": UNKNOWN_PRESS_ID})
        .select(*articles.columns, "press_name", "copy_id", "press_id")
    )


def unknown_publishers(articles: DataFrame, directory: DataFrame) -> DataFrame:
    """Return names missing from the directory, with usage stats and any ID matched by trimming."""
    directory = broadcast_if_small(directory)
    trimmed_lookup = directory.toDF("trimmed_name", "trimmed_id")
    return (
        articles.filter(col("press_raw").isNotNull())
        .groupBy(clean_press_name("press_raw").alias("press_name"))
        .agg(
            count("*").alias("n_articles"),
            count_distinct("spec_id").alias("n_searches"),
            F.min("crawled_at").alias("first_seen"),
            F.max("crawled_at").alias("last_seen"),
        )
        .join(directory, "press_name", "left_anti")
        .withColumn("trimmed_name", strip("press_name"))
        .join(trimmed_lookup, "trimmed_name", "left")
        .drop("trimmed_name")
    )
