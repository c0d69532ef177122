"""Tests for the history change feed: exactly-once delivery and incremental reads."""

from datetime import date, datetime

import pytest

from newsloom.operators import history
from newsloom.plans import monitoring
from newsloom.sources.history_feed import HistoryFeed
from newsloom.sources.history_store import HistoryStore
from tests.support.builders import item, poll
from tests.support.tables import assert_rows, write_tables

HISTORY_SCHEMA = "keyword STRING, seq LONG, link STRING, title STRING"
CHANGE_COLUMNS = ("link", "change_type", "old_title", "new_title", "won_by")


def lines(spark, *pairs: tuple):
    return spark.createDataFrame(
        [("은행", seq, *pair) for seq, pair in enumerate(pairs)], HISTORY_SCHEMA
    )


def make_crawl_df(spark, day: int, *pairs: tuple):
    rows = [("은행", datetime(2024, 3, day), *pair) for pair in pairs]
    return spark.createDataFrame(
        rows, HISTORY_SCHEMA.replace("seq LONG", "crawled_at TIMESTAMP_NTZ")
    )


def test_feed_returns_net_changes_since_last_delivery(spark, tmp_path):
    initial = lines(spark, ("a", "one"), ("a", "repeated"), (None, None), ("b", "two"))
    store = HistoryStore(spark, str(tmp_path / "history"), initial)
    feed = HistoryFeed(spark, store, str(tmp_path / "feed"))
    assert feed.deliver().count() == 0

    store.merge(
        make_crawl_df(spark, 1, ("a", "edited"), ("b", "later"), (None, "no link")),
        history.BATCH,
    )
    store.merge(make_crawl_df(spark, 2, ("a", "one"), ("c", "three")), history.STREAM)
    expected = [
        ("b", "update", "two", "later", "batch"),
        (None, "insert", None, "no link", "batch"),
        ("c", "insert", None, "three", "stream"),
    ]
    assert_rows(feed.deliver().select(*CHANGE_COLUMNS), expected)
    assert feed.deliver().count() == 0

    store.load(lines(spark, ("a", "one"), ("b", "by hand"), (None, "no link")))
    edits = [
        ("b", "update", "later", "by hand", "stored"),
        ("c", "delete", "three", None, None),
    ]
    assert_rows(feed.deliver().select(*CHANGE_COLUMNS), edits)
    assert_rows(feed.delivery(1).select(*CHANGE_COLUMNS), expected)

    other_store = HistoryStore(spark, str(tmp_path / "other"))
    with pytest.raises(ValueError, match="another, longer history"):
        HistoryFeed(spark, other_store, str(tmp_path / "feed")).deliver()


def test_interrupted_and_concurrent_deliveries_emit_changes_exactly_once(
    spark, tmp_path
):
    store = HistoryStore(spark, str(tmp_path / "history"))
    feed = HistoryFeed(spark, store, str(tmp_path / "feed"))
    concurrent_deliveries = []

    def interrupt(_):
        raise KeyboardInterrupt

    def simulate_concurrent_delivery(changes):
        if not concurrent_deliveries:
            concurrent_deliveries.append(feed.deliver())
            store.merge(make_crawl_df(spark, 2, ("b", "two")), history.STREAM)
        return changes

    store.merge(make_crawl_df(spark, 1, ("a", "one")), history.BATCH)
    with pytest.raises(KeyboardInterrupt):
        feed.deliver(interrupt)
    assert_rows(feed.deliver(simulate_concurrent_delivery).select("link"), [("b",)])
    assert_rows(concurrent_deliveries[0].select("link"), [("a",)])


def test_changes_to_large_keyword_read_only_affected_buckets(spark, tmp_path, limits):
    limits(bucket_bytes=60_000)
    columns = (
        "'은행' AS keyword",
        "id AS seq",
        "string(id) AS link",
        "md5(string(id)) AS title",
    )
    initial = spark.range(15_000).selectExpr(*columns)
    store = HistoryStore(spark, str(tmp_path / "history"), initial)
    store.merge(initial.limit(0), history.BATCH)
    expected = [("7", "update"), ("new", "insert")]

    data_dir = write_tables(
        tmp_path / "in", monitor_pages=[poll(1, 0, item("7"), item("new"))]
    )
    for job in (monitoring.history_changes, monitoring.poll_update):
        result = job(spark, data_dir, str(tmp_path))
        assert_rows(result.select("link"), [("7",), ("new",)])
    changes = store.changes(range(1, 2))
    assert_rows(changes.select("link", "change_type"), expected)
    assert len(store.folders()) > 12
    assert (
        len(changes.inputFiles()) <= 4 and len(store.current(result).inputFiles()) <= 3
    )


def test_digest_counts_all_changes_and_lists_latest_new_links(spark):
    def make_snapshot(*rows: tuple):
        return history.from_link_history(
            spark.createDataFrame(rows, f"{HISTORY_SCHEMA}, pub_date DATE")
        )

    early, late = date(2024, 3, 1), date(2024, 3, 2)
    before = make_snapshot(("k", 0, "gone", "t", None), ("edited", 0, "x", "old", None))
    new_link_dates = {"a": early, "b": None, "c": late, None: late}
    inserted_rows = (("k", 0, link, "t", day) for link, day in new_link_dates.items())
    after = make_snapshot(*inserted_rows, ("edited", 0, "x", "new", None))
    monitor_rows = [(1, "k"), (1, "k"), (1, "quiet"), (2, "edited")]
    monitors = spark.createDataFrame(monitor_rows, "monitor_id LONG, keyword STRING")
    assert_rows(
        history.monitor_digest(history.diff_snapshots(before, after), monitors, 2).drop(
            "press_name"
        ),
        [
            (1, "k", 4, 0, 1, 1, "c", "t", late),
            (1, "k", 4, 0, 1, 2, None, "t", late),
            (2, "edited", 0, 1, 0, None, None, None, None),
        ],
    )
