"""Tests for bucket-level history updates, bucket splitting and concurrent writers."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from newsloom.operators import history
from newsloom.plans import monitoring, streams
from newsloom.sources.bucketed import BucketedTable
from newsloom.sources.history_store import HistoryStore
from newsloom.sources.versions import ConflictError, VersionStore
from tests.support.builders import item, poll
from tests.support.tables import assert_rows, write_tables

BUCKET_BYTES = 60_000


def get_parquet_bytes(folders) -> int:
    return sum(
        path.stat().st_size
        for folder in folders
        for path in Path(folder).glob("*.parquet")
    )


def test_hot_keyword_poll_rewrites_at_most_ten_bounded_buckets(spark, tmp_path, limits):
    limits(bucket_bytes=BUCKET_BYTES)
    history_df = spark.range(45_000).selectExpr(
        "if(id % 3 = 0, concat('k', id % 900), '은행') AS keyword",
        "id AS seq",
        "concat('link', id) AS link",
        "md5(string(id)) AS title",
    )
    store = HistoryStore(spark, str(tmp_path / "history"), history_df)
    store.merge(history_df.limit(0), history.BATCH)
    before = set(store.folders())
    assert len(before) > 40 and all(
        get_parquet_bytes([folder]) <= BUCKET_BYTES for folder in before
    )

    links = [None, "link1", *(f"new{n}" for n in range(8))]
    data_dir = write_tables(
        tmp_path / "in", monitor_pages=[poll(1, 0, *map(item, links))]
    )
    polled_df = monitoring.poll_update(spark, data_dir, str(tmp_path))
    expected = [(link, "stored" if link == "link1" else "batch") for link in links]
    assert_rows(polled_df.select("link", "added_by"), expected)
    new_folders = set(store.folders()) - before
    assert (
        len(new_folders) <= 10 and get_parquet_bytes(new_folders) <= 10 * BUCKET_BYTES
    )
    assert len(polled_df.inputFiles()) <= 10

    hot_df = store.read(["은행"])
    small_df = store.read(["k3"])
    assert (hot_df.count(), small_df.count(), store.read().count()) == (
        30_009,
        50,
        45_009,
    )
    assert len(small_df.inputFiles()) <= 2 and len(hot_df.inputFiles()) < 0.8 * len(
        before
    )


def make_skewed_df(spark):
    columns = ("id", "if(id < 200, id, 7) AS key", "md5(string(id)) AS text")
    return spark.range(6000).selectExpr(*columns)


def test_only_oversized_bucket_is_split(spark, tmp_path, limits):
    limits(bucket_bytes=BUCKET_BYTES)
    table = BucketedTable(
        spark, str(tmp_path), "key LONG, id LONG, text STRING", ["key"], ["id"]
    )
    skewed_df = make_skewed_df(spark)
    table.update(skewed_df.filter("id < 200"), None, "small")
    before = set(table.buckets())
    table.update(skewed_df.filter("id >= 200"), None, "hot")
    after = table.buckets()
    assert len(before - set(after)) == 1 and len(after) > len(before) + 3
    assert all(
        a.end == b.start and b.size <= BUCKET_BYTES for a, b in zip(after, after[1:])
    )
    assert_rows(table.read([7]).select("id"), [(n,) for n in (7, *range(200, 6000))])


def test_unsplittable_key_is_isolated_and_becomes_append_only(spark, tmp_path, limits):
    limits(bucket_bytes=BUCKET_BYTES)
    table = BucketedTable(spark, str(tmp_path), "key LONG, text STRING", ["key"])
    skewed_df = make_skewed_df(spark)
    table.update(skewed_df, None, "first")
    before = table.folders()
    table.update(skewed_df.filter("key = 7"), None, "second")
    assert (
        set(before) < set(table.folders()) and len(table.folders()) == len(before) + 1
    )
    assert spark.read.parquet(*table.read([7]).inputFiles()).count() == 2 * 5801


def test_concurrent_batch_and_stream_writes_preserve_all_links(
    spark, tmp_path, monkeypatch
):
    def write_inputs(name: str, hours: int) -> str:
        polls = [poll(hours, hours, item(name), item("both", name))]
        history_rows = [{"keyword": "은행", "seq": 0, "link": "old"}]
        return write_tables(
            tmp_path / name, monitor_pages=polls, link_history=history_rows
        )

    original_winners = history.winners

    def merge_with_concurrent_write(df):
        monkeypatch.setattr(history, "winners", original_winners)
        if not (tmp_path / "stream").exists():
            streams.stream_history(spark, write_inputs("stream", 2), str(tmp_path))
        return original_winners(df)

    monkeypatch.setattr(history, "winners", merge_with_concurrent_write)
    merged_df = monitoring.monitor_run(spark, write_inputs("batch", 1), str(tmp_path))
    expected = [
        ("old", None),
        ("batch", "제목"),
        ("stream", "제목"),
        ("both", "stream"),
    ]
    assert_rows(merged_df.select("link", "title"), expected)


def test_conflicting_update_retries_only_changed_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id LONG, n LONG", ["id"])
    row_counts = []
    increments_df = spark.range(800).withColumn("n", lit(1))

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def merge_with_concurrent_write(df):
        if not row_counts:
            table.update(increments_df.filter("id = 5"), sum_by_id, "quick")
        row_counts.append(df.count())
        return sum_by_id(df)

    table.update(increments_df, merge_with_concurrent_write, "slow")
    assert len(row_counts) == 2 and row_counts[1] < row_counts[0] / 4
    assert_rows(table.read(), [(n, 1 + (n == 5)) for n in range(800)])


def test_initial_load_does_not_overwrite_concurrently_committed_rows(
    spark, tmp_path, monkeypatch
):
    table = BucketedTable(spark, str(tmp_path), "id LONG", ["id"])
    original_fill = BucketedTable._fill

    def fill_with_concurrent_write(*args):
        table.update(spark.range(2), None, "merged")
        original_fill(*args)

    monkeypatch.setattr(BucketedTable, "_fill", fill_with_concurrent_write)
    table.create(spark.range(1), "loaded")
    assert (table.label(), table.read().count()) == ("merged", 2)


def test_only_one_concurrent_writer_commits_each_version(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))

    def try_publish(base_version) -> bool:
        try:
            with versions.publish_after(base_version, "racer"):
                pass
        except ConflictError:
            return False
        return True

    def publish(_) -> str:
        with versions.publish() as folder:
            return folder

    with ThreadPoolExecutor(8) as pool:
        assert all(
            sum(pool.map(try_publish, [versions.latest()] * 8)) == 1 for _ in range(5)
        )
        folders = set(pool.map(publish, range(8)))
    assert [version.number for version in versions.published()] == list(range(13))
    assert {version.path for version in versions.published(since=5)} == folders


def test_fixed_hash_buckets_are_readable_and_migrate_to_ranges(spark, tmp_path):
    version_name = "0000000000.first.0123456789ab"
    spark.range(100).write.parquet(str(tmp_path / version_name / "bucket=3"))
    manifest = {"buckets": 8, "sizes": {"bucket=3": {version_name: 2**28}}}
    (tmp_path / version_name / "_contents.json").write_text(json.dumps(manifest))
    (tmp_path / "_published" / "0000000xxx").mkdir(parents=True)
    (tmp_path / "_published" / "0000000xxx" / version_name).touch()
    table = BucketedTable(spark, str(tmp_path), "id LONG", ["id"])
    assert table.label() == "first" and table.read([5]).count() == 1
    table.update(spark.range(100, 101), None, "second")
    assert len(table.buckets()) > 3
    assert_rows(table.read(spark.range(200)), [(n,) for n in range(101)])
