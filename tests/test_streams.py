"""Tests for streaming jobs, restarted between manually supplied input batches."""

import os
import time
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from newsloom.plans import sql, streams
from newsloom.sources.bucketed import BucketedTable
from newsloom.sources.tables import read_table
from newsloom.streaming import articles
from newsloom.streaming.arrivals import StreamSource, read_inbox_stream
from newsloom.streaming.sinks import UpsertTable
from tests.support.builders import (
    BASE_TIMESTAMP,
    article,
    directory_page,
    hours_later,
    item,
    listing,
    noun_doc,
    poll,
    result_page,
)
from tests.support.tables import assert_rows, run_sql, write_rows, write_tables


@pytest.fixture
def feeder(spark, tmp_path):
    """Factory for functions that write rows to a job's inbox, rerun it and return its output."""

    def make_runner(job, table: str, **static_tables: list[dict]):
        data_dir = write_tables(tmp_path / "in", **static_tables)
        inbox, file_ids = tmp_path / "new", count()

        def run_batch(*rows: dict):
            write_rows(inbox / f"{next(file_ids)}.parquet", table, list(rows))
            return job(spark, data_dir, str(tmp_path / "out"), str(inbox))

        return run_batch

    return make_runner


def read_sink_files(spark, root: Path):
    """Read a stream's sink table directly from its Parquet files."""
    return spark.read.parquet(
        *BucketedTable(spark, f"{root}/data", "key INT", ["key"]).folders()
    )


def make_stream_rows(n: int) -> dict[str, dict]:
    """Build the n-th test row for each streaming input table."""
    return {
        "monitor_pages": poll(n, n, item(f"link{n}")),
        "result_pages": result_page(n, listing(item())),
        "articles": article(n, title="IBM", link=f"link{n}"),
        "noun_docs": noun_doc(n, ["은행", f"word{n}"]),
    }


INPUT_TABLE_BY_STREAM = {
    "stream_history": "monitor_pages",
    "stream_new_link_alerts": "monitor_pages",
    "stream_link_spells": "monitor_pages",
    "stream_article_ingest": "result_pages",
    "stream_search_alerts": "articles",
    "stream_indexed_search": "articles",
    "stream_window_volume": "articles",
    "stream_cloud_weights": "noun_docs",
    "stream_story_clusters": "noun_docs",
}


def run_delivery_scenarios(spark, tmp_path: Path, job_name: str) -> tuple[list, str]:
    """Run a job on a backfill, a new file, a backdated file and a source table with added rows.

    Return the result rows and the path of a directory containing all the input.
    """
    table = INPUT_TABLE_BY_STREAM[job_name]
    rows = [make_stream_rows(n)[table] for n in range(4)]
    inbox = tmp_path / "new"
    static_tables = {
        "job_options": [{"job_id": 1, "run_ts": BASE_TIMESTAMP}],
        "keyword_rows": [{"spec_id": 9, "job_id": 1, "row_no": 1, "keyword": "ibm"}],
        **dict.fromkeys(["directory_pages", "link_history", *make_stream_rows(0)], []),
    }

    def run_job(archived_rows: list[dict], **options):
        data_dir = write_tables(
            tmp_path / "in", **static_tables | {table: archived_rows}
        )
        return getattr(streams, job_name)(
            spark, data_dir, str(tmp_path / "out"), **options
        )

    run_job(rows[:1])
    for n, days_old in ((1, 0), (2, 30)):
        write_rows(inbox / f"{n}.parquet", table, [rows[n]])
        os.utime(inbox / f"{n}.parquet", (time.time() - days_old * 86_400,) * 2)
        run_job(rows[:1], inbox=str(inbox))
    result = run_job([*rows[:2], rows[3]]).collect()
    return result, write_tables(tmp_path / "all", **static_tables | {table: rows})


@pytest.fixture(scope="module")
def outcomes(side_by_side, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("deliveries")
    return side_by_side(
        lambda name: run_delivery_scenarios(spark.newSession(), folder / name, name)
    )


@pytest.mark.parametrize("name", INPUT_TABLE_BY_STREAM)
def test_no_data_loss_with_new_files_backdated_files_or_table_appends(name, outcomes):
    result, full_input_dir = outcomes[name].result()
    if name in sql.defined_jobs():
        assert_rows(result, run_sql(full_input_dir, sql.load_definition(name))[1])
    else:
        assert len(result) == 4


def test_stored_word_cloud_is_complete_after_each_batch(spark, feeder, tmp_path):
    run_batch = feeder(streams.stream_cloud_weights, "noun_docs")
    run_batch(noun_doc(1, list("aaaab")))
    run_batch(noun_doc(2, ["b"]))
    stored_df = read_sink_files(spark, tmp_path / "out/stream_cloud_weights")
    assert_rows(stored_df, [("은행", "a", 4, 1.0), ("은행", "b", 2, 0.5)])


def test_late_poll_does_not_overwrite_newer_poll(feeder):
    history_rows = [
        {"keyword": "은행", "seq": ord(link), "link": link, "title": "old"}
        for link in "ab"
    ]
    run_batch = feeder(
        streams.stream_history, "monitor_pages", link_history=history_rows
    )
    run_batch(poll(2, 5, item("b", "new"), item("b", "listed again")))
    history_df = run_batch(poll(1, 0, item("b", "late"), item("c", "late")))
    assert_rows(
        history_df.select("link", "title"), [("a", "old"), ("b", "new"), ("c", "late")]
    )


def test_empty_inbox_preserves_existing_history(spark, tmp_path):
    history_rows = [
        {"keyword": "은행", "seq": n, "link": "a", "title": str(n)} for n in range(2)
    ]
    data_dir = write_tables(tmp_path, link_history=history_rows)
    inbox = tmp_path / "new"
    inbox.mkdir()
    history_df = streams.stream_history(spark, data_dir, data_dir, str(inbox))
    assert_rows(history_df.select("link", "title"), [("a", "0")])


def test_alert_is_emitted_immediately_and_only_once(feeder):
    history_rows = [{"keyword": "은행", "seq": 0, "link": "known"}]
    run_batch = feeder(
        streams.stream_new_link_alerts, "monitor_pages", link_history=history_rows
    )
    first_alert = ("은행", "a", "first", BASE_TIMESTAMP)
    assert_rows(
        run_batch(poll(1, 0, item("a", "first"), item("known"), item(""))),
        [first_alert],
    )
    alerts_df = run_batch(
        poll(2, -200, item("a", "edited")), poll(3, 0, item("known"), keyword="금리")
    )
    assert_rows(alerts_df, [first_alert, ("금리", "known", "제목", BASE_TIMESTAMP)])


def test_late_poll_merges_two_sessions(spark, feeder, tmp_path):
    run_batch = feeder(streams.stream_link_spells, "monitor_pages")
    boundary_polls = [
        poll(1, 0, item(None), item("a")),
        poll(3, 24, item(None), item("a"), item("a")),
    ]
    assert run_batch(*boundary_polls).count() == 2
    sessions_df = run_batch(poll(2, 12, item("a")), boundary_polls[0])
    assert_rows(sessions_df, [("은행", "a", BASE_TIMESTAMP, hours_later(24), 3, 0)])
    assert_rows(
        read_sink_files(spark, tmp_path / "out/stream_link_spells"),
        sessions_df.collect(),
    )


def test_page_is_deduplicated_across_batches(feeder):
    snapshot = {
        "copy_id": 1,
        "fetched_at": BASE_TIMESTAMP,
        "html": directory_page(("가람일보", "officeId=032")),
    }
    run_batch = feeder(
        streams.stream_article_ingest, "result_pages", directory_pages=[snapshot]
    )
    page = result_page(1, listing(item(), item(press=None, summary=None)))
    run_batch(page)
    result_df = run_batch(page, result_page(2, None)).select(
        "fetch_id", "item_pos", "press_id", "nouns"
    )
    assert_rows(result_df, [(1, 0, "032", ["은행", "횡령"]), (1, 1, "999", [])])


def test_late_article_becomes_first_occurrence_of_search_hit(feeder):
    run_batch = feeder(
        streams.stream_search_alerts,
        "articles",
        job_options=[{"job_id": 1, "run_ts": BASE_TIMESTAMP}],
        keyword_rows=[{"spec_id": 9, "job_id": 1, "row_no": 1, "keyword": "ibm"}],
    )
    replayed_article = article(1, title="IBM again", link="a")
    run_batch(replayed_article, article(2, title="IBM", link=""))
    hits_df = run_batch(
        replayed_article,
        article(3, title="IBM first", link="a", crawled_at=hours_later(-99)),
    )
    assert_rows(hits_df, [(9, "a", hours_later(-99), "IBM first", 2)])


def test_link_occurrences_count_only_for_matching_searches(feeder):
    run_batch = feeder(
        streams.stream_search_alerts,
        "articles",
        job_options=[
            {"job_id": 1, "run_ts": BASE_TIMESTAMP},
            {
                "job_id": 2,
                "run_ts": BASE_TIMESTAMP,
                "start_date": "2024.01.06",
                "end_date": "2024.01.06",
            },
        ],
        keyword_rows=[
            {"spec_id": 7, "job_id": 1, "row_no": 1, "keyword": "ibm"},
            {
                "spec_id": 8,
                "job_id": 1,
                "row_no": 2,
                "keyword": "ibm",
                "exclude1": "rumour",
            },
            {"spec_id": 9, "job_id": 2, "row_no": 1, "keyword": "ibm"},
        ],
    )

    def make_article(n: int, title: str, day: str) -> dict:
        return article(
            n, title=title, link="a", info_spans=[day], crawled_at=hours_later(n)
        )

    hits_df = run_batch(
        make_article(1, "IBM rumour", "2024.01.05."),
        make_article(2, "IBM deal", "2024.01.05."),
        make_article(3, "IBM deal signed", "2024.01.05."),
        make_article(4, "IBM deal closed", "2024.01.06."),
    )
    expected = [
        (7, "a", hours_later(1), "IBM rumour", 4),
        (8, "a", hours_later(2), "IBM deal", 3),
        (9, "a", hours_later(4), "IBM deal closed", 1),
    ]
    assert_rows(hits_df, expected)


def test_late_articles_update_earlier_windows(feeder):
    run_batch = feeder(streams.stream_window_volume, "articles")
    replayed_article = article(1, link="a", press_raw="가람일보")
    run_batch(replayed_article, article(2, keyword="금리", crawled_at=hours_later(900)))
    volume_df = run_batch(
        replayed_article,
        article(3, link="b", press_raw="가람일보언론사 선정"),
        article(4, link="a"),
    )
    counts_df = volume_df.filter("keyword = '은행'").select(
        "n_articles", "n_links", "n_publishers"
    )
    assert_rows(counts_df, [(3, 2, 1)] * 4)


def test_term_entering_word_cloud_includes_counts_from_earlier_batches(feeder):
    def run_single_word_cloud(spark, _, out_dir, inbox):
        job = articles.WordCloudWeights(spark, out_dir, max_words=1)
        job.start(read_inbox_stream(spark, inbox, "noun_docs")).awaitTermination()
        return job.read().drop("keyword")

    run_batch = feeder(run_single_word_cloud, "noun_docs")
    first_doc = noun_doc(1, list("aaabb"))
    assert_rows(run_batch(first_doc), [("a", 3, 1.0)])
    assert_rows(run_batch(first_doc, noun_doc(2, list("bb"))), [("b", 4, 1.0)])


def test_batch_reclusters_only_affected_searches(spark, feeder, tmp_path):
    run_batch = feeder(streams.stream_story_clusters, "noun_docs")
    rate_docs = [
        noun_doc(n, ["금리", "인상"], spec_id=spec_id)
        for n in range(10, 15)
        for spec_id in (1, 2)
    ]
    run_batch(*rate_docs, *(noun_doc(n, ["은행", "횡령"]) for n in range(4)))
    labels_df = run_batch(
        noun_doc(4, ["은행", "횡령"]), rate_docs[1], noun_doc(5, None)
    )
    expected = [(1, n, 0) for n in range(5)]
    expected += [row for n in range(10, 15) for row in ((1, n, 1), (2, n, 0))]
    assert_rows(labels_df, expected)
    (second_batch_dir,) = Path(tmp_path, "out/stream_story_clusters/data").glob(
        "*batch_1*"
    )
    assert_rows(
        spark.read.parquet(str(second_batch_dir)).select("spec_id").distinct(), [(1,)]
    )


def add_up(rows):
    return rows.groupBy("spec_id").agg(F.sum("seq").alias("seq"))


def test_upsert_is_idempotent_for_replayed_batches(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "spec_id BIGINT, seq BIGINT", ["spec_id"], add_up
    )
    batch_df = spark.range(1, numPartitions=1).selectExpr("id AS spec_id", "1 AS seq")
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.upsert(batch_df, batch_id)
    assert_rows(table.read(), [(0, 5)])
    assert len(table.read().inputFiles()) == 1


def test_failure_between_write_and_checkpoint_commit_does_not_double_count(
    spark, tmp_path
):
    class FailingUpsertTable(UpsertTable):
        def upsert(self, rows, batch_id):
            super().upsert(rows, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    data_dir = write_tables(
        tmp_path / "in", articles=[article(n % 40) for n in range(60)]
    )

    def run_stream(table_class):
        root = str(tmp_path / "out")
        table = table_class(
            spark, root, "spec_id BIGINT, seq BIGINT", ["spec_id"], add_up
        )
        source = StreamSource(spark, root, "articles")
        source.replay(read_table(spark, data_dir, "articles"), size_in_bytes=0)
        query = table.start(source.stream().dropDuplicates(["seq"]))
        query.awaitTermination()
        return table.read(), [progress.batchId for progress in query.recentProgress]

    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream(FailingUpsertTable)
    totals_df, batch_ids = run_stream(UpsertTable)
    assert batch_ids == [1, 2]
    assert_rows(totals_df, [(1, sum(range(40)))])
