"""End-to-end tests of job outputs, including reruns and CLI invocations."""

from datetime import timedelta
from itertools import permutations

import pytest

from newsloom import cli
from newsloom.plans import crawl, monitoring, reports, streams
from newsloom.sources.exports import LAYOUTS, read_sheets
from newsloom.sources.history_store import HistoryStore
from newsloom.sources.report_store import ReportStore
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.versions import read_published_table
from tests.support.builders import (
    BASE_TIMESTAMP,
    article,
    item,
    listing,
    poll,
    result_page,
)
from tests.support.tables import assert_rows, write_tables


def test_cli_runs_all_job_sheets_idempotently(spark, tmp_path, capsys):
    page = listing(item("a"), item("b"), item("c", summary="금리"))
    data_dir = write_tables(
        tmp_path / "in",
        job_options=[{"job_id": 1, "run_ts": BASE_TIMESTAMP, "max_pages": 1}],
        keyword_rows=[
            {"spec_id": n, "job_id": 1, "row_no": n, "keyword": "은행"}
            for n in (1, 2, 3)
        ],
        result_pages=[result_page(n, page, spec_id=n) for n in (1, 2)],
        directory_pages=[],
    )
    options = ["--run-id", "daily", "--min-df", "2", "--sheet-format", "csv"]
    for _ in range(2):
        cli.main(["job_sheet_run", data_dir, str(tmp_path), *options])
    assert "3 rows" in capsys.readouterr().out
    store = ReportStore(spark, str(tmp_path / "job_sheet_run"))
    run = store.run("daily")
    name = "RESULT_20240308_071450_은행"
    expected = [(n, 1, name, 1, 3, 1, 1, 3) for n in (1, 2)] + [
        (3, 1, name, 0, 0, 0, 0, 0)
    ]
    assert_rows(run.read("index"), expected)
    assert [row.link for row in run.read("articles", spec_id=2).collect()] == [
        "a",
        "b",
        "c",
    ]
    assert [row.frequency for row in run.read("keywords", spec_id=2).collect()] == [
        2,
        2,
        1,
    ]
    assert [row.weight for row in run.read("cloud", spec_id=2).collect()] == [
        1.0,
        1.0,
        0.5,
    ]
    sheets = read_sheets(spark, f"{run.folder}/sheets/articles", "clustered", "csv")
    assert_rows(sheets, run.read("articles").drop("report_pos").collect())


def test_cli_publishes_job_results(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", articles=[article(1, snippet_raw="은행만 IBM 했다")]
    )
    cli.main(
        ["extract_nouns", data_dir, str(tmp_path), "--particles", "만", "--endings"]
    )
    assert read_published_table(spark, f"{tmp_path}/extract_nouns").first().nouns == [
        "은행",
        "IBM",
        "했다",
    ]
    analyzer = "newsloom.operators.nouns:hangul_analyzer"
    cli.main(["analyzer_nouns", data_dir, str(tmp_path), "--analyzer", analyzer])
    assert read_published_table(spark, f"{tmp_path}/analyzer_nouns").first().nouns == [
        "은행만"
    ]
    assert all(name in cli.build_parser().format_help() for name in cli.discover_jobs())


def test_monitor_run_creates_history_and_upserts_incrementally(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    columns = ["row_pos", "link", "title"]
    polls = [poll(1, 0, item("a", "A"), item("b", "B"))]
    first_dir = write_tables(tmp_path / "1", monitor_pages=polls)
    polls = [poll(2, 24, item("b", "B2"), item("b", "again"), item("c", "C"))]
    second_dir = write_tables(tmp_path / "2", monitor_pages=polls)
    monitoring.monitor_run(spark, first_dir, out_dir)
    changes = monitoring.history_changes(spark, second_dir, out_dir)
    assert_rows(
        changes.select("link", "change_type"), [("b", "update"), ("c", "insert")]
    )
    for _ in range(2):
        history = monitoring.monitor_run(spark, second_dir, out_dir).select(*columns)
        assert_rows(history, [(0, "b", "B2"), (1, "c", "C"), (2, "a", "A")])
    assert monitoring.history_changes(spark, second_dir, out_dir).count() == 0


@pytest.mark.parametrize("turns", list(permutations(["batch", "stream", "scan"]))[::2])
def test_batch_stream_and_scan_share_one_history_in_any_order(spark, tmp_path, turns):
    history_rows = [
        {"keyword": k, "seq": n, "link": "old"}
        for k in ("은행", "금리")
        for n in range(2)
    ]
    jobs = {
        "batch": monitoring.monitor_run,
        "stream": streams.stream_history,
        "scan": monitoring.history_scan,
    }

    def run_job(name: str):
        data_dir = write_tables(
            tmp_path / name,
            link_history=history_rows,
            monitor_pages=[poll(len(name), 0, item(name))],
            monitor_settings=[{"monitor_id": 1, "keywords": "은행,금리"}],
        )
        return jobs[name](spark, data_dir, str(tmp_path / "out")).select(
            "keyword", "link"
        )

    for name in turns:
        run_job(name)
    for name in turns:
        assert_rows(
            run_job(name),
            [("은행", "batch"), ("은행", "stream"), ("은행", "old"), ("금리", "old")],
        )


def test_monitor_run_rewrites_only_affected_bucket(spark, tmp_path):
    history_rows = [{"keyword": f"k{n}", "seq": 0, "link": "old"} for n in range(40)]
    store = HistoryStore(spark, str(tmp_path / "history"))
    folders = []
    for n in range(2):
        polls = [poll(n, n, item("new"), keyword=f"k{n}")]
        data_dir = write_tables(
            tmp_path / str(n), link_history=history_rows, monitor_pages=polls
        )
        assert monitoring.monitor_run(spark, data_dir, str(tmp_path)).count() == 41 + n
        folders.append(set(store.folders()))
    assert (len(folders[0]), len(folders[0] & folders[1])) == (8, 7)


def test_shared_history_prefers_polls_over_backfills_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        link_history=[{"keyword": "은행", "seq": 0, "link": "a"}],
        monitor_pages=[
            poll(n, n, *map(item, links)) for n, links in enumerate(["a", "b", "bc"])
        ],
        articles=[
            article(1, link="a"),
            article(2, link="c", crawled_at=BASE_TIMESTAMP + timedelta(1)),
        ],
    )
    expected = [
        ("a", "stored", "batch"),
        ("b", "batch", "stream"),
        ("c", "stream", "backfill"),
    ]
    for _ in range(2):
        history = monitoring.shared_history(spark, data_dir, str(tmp_path))
        assert_rows(history.select("link", "added_by", "won_by"), expected)


def test_exported_history_can_seed_next_run(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "1", monitor_pages=[poll(1, 0, item("a"), item("b"))]
    )
    second_dir = write_tables(
        tmp_path / "2", monitor_pages=[poll(2, 1, item("b"), item("c"))]
    )
    monitoring.history_export(spark, first_dir, str(tmp_path))
    monitoring.load_history_export(spark, str(tmp_path / "history_export"), second_dir)
    merged = monitoring.monitor_run(spark, second_dir, second_dir)
    assert_rows(merged.select("row_pos", "link"), [(0, "b"), (1, "c"), (2, "a")])


def test_reports_are_fetched_by_name_across_runs(spark, tmp_path):
    def run_job(day: int, summary: str):
        specs = (2 * day, 2 * day + 1)
        keyword_rows = [
            {"spec_id": n, "job_id": 1, "row_no": n, "keyword": "a/%"} for n in specs
        ]
        data_dir = write_tables(
            tmp_path / f"{day}{summary}",
            job_options=[
                {"job_id": 1, "run_ts": BASE_TIMESTAMP + timedelta(day), "max_pages": 1}
            ],
            keyword_rows=keyword_rows,
            result_pages=[
                result_page(n, listing(item(summary=summary)), spec_id=n) for n in specs
            ],
            noun_lexicon=[
                {"word": word, "word_class": "noun"} for word in ("은행", "금리")
            ],
            directory_pages=[],
        )
        reports.report_library(spark, data_dir, str(tmp_path))
        return data_dir

    run_job(0, "은행")
    run_job(1, "은행")
    data_dir = run_job(1, "은행금리가")
    store = ReportStore(spark, str(tmp_path / "report_library"))
    earlier, later = (f"RESULT_2024030{day}_071450_a/%" for day in (8, 9))
    assert_rows(
        store.fetch("cloud", earlier), [(earlier, n, 1, "은행", 1.0) for n in (0, 1)]
    )
    nouns = [(n, ["은행", "금리"]) for n in (2, 3)]
    assert_rows(store.fetch("articles", later).select("spec_id", "nouns"), nouns)
    assert store.fetch("articles", later.upper()).isEmpty()
    report = reports.news_report(spark, data_dir, lexicon=True)
    assert_rows(report.select("spec_id", "nouns"), nouns)


@pytest.mark.parametrize("name", ["request_plan", "missing_requests"])
def test_job_sheet_exceeding_page_limit_is_quarantined(spark, tmp_path, name):
    pages = {1: 10_001, 2: 999_999_999}
    data_dir = write_tables(
        tmp_path / "in",
        job_options=[
            {"job_id": n, "run_ts": BASE_TIMESTAMP, "max_pages": pages[n]}
            for n in pages
        ],
        keyword_rows=[
            {"spec_id": n, "job_id": n, "row_no": 1, "keyword": "은행"} for n in pages
        ],
        result_pages=[],
    )
    requests = cli.discover_jobs()[name](spark, data_dir, str(tmp_path)).select(
        "spec_id", "page_offset"
    )
    assert_rows(requests, [(1, offset) for offset in range(1, 100_002, 10)])
    assert_rows(
        read_published_table(spark, str(tmp_path / name), "set_aside").select("job_id"),
        [(2,)],
    )


def test_quarantine_preserves_all_columns_and_counts_checked_rows(spark, tmp_path):
    valid_row = article(
        1, info_spans=["5분 전"], press_raw="", title="", link="", snippet_raw=""
    )
    rows = [valid_row, valid_row | {"seq": 2, "link": None, "info_spans": ["어제"]}] * 2
    crawl.article_quarantine(
        spark, write_tables(tmp_path / "in", articles=rows), str(tmp_path)
    )
    root = str(tmp_path / "article_quarantine")
    (flagged,) = read_published_table(spark, root, "flagged").collect()
    assert flagged.asDict() == rows[1] | {"problems": ["no_link", "bad_date"]}
    assert_rows(read_published_table(spark, root, "summary"), [(2, 1)])


def test_rejected_pages_are_stored_with_their_html(spark, tmp_path):
    malformed = listing(item(summary=None))
    pages = [
        result_page(1, listing(item())),
        result_page(2, malformed),
        result_page(2, malformed),
    ]
    crawl.listing_rejects(
        spark, write_tables(tmp_path / "in", result_pages=pages), str(tmp_path)
    )
    rejected_df = read_published_table(spark, str(tmp_path / "listing_rejects"))
    assert_rows(rejected_df.select("fetch_id", "html"), [(2, malformed)])


@pytest.mark.parametrize("layout", sorted(LAYOUTS.keys() - {"plain"}))
def test_every_layout_can_be_exported(spark, tmp_path, layout):
    row = article(
        1,
        info_spans=["1일 전"],
        press_raw="가람",
        title="t",
        link="a",
        snippet_raw="은행",
    )
    data_dir = write_tables(tmp_path, articles=[row], directory_pages=[])
    (exported,) = reports.report_export(spark, data_dir, layout=layout).collect()
    assert list(exported.asDict()) == [
        "spec_id",
        *(field.name for field in LAYOUTS[layout]),
    ]
    assert None not in tuple(exported)


@pytest.mark.parametrize(
    "name",
    """news_report relevance_search cross_search_stories coverage_themes topic_mixtures monitor_run
    shared_history history_export report_library lexicon_gaps story_quality poll_update
    archive_index indexed_search indexed_relevance stream_indexed_search learned_nouns""".split(),
)
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **{table: [] for table in SCHEMAS})
    assert cli.discover_jobs()[name](spark, data_dir).count() == 0
