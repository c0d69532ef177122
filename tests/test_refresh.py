"""Tests for incremental loading of fetched files and refreshing only the affected reports."""

import json
import os
from pathlib import Path
from urllib.parse import urlencode

import pytest

from newsloom.plans import refresh, reports
from newsloom.sources import page_archive
from newsloom.sources.page_archive import LoadLimits, PageArchive
from newsloom.sources.report_store import ReportStore
from tests.support.builders import item, listing, result_page
from tests.support.tables import (
    assert_rows,
    get_physical_plan,
    write_rows,
    write_tables,
)


def deliver(path: Path, *pages: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a") as file:
        for page in pages:
            print(json.dumps(page, default=lambda ts: ts.isoformat()), file=file)


def test_incremental_load_reads_only_new_files_without_shuffling_html(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    archive = PageArchive(spark, str(tmp_path / "archive"))
    file_counts = []
    plans = []
    original_page_scan = page_archive.page_scan

    def page_scan_spy(spark, paths, *args):
        scan = original_page_scan(spark, paths, *args)
        file_counts.append(len(paths))
        plans.append(get_physical_plan(scan.pages))
        return scan

    monkeypatch.setattr(page_archive, "page_scan", page_scan_spy)
    pages = [result_page(n, f"<p>{n}</p>") for n in range(300)]
    deliver(inbox / "a [1]*%20.jsonl", *pages[:100], *pages[:100:7])
    deliver(inbox / "day=2" / "b.jsonl", *pages[90:200], {"html": "no fields"})
    deliver(inbox / "c.jsonl", *pages[200:250])
    archive.load(str(inbox), limits=LoadLimits(most_files=2))
    deliver(inbox / "c.jsonl", *pages[250:280])
    deliver(inbox / "d.jsonl", *pages[::9], *pages[280:])
    for _ in range(2):
        archive.load(str(inbox))
    assert file_counts == [2, 1, 2] and archive.n_loads() == 3
    expected = [(page["fetch_id"], page["html"]) for page in pages]
    assert_rows(archive.pages().select("fetch_id", "html"), expected)
    assert archive.pages(range(2, 3)).count() == 50
    assert (archive.ledger().count(), archive.rejects().count()) == (5, 1)
    assert not any(" Exchange" in plan for plan in plans)


@pytest.mark.parametrize("n_loads", [0, 1, 7, 8, 9, 64, 511, 10**6])
def test_covering_loads_include_every_load_exactly_once(n_loads):
    covering_loads = list(page_archive._find_covering_loads(range(n_loads)))
    covered_loads = [
        n
        for load in reversed(covering_loads)
        for n in page_archive._get_covered_loads(load)
    ]
    assert covered_loads == list(range(n_loads)) and len(covering_loads) == sum(
        map(int, f"{n_loads:o}")
    )


def test_load_skips_earlier_pages_and_superseded_metadata(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(page_archive, "_LOADS_PER_TIER", 2)
    inbox = tmp_path / "inbox"
    archive = PageArchive(spark, str(tmp_path / "archive"))

    def load_batch(n: int) -> None:
        deliver(
            inbox / f"{n}.jsonl",
            *(result_page(fetch_id, "<p>") for fetch_id in range(n + 1)),
        )
        archive.load(str(inbox))

    load_batch(0)
    load_batch(1)
    # Deliberately corrupt every file that a later load should not read.
    for pattern in ("*/pages/*.parquet", "0000000000.*/*/*.parquet"):
        for path in (tmp_path / "archive").glob(pattern):
            path.write_bytes(b"damaged")
    load_batch(2)
    assert_rows(archive.pages(range(2, 3)).select("fetch_id"), [(2,)])
    assert archive.ledger().count() == 3


@pytest.mark.parametrize("file_format", ["parquet", "html"])
def test_already_loaded_files_are_not_read_again(spark, tmp_path, file_format):
    archive = PageArchive(spark, str(tmp_path / "archive"))
    page = result_page(1, "<p>", keyword="R&D")
    name = urlencode({key: value for key, value in page.items() if key != "html"})
    path = tmp_path / "inbox" / f"{name}.{file_format}"
    write_rows(path, "result_pages", [page])
    if file_format == "html":
        path.write_text(page["html"])
    archive.load(str(path.parent), file_format)
    # Deliberately corrupt the file while preserving its size and modification time.
    file_stat = path.stat()
    path.write_bytes(b"\xff" * file_stat.st_size)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    archive.load(str(path.parent), file_format)
    assert_rows(archive.pages().select("keyword", "html"), [("R&D", "<p>")])
    assert archive.rejects().count() == 0


def test_refresh_matches_full_run_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def make_page(fetch_id: int, spec_id: int) -> dict:
        items = (
            item(f"{fetch_id}/{n}", summary=("은행 횡령", "금리 인상")[n == 3])
            for n in range(4)
        )
        return result_page(
            fetch_id, listing(*items), spec_id=spec_id, page_offset=100 - fetch_id
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    first_batch = [make_page(1, 1), make_page(2, 2)]
    second_batch = [make_page(3, 1), make_page(2, 2), result_page(4, None, spec_id=3)]
    data_dir = write_tables(
        tmp_path / "in", result_pages=first_batch + second_batch, directory_pages=[]
    )
    store = refresh.ReportRefresh(spark, str(tmp_path / "refresh_reports")).reports

    def run_refresh():
        return refresh.refresh_reports(spark, data_dir, str(tmp_path))

    deliver(tmp_path / "in" / "inbox" / "1.jsonl", *first_batch)
    assert_rows(run_refresh(), [(1, 1, 1, 4, 0, 4, 4), (2, 1, 1, 4, 0, 4, 4)])
    deliver(tmp_path / "in" / "inbox" / "2.jsonl", *second_batch)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ReportStore, "enter", raise_interrupt)
        run_refresh()
    assert store.fetch("articles").count() == 8
    assert_rows(run_refresh(), [(1, 1, 2, 8, 1, 2, 4), (3, 1, 1, 0, 0, 0, 0)])
    assert (
        run_refresh().count() == 0
        and store.run().read("articles", spec_id=2).count() == 0
    )

    reports.news_report(spark, data_dir, str(tmp_path))
    full_run = ReportStore(spark, str(tmp_path / "news_report")).run()
    for dataset in ("articles", "keywords", "cloud"):
        assert_rows(
            store.fetch(dataset).drop("report_name"), full_run.read(dataset).collect()
        )
