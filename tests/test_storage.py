"""Tests for stores and exports: lossless round trips, interrupted writes and reruns."""

import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlencode

import pytest
from pyspark.sql.functions import lit, raise_error

from newsloom import files, scratch
from newsloom.sources.bucketed import BucketedTable
from newsloom.sources.exports import FORMATS, LAYOUTS, Export, HistoryExport
from newsloom.sources.history_store import HistoryStore
from newsloom.sources.page_archive import page_scan
from newsloom.sources.report_store import ReportStore, RunOptions
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.tables import read_table
from newsloom.sources.versions import publish_table, read_published_table
from tests.support.builders import result_page
from tests.support.odd_rows import EDGE_CASE_TEXTS, DST_GAP_TIMESTAMP
from tests.support.tables import assert_rows, get_physical_plan, write_rows


def failing(df):
    return df.filter(raise_error(lit("executor lost")).isNull())


def test_rerun_overwrites_and_failed_write_preserves_previous_version(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published_table(spark, root)
    initial_df = publish_table(spark.range(3), root)
    publish_table(initial_df.filter("id > 0"), root)
    with pytest.raises(Exception, match="executor lost"):
        publish_table(failing(initial_df), root)
    assert_rows(read_published_table(spark, root), [(1,), (2,)])


def test_keyword_lookup_prunes_to_one_bucket(spark, tmp_path):
    keywords = ["007", "7", "", " 은행", "은행", "IBM", "ibm", "a/b%c=d"]
    rows = [
        {"keyword": keyword, "seq": seq} for keyword in keywords for seq in range(2)
    ]
    store = HistoryStore(spark, str(tmp_path / "history"))
    assert store.read(["007"]).count() == 0
    store.load(spark.createDataFrame(rows, SCHEMAS["link_history"]))
    assert_rows(
        store.read().select("keyword", "seq"), [tuple(row.values()) for row in rows]
    )
    keyword_df = store.read(["007"])
    assert_rows(keyword_df.select("keyword", "seq"), [("007", 0), ("007", 1)])
    assert len(keyword_df.inputFiles()) == 1 < len(store.folders())
    assert "EqualTo(keyword,007)" in get_physical_plan(keyword_df)


def test_corrupt_history_raises_instead_of_returning_empty(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.load(
        spark.createDataFrame([{"keyword": "a", "seq": 0}], SCHEMAS["link_history"])
    )
    for path in tmp_path.rglob("*.parquet"):
        path.write_text("deliberately corrupted for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read().collect()


def test_oversized_bucket_splits_and_failed_update_leaves_table_unchanged(
    spark, tmp_path, limits
):
    table = BucketedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.update(spark.range(200), None, "first")
    table.update(spark.range(200, 201), None, "second")
    assert len(table.folders()) == 9
    with pytest.raises(Exception, match="executor lost"):
        table.update(spark.range(1), failing, "failed")
    assert table.label() == "second"
    limits(bucket_bytes=500)
    before = set(table.buckets())
    table.update(spark.range(201, 202), None, "third")
    assert len(before & set(table.buckets())) == 7 and len(table.buckets()) > 9
    assert_rows(table.read(), [(n,) for n in range(202)])
    assert_rows(table.read(spark.range(199, 300)), [(199,), (200,), (201,)])


def test_repeated_appends_to_bucket_are_compacted(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    for _ in range(18):
        table.update(spark.range(1, numPartitions=1), None, "more")
    assert (table.read().count(), len(table.folders())) == (18, 2)


@pytest.mark.parametrize("group_rows", [3, 1000])
def test_history_export_partitions_by_keyword_and_round_trips(
    spark, tmp_path, limits, group_rows
):
    limits(group_rows=group_rows, least_task_bytes=1)
    keywords = ["007", "", " 은행", "은행", "IBM", "ibm", "a/b%c=d", "긴" * 300]
    rows = [
        (keyword, n, text, None, text and date(2024, 2, 29) or None, text)
        for keyword in keywords
        for n, text in enumerate([None, *EDGE_CASE_TEXTS, "제목", None])
    ]
    export = HistoryExport(spark, str(tmp_path))
    export.write(
        spark.createDataFrame([{"keyword": "IBM", "seq": 99}], SCHEMAS["link_history"])
    )
    export.write(spark.createDataFrame(rows, SCHEMAS["link_history"]))
    assert_rows(export.read(), rows)
    assert_rows(export.read("ibm"), [row for row in rows if row[0] == "ibm"])
    first_file = min(Path(export.sheet_folder("007")).glob("*.csv"))
    assert first_file.read_text(encoding="utf-8").startswith(
        "제목,매체명,날짜,링크\n,,,\n"
    )


def test_run_publishes_datasets_atomically(spark, tmp_path):
    rows = [(spec_id, 3 - n, f"t{n}", 1.0) for spec_id in (1, 2) for n in range(3)]
    cloud_df = spark.createDataFrame(rows, ["spec_id", "cloud_pos", "term", "weight"])
    store = ReportStore(spark, str(tmp_path))
    with store.new_run(RunOptions("monday")) as run:
        run.write("cloud", cloud_df)
    with pytest.raises(KeyboardInterrupt), store.new_run(RunOptions("tuesday")) as run:
        run.write("cloud", cloud_df)
        raise KeyboardInterrupt
    assert store.run_ids() == ["monday"]
    for _ in range(2):
        with store.new_run(RunOptions("tuesday")) as run:
            run.write("cloud", cloud_df.limit(1))
    assert store.run_ids() == ["monday", "tuesday"]
    assert store.run().read("cloud").count() == 1
    spec_rows = store.run("monday").read("cloud", spec_id=2).collect()
    assert [(row.spec_id, row.term) for row in spec_rows] == [
        (2, "t2"),
        (2, "t1"),
        (2, "t0"),
    ]


@pytest.mark.parametrize(
    "options", [{"run_id": "../elsewhere"}, {"sheet_format": "xlsx"}]
)
def test_invalid_run_options_fail_fast(options):
    with pytest.raises(ValueError):
        RunOptions(**options)


def export_rows(spark, layout: str):
    def make_value(data_type: str, text: str | None):
        values = {
            "STRING": text,
            "DATE": date(2024, 2, 29),
            "ARRAY<STRING>": [text, None],
        }
        return None if text is None else values.get(data_type, len(text))

    fields = LAYOUTS[layout]
    texts = [*EDGE_CASE_TEXTS, "\x00", "﻿mark", '""', "x" * 100_000]
    rows = [
        (n % 2, -n, *(make_value(f.type, text) for f in fields))
        for n, text in enumerate(texts)
    ]
    columns = ", ".join(f"{field.name} {field.type}" for field in fields)
    return spark.createDataFrame(rows, f"spec_id BIGINT, seq BIGINT, {columns}")


@pytest.mark.parametrize(
    "layout, file_format",
    [*(("clustered", name) for name in FORMATS), ("basic", "csv"), ("monitor", "csv")],
)
def test_export_round_trip_is_lossless(spark, tmp_path, layout, file_format):
    df = export_rows(spark, layout)
    export = Export(spark, str(tmp_path), layout, file_format)
    export.write(df, "seq")
    assert_rows(export.read(), df.drop("seq").collect())


@pytest.mark.parametrize("group_rows", [3, 1000])
def test_csv_exports_have_headers_are_sorted_and_persist_across_runs(
    spark, tmp_path, limits, group_rows
):
    limits(group_rows=group_rows, least_task_bytes=1)
    df = export_rows(spark, "plain")
    export = Export(spark, str(tmp_path))
    folder = export.write(df, "seq", "first")
    export.write(df.limit(0), "seq", "second")
    titles = []
    paths = sorted(Path(folder, "spec_id=1").glob("*.csv"))
    assert (len(paths) == 1) == (group_rows == 1000)
    for path in paths:
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert (
            header
            == "수집일자 검색어 기사일자 언론사 기사제목 기사링크 본문요약 페이지".split()
        )
        titles += [record[4] for record in records]
    assert titles == [
        row.title for row in df.filter("spec_id = 1").orderBy("seq").collect()
    ]
    assert (export.read("first").count(), export.read().count()) == (df.count(), 0)


def test_csv_input_preserves_numeric_strings(spark, tmp_path):
    csv_text = "spec_id,job_id,row_no,keyword,include2,exclude1,exclude2\r\n"
    csv_text += '1,1,1,007,1.50,""," a,b"\r\n'
    (tmp_path / "keyword_rows.csv").write_text(csv_text + "2,1,2,,,,\r\n", newline="")
    expected = [(1, 1, 1, "007", "1.50", "", " a,b"), (2, 1, 2, None, None, None, None)]
    assert_rows(read_table(spark, str(tmp_path), "keyword_rows"), expected)


PAGE_COLUMNS = ["fetch_id", "keyword", "crawled_at", "html"]
PAGES = [
    result_page(n, html, keyword="007 a&b/%+", crawled_at=DST_GAP_TIMESTAMP)
    for n, html in enumerate(EDGE_CASE_TEXTS)
]


def assert_pages(scan, pages: list[dict]) -> None:
    assert_rows(
        scan.pages.select(*PAGE_COLUMNS), [[p[c] for c in PAGE_COLUMNS] for p in pages]
    )


def test_json_scan_quarantines_malformed_records(spark, tmp_path):
    records = [
        json.dumps(page, default=lambda ts: ts.isoformat()) for page in PAGES * 2
    ]
    # Synthetic malformed records: truncated JSON, a non-numeric spec_id and a missing key.
    malformed = [
        records[0][:30],
        records[0].replace('"spec_id": 1', '"spec_id": "x"'),
        "{}",
    ]
    (tmp_path / "pages.jsonl").write_text("\n".join(malformed + records))
    scan = page_scan(spark, str(tmp_path))
    assert_pages(scan, PAGES)
    assert_rows(
        scan.rejects.select("unreadable"), [(malformed[0],), (malformed[1],), (None,)]
    )


def test_parquet_scan_deduplicates_pages_and_rejects_missing_fetch_id(spark, tmp_path):
    write_rows(
        tmp_path / "day1" / "pages.parquet",
        "result_pages",
        [*PAGES, *PAGES, {"html": "?"}],
    )
    scan = page_scan(spark, str(tmp_path), "parquet")
    assert_pages(scan, PAGES)
    assert "no_fetch_id" in scan.rejects.first().problems


def test_parquet_scan_reports_corrupt_files_without_failing(spark, tmp_path):
    write_rows(tmp_path / "sound.parquet", "result_pages", PAGES)
    write_rows(tmp_path / "no rows.parquet", "result_pages", [])
    valid_bytes = (tmp_path / "sound.parquet").read_bytes()
    # Simulate corruption: a truncated file, and one with a valid footer but corrupt data pages.
    (tmp_path / "cut.parquet").write_bytes(valid_bytes[: len(valid_bytes) // 2])
    (tmp_path / "garbled.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 60 + valid_bytes[64:]
    )
    scan = page_scan(spark, str(tmp_path), "parquet")
    assert_pages(scan, PAGES)
    rejects = [(Path(row.file).name, row.problems[0]) for row in scan.rejects.collect()]
    assert_rows(
        rejects, [("cut.parquet", "unreadable"), ("garbled.parquet", "unreadable")]
    )


def test_html_scan_parses_fields_from_file_names(spark, tmp_path):
    pages = [page for page in PAGES if page["html"]]
    for page in pages:
        name = urlencode({key: value for key, value in page.items() if key != "html"})
        (tmp_path / f"{name}.html").write_bytes(page["html"].encode())
    (tmp_path / "stray.html").write_bytes(b"\xff not UTF-8")
    scan = page_scan(spark, str(tmp_path), "html")
    assert_pages(scan, pages)
    (reject,) = scan.rejects.collect()
    assert reject.file.endswith("stray.html") and reject.problems[0] == "unreadable"


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        path, *_ = scratch.materialize(spark.range(1)).inputFiles()
        assert spark.conf.get(scratch.CHECKPOINT_DIR) in path and files.exists(
            spark, path
        )
    assert not files.exists(spark, path)
    assert scratch.materialize(outer_df) is outer_df and outer_df.count() == 1


def test_materialize_step_deletes_intermediates_and_keeps_result_until_released(spark):
    intermediate_dfs = []

    def step():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    result_df = scratch.materialize_step(spark, step)
    assert result_df.count() == 2 and not files.exists(
        spark, intermediate_dfs[0].inputFiles()[0]
    )
    scratch.release(result_df)
    assert not files.exists(spark, result_df.inputFiles()[0])


@pytest.mark.parametrize("wrap", ["{}", "array({})", "map(id, struct({}))"])
def test_table_with_large_uncompressed_size_is_not_broadcast(spark, limits, wrap):
    limits(broadcast_bytes=2**18)
    compressible_df = spark.range(2000).selectExpr(
        wrap.format("repeat('reprint ', 1000)") + " AS text"
    )
    stored_df = scratch.materialize(compressible_df)
    assert scratch.stored_bytes(stored_df) < 2**18 and not scratch.fits_broadcast(
        stored_df
    )
    assert scratch.fits_broadcast(scratch.materialize(compressible_df.limit(10)))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
