"""Test the stored text index and date range joins against brute-force references."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array

from newsloom.operators import postings, search
from newsloom.operators.intervals import join_date_ranges, join_range_sums
from newsloom.sources.schemas import SCHEMAS
from newsloom.sources.text_index import Segment, TextIndex, select_segments_to_merge
from tests.support.builders import article
from tests.support.tables import assert_rows, get_physical_plan

SPECS_SCHEMA = """
    spec_id BIGINT, include_terms ARRAY<STRING>, exclude_terms ARRAY<STRING>,
    start_date DATE, end_date DATE, max_pages INT, sort_mode INT"""
DAYS = [
    None,
    date(1969, 12, 31),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 29),
]


def in_range(day: date | None, start: date | None, end: date | None) -> bool:
    return (not start or bool(day) and day >= start) and (
        not end or bool(day) and day <= end
    )


def archive(spark, rows: list[tuple]):
    articles = [
        article(
            seq,
            title=title,
            snippet_raw=snippet,
            info_spans=day and [f"{day:%Y.%m.%d.}"],
        )
        for seq, day, title, snippet in rows
    ]
    return spark.createDataFrame(articles, SCHEMAS["articles"])


def test_incremental_loads_accumulate_and_search_matches_full_scan(
    spark, tmp_path, limits
):
    limits(bucket_bytes=8000)
    rng = random.Random(1)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("aA은행 \n😀", k=rng.randint(0, max_length)))

    rows = [
        (seq, rng.choice(DAYS), random_text(5) or None, random_text(25) or None)
        for seq in range(200)
    ]
    texts = {
        seq: f"{title or ''} {snippet or ''}".lower() for seq, _, title, snippet in rows
    }
    index = TextIndex(spark, str(tmp_path))
    loads = [(rows[:120] * 2, "first"), (rows[80:], "second"), (rows, "second")]
    assert [index.add(archive(spark, batch), label) for batch, label in loads] == [
        120,
        80,
        0,
    ]

    total_counts, added_counts = Counter(), Counter()
    for seq, day, *_ in rows:
        grams = {
            (day and day.replace(day=1), a + b)
            for a, b in zip(texts[seq], texts[seq][1:])
        }
        total_counts.update(grams)
        added_counts.update(grams if seq >= 120 else ())
    assert_rows(
        index.gram_counts("second"),
        [(*key, n, added_counts[key]) for key, n in total_counts.items()],
    )

    specs = [
        (
            n,
            [random_text(4).ljust(2, "a"), random_text(2)],
            [random_text(3) + "행"],
            *rng.choices(DAYS, k=2),
            1,
            0,
        )
        for n in range(150)
    ]
    specs += [
        (150, ["😀"], [], DAYS[2], DAYS[2], 1, 0),
        (151, ["", "은행"], [], None, None, 1, 0),
    ]
    expected = [
        (spec_id, seq)
        for spec_id, required, excluded, start, end, *_ in specs
        for seq, day, *_ in rows
        if in_range(day, start, end)
        and all(term.lower() in texts[seq] for term in required)
        if not any(term.lower() in texts[seq] for term in excluded)
    ]
    assert {150, 151} < {spec_id for spec_id, _ in expected}
    actual = index.search(spark.createDataFrame(specs, SPECS_SCHEMA))
    assert_rows(actual.select("spec_id", "seq"), expected)


def test_single_spec_search_prunes_most_files(spark, tmp_path, limits, monkeypatch):
    limits(bucket_bytes=2**18)
    articles = spark.range(24_000).selectExpr(
        "id div 40 AS spec_id",
        "id AS seq",
        "if(id div 40 = 74, '가람은행', '은행') AS title",
        "md5(string(id)) AS snippet_raw",
        "array(concat('2024.0', 1 + id div 40 % 6, '.15.')) AS info_spans",
    )
    index = TextIndex(spark, str(tmp_path))
    files_scanned = Counter()
    original_scan = TextIndex._scan
    index.add(articles.to(archive(spark, []).schema))

    def scan_and_count_files(self, table, blocks):
        df = original_scan(self, table, blocks)
        files_scanned[table] += len(df.inputFiles())
        return df

    monkeypatch.setattr(TextIndex, "_scan", scan_and_count_files)
    spec = (1, ["가람은행"], [], date(2024, 3, 1), date(2024, 4, 9), 1, 0)
    candidates = index.candidates(
        search.with_queries(spark.createDataFrame([spec], SPECS_SCHEMA))
    )
    assert_rows(candidates.select("seq"), [(seq,) for seq in range(2960, 3000)])
    assert "GreaterThanOrEqual(id," in get_physical_plan(candidates)
    files_stored = {
        table: len(list(tmp_path.glob(f"*/{table}/*/*.parquet")))
        for table in files_scanned
    }
    assert files_stored == {"postings": 48, "articles": 48}
    assert files_scanned["postings"] <= 6 and files_scanned["articles"] == 1


def test_interrupted_load_commits_nothing_and_concurrent_load_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    index = TextIndex(spark, str(tmp_path))
    list_postings = postings.list_postings
    rows = [(seq, None, "은행", None) for seq in range(3)]
    index.add(archive(spark, rows[:1]))

    def raise_interrupt(_):
        raise KeyboardInterrupt

    def simulate_concurrent_load(texts):
        monkeypatch.setattr(postings, "list_postings", list_postings)
        index.add(archive(spark, rows[:2]))
        return list_postings(texts)

    monkeypatch.setattr(postings, "list_postings", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        index.add(archive(spark, rows))
    assert_rows(index.gram_counts("slow"), [(None, "은행", 1, 0), (None, "행 ", 1, 0)])
    monkeypatch.setattr(postings, "list_postings", simulate_concurrent_load)
    assert index.add(archive(spark, rows), "slow") == 1
    assert_rows(index.gram_counts("slow"), [(None, "은행", 3, 1), (None, "행 ", 3, 1)])


@pytest.mark.parametrize("fan_in", [2, 4])
def test_merge_policy_bounds_segment_count_and_write_amplification(fan_in):
    rng = random.Random(3)
    segments = []
    total = 0
    rewritten = 0
    for load in range(1000):
        size = rng.choice([1, 3, 10, 10, 10, 500])
        segments = [*segments, Segment(f"load{load}", 0, 0, 1, size, 0)]
        total = total + size
        if to_merge := select_segments_to_merge(segments, fan_in):
            merged = Segment(
                f"merged{load}",
                0,
                0,
                1,
                sum(segment.n_articles for segment in to_merge),
                0,
            )
            segments = [*set(segments) - set(to_merge), merged]
            rewritten = rewritten + merged.n_articles
        assert not select_segments_to_merge(segments, fan_in)
        assert len(segments) <= (fan_in - 1) * (math.log(total, fan_in) + 1)
    assert rewritten <= total * math.log(total, fan_in)


def test_compaction_preserves_search_results_and_concurrent_load(
    spark, tmp_path, monkeypatch
):
    index = TextIndex(spark, str(tmp_path))
    list_postings = postings.list_postings
    rows = [
        (seq, DAYS[2], "은행" * (seq % 3) or None, "은행 " * seq) for seq in range(6)
    ]
    rows += [(6, None, "은행", None), (7, DAYS[3], "other", None)]
    for batch in (rows[:2] + rows[6:], rows[1:4]):
        index.add(archive(spark, batch))
    undated, _, february, _ = index.shelves()

    def simulate_concurrent_load(texts):
        monkeypatch.setattr(postings, "list_postings", list_postings)
        index.add(archive(spark, rows[4:6]))
        return list_postings(texts)

    monkeypatch.setattr(postings, "list_postings", simulate_concurrent_load)
    assert [index.compact(fan_in=2), index.compact(fan_in=2)] == [3, 0]
    *untouched, merged = index.shelves()
    assert untouched == [undated, february] and merged.n_articles == 6
    assert index.add(archive(spark, rows)) == 0

    specs = spark.createDataFrame(
        [(1, ["은행"], [], DAYS[2], None, 1, 0)], SPECS_SCHEMA
    )
    expected = search.relevance_search(
        archive(spark, rows), specs, "title", "link"
    ).collect()
    assert sorted(row.seq for row in expected) == [1, 2, 3, 4, 5]
    assert_rows(index.best_pages(specs), expected)


@pytest.mark.parametrize("far_ends", [[], [date.min, date.max]])
def test_binned_range_join_matches_brute_force_on_skewed_key(spark, far_ends):
    rng = random.Random(2)
    base_date = date(2024, 1, 1)
    days = [base_date + timedelta(rng.randint(-30, 700)) for _ in range(400)] + [
        None,
        *far_ends,
    ]
    starts = [base_date + timedelta(rng.randrange(600)) for _ in range(3000)]
    bounds = [
        (start, start + timedelta(rng.choice([-1, 0, 1, 6, 70]))) for start in starts
    ]
    bounds += product([None, base_date, *far_ends], repeat=2)
    rows = [(n % 9 == 1, n, day) for n, day in enumerate(days)]
    ranges_df = spark.createDataFrame(
        [(False, n, *endpoints) for n, endpoints in enumerate(bounds)],
        "key BOOLEAN, range INT, start_date DATE, end_date DATE",
    )
    dated_df = spark.createDataFrame(rows, "key BOOLEAN, row INT, pub_date DATE")
    joined_df = join_date_ranges(dated_df, ranges_df, "key")
    (join_node,) = (
        line for line in get_physical_plan(joined_df).splitlines() if "Join" in line
    )
    assert "_bin" in join_node and "date" not in join_node
    actual = joined_df.groupBy("row").agg(sort_array(collect_list("range")))
    matching_ranges = [
        [m for m, endpoints in enumerate(bounds) if in_range(day, *endpoints)]
        for day in days
    ]
    assert_rows(
        actual,
        [
            (n, matching_ranges[n])
            for key, n, _ in rows
            if matching_ranges[n] and not key
        ],
    )


def test_range_totals_use_bounded_number_of_partial_sums(spark):
    rng = random.Random(3)
    days = [date(2022, 1, 1) + timedelta(n) for n in range(1000)]
    amounts = [(1, day, rng.randrange(1, 9)) for day in [None, *days]]
    endpoints = [None] * 90 + days[50:-50]
    ranges = [
        (0, 1, None, None),
        *((n, 1, *rng.choices(endpoints, k=2)) for n in range(1, 200)),
    ]
    partial_sums = join_range_sums(
        spark.createDataFrame(amounts, "key INT, pub_date DATE, n LONG"),
        spark.createDataFrame(
            ranges, "id INT, key INT, start_date DATE, end_date DATE"
        ),
        "key",
        "n",
    )
    actual = partial_sums.groupBy("id").agg(F.sum("n"), count("*")).collect()
    totals = {
        i: sum(n for _, day, n in amounts if in_range(day, *bounds))
        for i, _, *bounds in ranges
    }
    assert {i: total for i, total, _ in actual} == {
        i: total for i, total in totals.items() if total
    }
    assert max(n_partial_sums for *_, n_partial_sums in actual) <= 2 * 7 * 3
