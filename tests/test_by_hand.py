"""Test jobs against hand-computed results on synthetic rows with ties, nulls and boundary values."""

import math
from datetime import date, timedelta

import pytest

from newsloom.cli import discover_jobs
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
from tests.support.tables import assert_rows, write_tables

SEARCH_URL = "https://search.example.com/search?where=news&query="
CASES: dict[str, tuple[dict, str, list[tuple]]] = {}


def register_case(
    job_name: str, tables: dict, columns: str, *expected_rows: tuple
) -> None:
    CASES[job_name] = tables, columns, list(expected_rows)


def day(n: int | None) -> date | None:
    """Return the date of day ``n``, where day 1 is Monday, 1 January 2024."""
    return None if n is None else date(2023, 12, 31) + timedelta(n)


def dated_article(seq: int, day_number: int | None, **fields) -> dict:
    return article(
        seq,
        info_spans=[f"{day(day_number):%Y.%m.%d.}"] if day_number else None,
        **fields,
    )


def sheet(job_id: int, **options) -> dict:
    return {"job_id": job_id, "run_ts": BASE_TIMESTAMP, **options}


def line(spec_id: int, job_id: int, keyword: str | None, **terms) -> dict:
    return {
        "spec_id": spec_id,
        "job_id": job_id,
        "row_no": spec_id,
        "keyword": keyword,
        **terms,
    }


def copy(copy_id: int, hours: float, **press_ids: str) -> dict:
    html = directory_page(
        *((name, f"officeId={press_id}") for name, press_id in press_ids.items())
    )
    return {"copy_id": copy_id, "fetched_at": hours_later(hours), "html": html}


CRAWL_TABLES = {
    "job_options": [
        sheet(1, start_date="2024.01.02", end_date="2024/01/01", max_pages=3),
        sheet(2, start_date="2024.02.30", max_pages=0, sort_mode=2),
        sheet(
            3, start_date="20240101", end_date="2024-01-01", max_pages=1, sort_mode=0
        ),
    ],
    "keyword_rows": [
        line(1, 1, "R&D", exclude2="a b"),
        line(2, 1, None),
        line(3, 1, "below the blank"),
        line(4, 2, "twice"),
        line(5, 2, "twice"),
        line(6, 9, "no such sheet"),
    ],
    "monitor_settings": [
        {"monitor_id": 1},
        {"monitor_id": 2, "keywords": "a, a,", "sort_mode": "1"},
    ],
    "result_pages": [
        result_page(1, listing(), stored_at=hours_later(1)),
        *[result_page(2, None, page_offset=11, stored_at=hours_later(1.001))] * 2,
        result_page(
            3, f"<!--{listing()}-->", page_offset=11, crawled_at=hours_later(2)
        ),
        result_page(
            4, listing(item(), item(press=None, labels=["어제"])), page_offset=31
        ),
    ],
}
DATE_RANGE_PARAMS = "&sort=0&ds=2024.01.02&de=2024%2F01%2F01&nso=so%3Ar%2Cp%3Afrom20240102to20240101%2Ca%3A"
register_case(
    "request_plan",
    CRAWL_TABLES,
    "spec_id query_text url",
    *(
        (
            1,
            " +R&D -a b",
            f"{SEARCH_URL}+%2BR%26D+-a+b{DATE_RANGE_PARAMS}&start={offset}",
        )
        for offset in (1, 11, 21)
    ),
)
register_case(
    "monitor_request_plan",
    CRAWL_TABLES,
    "monitor_id keyword_pos url",
    (1, 0, f"{SEARCH_URL}IBM&sort=0"),
    *((2, n, f"{SEARCH_URL}{query}&sort=1") for n, query in enumerate(["a", "+a", ""])),
)
register_case(
    "missing_requests",
    CRAWL_TABLES,
    "page_offset n_attempts last_attempt",
    (11, 2, hours_later(2)),
    (21, 0, None),
)
register_case(
    "job_sheet_validation",
    CRAWL_TABLES,
    "*",
    *((1, problem) for problem in ("reversed_range", "bad_sort_mode", "ignored_rows")),
    *((2, f"bad_{column}") for column in ("start_date", "end_date", "max_pages")),
    (2, "repeated_keyword"),
    (3, "no_searches"),
)
register_case(
    "crawl_health", CRAWL_TABLES, "*", (BASE_TIMESTAMP.date(), 4, 1, 2, 1, 2, 1, 1)
)

PRESS_TABLES = {
    "directory_pages": [
        copy(1, 0, A="001", B="002"),
        copy(2, 5, A="008"),
        copy(3, 5, A="009"),
    ]
    + [copy(4, 6)],
    "articles": [
        article(1, press_raw="A", link="a", crawled_at=hours_later(-1)),
        article(2, press_raw="A언론사 선정", link="b"),
        article(3, press_raw="A", link="", crawled_at=hours_later(7)),
        article(4, press_raw="B", link="c", crawled_at=hours_later(5)),
        *[article(5, press_raw="A 언론사 선정", link="d")] * 2,
        article(6, press_raw="A ", link="a", spec_id=2, crawled_at=hours_later(1)),
        article(7, press_raw=None, link="e"),
        article(8, press_raw=""),
    ],
}
register_case(
    "press_lookup_as_of",
    PRESS_TABLES,
    "seq copy_id press_id",
    *[(1, None, "999"), (2, 1, "001"), (3, 3, "009"), (4, 3, "999")],
    *((seq, 1, "999") for seq in (5, 6, 7, 8)),
)
register_case(
    "unknown_publishers",
    PRESS_TABLES,
    "*",
    ("A ", 2, 2, BASE_TIMESTAMP, hours_later(1), "009"),
    ("", 1, 1, BASE_TIMESTAMP, BASE_TIMESTAMP, None),
)
register_case(
    "publisher_share",
    PRESS_TABLES,
    "press_id n_articles coverage_share press_rank",
    *[("009", 2, 0.4, 1), ("999", 2, 0.4, 2), ("002", 1, 0.2, 3)],
)

LINK_TABLES = {
    "articles": [
        *[article(1, link="x.kr/a", info_spans=["1주 전"])] * 2,
        article(2, link="x.kr/a", info_spans=["2일 전"]),
        article(3, link="x.kr/b", info_spans=["7시간 전"]),
        article(4, link=None),
        article(5, link=""),
        article(
            1,
            link="x.kr/a",
            info_spans=["2일 전"],
            spec_id=0,
            crawled_at=hours_later(24),
        ),
        article(2, link="http://X.kr/b#top", spec_id=0, crawled_at=hours_later(24)),
        article(3, link=None, spec_id=0, crawled_at=hours_later(24)),
        dated_article(
            1, 5, link="x.kr/b", keyword="금리", spec_id=7, crawled_at=hours_later(99)
        ),
    ]
}
register_case(
    "pub_date_reconcile",
    LINK_TABLES,
    "*",
    ("x.kr/a", date(2024, 3, 5), "days", date(2024, 3, 1), date(2024, 3, 6), 3),
    ("x.kr/b", day(5), "absolute", day(5), date(2024, 3, 7), 2),
)
register_case(
    "dedup_by_link",
    LINK_TABLES,
    "link spec_id seq n_sightings",
    *[("x.kr/a", 1, 1, 3), ("x.kr/b", 1, 3, 1), (None, 1, 4, 2), ("", 1, 5, 1)],
    *[("http://X.kr/b#top", 0, 2, 1), ("x.kr/b", 7, 1, 1)],
)
register_case(
    "link_variants",
    LINK_TABLES,
    "keyword link first_link n_spellings",
    *(("은행", link, "x.kr/b", 2) for link in ("x.kr/b", "http://X.kr/b#top")),
)
register_case(
    "rerun_diff",
    LINK_TABLES,
    "*",
    *[("은행", 1, None, 2, 0, 0), ("은행", 0, 1, 1, 1, 1), ("금리", 7, None, 1, 0, 0)],
)
register_case("keyword_overlap", LINK_TABLES, "*", ("금리", "은행", 1, 1 / 3))

POLL_TABLES = {
    "monitor_pages": [
        poll(9, -1, item("")),
        *[poll(1, 0, item("a", "first"), item("a", "ignored"))] * 2,
        poll(2, 0, item("a", "edited")),
        poll(3, 1, item("b", "other")),
        poll(4, 2, item("a", "edited"), item("c", "other")),
        poll(5, 3, item("a", "first")),
    ]
}
register_case(
    "title_versions",
    POLL_TABLES,
    "link version_no title valid_from valid_to n_polls",
    ("a", 1, "first", BASE_TIMESTAMP, BASE_TIMESTAMP, 1),
    ("a", 2, "edited", BASE_TIMESTAMP, hours_later(3), 2),
    ("a", 3, "first", hours_later(3), None, 1),
    ("b", 1, "other", hours_later(1), None, 1),
    ("c", 1, "other", hours_later(2), None, 1),
)
register_case(
    "poll_overflow",
    POLL_TABLES,
    "poll_id n_links n_new overflowed",
    *[(9, 0, 0, False), (1, 1, 1, False), (2, 1, 0, False)],
    *[(3, 1, 1, True), (4, 2, 1, False), (5, 1, 0, False)],
)

# All six texts are 11 characters long and contain the keyword.
ARCHIVE_TABLES = {
    "job_options": [
        sheet(1, start_date="2024.01.02", end_date="2024.01.03", max_pages=1)
    ],
    "keyword_rows": [line(1, 1, "IBM", include2="ai", exclude1="ad")],
    "directory_pages": [copy(1, 0, A="001")],
    "articles": [
        dated_article(1, 1, title="ai", snippet_raw="ibm xxxx"),
        *[dated_article(2, 2, title="ai", snippet_raw="ibm <b>x", press_raw="A")] * 2,
        dated_article(3, 3, title="Ibm", snippet_raw="AI xxxx"),
        dated_article(4, 3, title="ibm", snippet_raw="ai road", spec_id=2),
        dated_article(5, None, title="ibm", snippet_raw="ai xxxx"),
        dated_article(6, 4, title=None, snippet_raw="ibm xxxxxx"),
    ],
}
IDF_IBM = math.log(1 + 0.5 / 6.5)
IDF_AI = math.log(1 + 1.5 / 5.5)
TITLE_TF_WEIGHT = 2 * 2.2 / (2 + 1.2)
register_case(
    "date_range_filter", ARCHIVE_TABLES, "seq pub_date", (2, day(2)), (3, day(3))
)
register_case("search_funnel", ARCHIVE_TABLES, "*", (1, "IBM", 6, 5, 4, 2, 2))
register_case(
    "relevance_search",
    ARCHIVE_TABLES,
    "result_rank seq score",
    (1, 2, IDF_IBM + IDF_AI * TITLE_TF_WEIGHT),
    (2, 3, IDF_IBM * TITLE_TF_WEIGHT + IDF_AI),
)
register_case(
    "archive_search_report",
    ARCHIVE_TABLES,
    "report_pos seq press_id cluster_id snippet",
    (1, 3, "999", -1, "AI xxxx"),
    (2, 2, "001", -1, "ibm x"),
)

COVERAGE_TABLES = {
    "noun_docs": [
        noun_doc(1, ["a"], link="1", pub_date=day(1), press_name="A"),
        noun_doc(2, None, link="2", pub_date=day(2)),
        *(
            noun_doc(
                n,
                ["은행", "b", "b", "a", "", None],
                link=str(n),
                pub_date=day(8),
                press_name=press,
            )
            for n, press in enumerate(["A", "A", "A ", None, None], start=3)
        ),
        noun_doc(8, ["seen before"], link="1", pub_date=day(8)),
        noun_doc(9, ["no link"], link="", pub_date=day(8)),
        noun_doc(10, ["a"], link="1", keyword="금리"),
    ]
}
register_case(
    "daily_coverage",
    COVERAGE_TABLES,
    "pub_date n_articles n_publishers n_week",
    *[(day(1), 1, 1, 1), (day(2), 1, 0, 2), (day(8), 5, 2, 6)],
)
register_case("coverage_spikes", COVERAGE_TABLES, "*", ("은행", day(8), 5, 2 / 28, "a"))
register_case(
    "trending_terms",
    COVERAGE_TABLES,
    "week_start trend_rank term n_before growth",
    *[(day(8), 1, "b", 0, 6.0), (day(8), 2, "은행", 0, 6.0), (day(8), 3, "a", 1, 3.0)],
)
register_case(
    "distinctive_terms",
    COVERAGE_TABLES,
    "*",
    ("은행", 1, "b", 10, 1, 10 * (math.log(3 / 2) + 1)),
    ("은행", 2, "a", 6, 2, 6.0),
    ("금리", 1, "a", 1, 2, 1.0),
)

# Search 1 has two story clusters (seq 0-4 and 5-10) and one noise point.
# Search 2 contains reprints of the first story.
FIRST_STORY = [("A", 2), ("B", 1), ("B", 3), ("A", 3), (None, 2)]
STORY_TABLES = {
    "noun_docs": [
        *(
            noun_doc(
                n,
                ["aa", "bb"],
                title=title,
                link=f"l{n}",
                press_name=press,
                pub_date=day(day_number),
            )
            for n, ((press, day_number), title) in enumerate(
                zip(FIRST_STORY, ["x", None, "x", "", None])
            )
        ),
        *(noun_doc(n, ["cc"], title="y", link="") for n in range(5, 11)),
        noun_doc(11, ["stray"], title="x", link="l0", press_name="C", pub_date=day(9)),
        *(
            noun_doc(
                n,
                ["aa"],
                spec_id=2,
                title="x",
                link="l4",
                press_name=press,
                pub_date=day(7),
            )
            for n, press in enumerate("ABCCC")
        ),
    ]
}
DIGEST_ROWS = [
    (1, 0, 5, ["x", None, "x", "", None]),
    (1, 1, 6, ["y"] * 6),
    (2, 0, 5, ["x"] * 5),
]
register_case("cluster_digest", STORY_TABLES, "*", *DIGEST_ROWS)
register_case(
    "cluster_digest_pages",
    STORY_TABLES,
    "*",
    *((*row[:2], 1, *row[2:]) for row in DIGEST_ROWS),
)
register_case(
    "dedup_by_title",
    STORY_TABLES,
    "*",
    *[
        (1, 5, "y", 1, 1, 6),
        (1, 3, "", 0, 7, 1),
        (1, 2, "x", 0, 8, 3),
        (1, 4, None, 0, 10, 2),
    ],
    (2, 0, "x", 0, 1, 5),
)
register_case(
    "cross_search_stories", STORY_TABLES, "*", *((f"l{n}", "l0", 5) for n in range(5))
)
register_case(
    "story_keywords",
    STORY_TABLES,
    "*",
    *[(1, 0, 1, "aa", 3**-0.5), (1, 0, 2, "bb", 3**-0.5)],
    *[(1, 1, 1, "cc", 1.0), (2, 0, 1, "aa", 1.0)],
)
register_case(
    "story_briefing",
    STORY_TABLES,
    "spec_id briefing_pos seq cluster_id n_articles",
    *[(1, 1, 5, 1, 6), (1, 2, 0, 0, 5), (1, 3, 11, -1, 1), (2, 1, 0, 0, 5)],
)
register_case(
    "story_timeline",
    STORY_TABLES,
    "*",
    (1, 0, 5, 2, day(1), day(2), day(3), "B", None),
    (1, 1, 6, 0, None, None, None, None, None),
    (2, 0, 5, 3, day(7), day(7), day(7), "A", "x"),
)
register_case(
    "story_threads",
    STORY_TABLES,
    "*",
    (1, 0, 1, 0, 2),
    (1, 1, 1, 1, 1),
    (2, 0, 1, 0, 2),
)
register_case("syndication_pairs", STORY_TABLES, "*", ("A", "B", 2, 1.0))
register_case(
    "publisher_scoops",
    STORY_TABLES,
    "*",
    *[("A", 2, 1, 0, 0.5), ("B", 2, 2, 1, 0.0), ("C", 1, 1, 0, 0.0)],
)
register_case(
    "story_quality",
    STORY_TABLES,
    "*",
    *[(1, 0, 5, 1.0, 1.0, 0), (1, 1, 6, 1.0, 1.0, 0), (2, 0, 5, 1.0, None, 0)],
)

WORDS = {
    "noun": ["은행", "금리"],
    "particle": ["이", "가", "로", "으로"],
    "adverb": ["매우"],
}
INFLECTED_TEXT = " ".join(
    stem + particle
    for stem in ("가람", "은행금리", "매우", "은행장")
    for particle in ("이", "가", "으로")
)
register_case(
    "lexicon_gaps",
    {
        "noun_lexicon": [
            {"word": word, "word_class": word_class}
            for word_class in WORDS
            for word in WORDS[word_class]
        ],
        "articles": [
            *[article(0, snippet_raw=f"{INFLECTED_TEXT} 누리이 누리가 차이 차가 차로")]
            * 2,
            *(
                article(n, snippet_raw="가람 은행금리 매우 은행장 누리 차")
                for n in range(1, 4)
            ),
            article(
                4,
                snippet_raw="은행금리 매우 은행장 누리 차",
                crawled_at=hours_later(-1),
            ),
        ],
    },
    "*",
    ("은행장", 5, 3, hours_later(-1)),
)

register_case(
    "search_specs",
    CRAWL_TABLES,
    "spec_id include_terms exclude_terms start_date end_date",
    (1, ["R&D"], ["a b"], day(2), day(1)),
    *((spec_id, ["twice"], [], None, None) for spec_id in (4, 5)),
)
register_case(
    "press_directory", PRESS_TABLES, "press_name press_id", ("A", "009"), ("B", "002")
)

# Six reprints of one story, five of another, an undated noise point and an item without nouns.
FRAUD_ITEMS = [
    item(
        f"f{n}",
        press="AB"[n == 1],
        labels=["3일 전" if n else "8시간 전"],
        summary="횡령을 은행이",
    )
    for n in range(6)
]
RATE_ITEMS = [
    item(f"r{n}", labels=["A1면", "2024.01.05."], summary="금리 인상") for n in range(5)
]
OTHER_ITEMS = [
    item("stray", labels=["어제"], summary="날씨"),
    item("bare", summary="했다"),
]
REPORT_TABLES = {
    "directory_pages": PRESS_TABLES["directory_pages"],
    "result_pages": [
        *[result_page(1, listing(*RATE_ITEMS, *OTHER_ITEMS), page_offset=11)] * 2,
        result_page(2, listing(*FRAUD_ITEMS)),
    ],
    "noun_docs": [
        noun_doc(0, ["날씨"], link="stray", pub_date=day(9)),
        *(
            noun_doc(n, ["은행"], link=f"{n}", pub_date=day(n // 2 or None))
            for n in range(1, 6)
        ),
        noun_doc(6, [], link="bare"),
    ],
    "articles": [
        article(n, title=title)
        for n, title in enumerate(
            ["날씨", *["금리 인상", "은행이 횡령을"] * 4, "은행 횡령", "금리는 인상"]
        )
    ],
}


def numbered(*rows: tuple, start: int = 1) -> list[tuple]:
    return [(n, *row) for n, row in enumerate(rows, start)]


register_case(
    "news_report",
    REPORT_TABLES,
    "report_pos link cluster_id pub_date press_id",
    *numbered(
        *((f"r{n}", 1, "20240105", "999") for n in range(5)),
        ("f0", 0, "20240307", "009"),
        *((f"f{n}", 0, "20240304", "009") for n in range(2, 6)),
        ("f1", 0, "20240304", "002"),
        ("stray", -1, None, "999"),
    ),
)
register_case(
    "news_report_keywords",
    REPORT_TABLES,
    "term frequency sheet_pos term_rank cloud_weight",
    *[("은행", 6, 1, 2, 1.0), ("횡령", 6, 2, 1, 1.0), ("금리", 5, 3, 3, 5 / 6)],
    *[("인상", 5, 4, 4, 5 / 6), ("날씨", 1, 5, 5, 1 / 6)],
)
register_case(
    "cluster_report",
    REPORT_TABLES,
    "report_pos link cluster_id pub_date",
    *numbered(
        ("f0", 0, "20240308"),
        *((f"f{n}", 0, "20240305") for n in (2, 3, 4, 5, 1)),
        *((f"r{n}", -1, "20240105") for n in range(5)),
        ("stray", -1, None),
    ),
)
register_case(
    "article_report",
    REPORT_TABLES,
    "report_pos link page_offset pub_date",
    *numbered(
        *((f"f{n}", 1, "20240305" if n else "20240308") for n in range(6)),
        *((f"r{n}", 11, "20240105") for n in range(5)),
        *[("stray", 11, None), ("bare", 11, "20240305")],
    ),
)
register_case(
    "basic_listing",
    REPORT_TABLES,
    "row_idx link date_label contents",
    *numbered(
        *((f"f{n}", "3일 전" if n else "8시간 전", "횡령을 은행이") for n in range(6)),
        *((f"r{n}", "2024.01.05.", "금리 인상") for n in range(5)),
        *[("stray", "어제", "날씨"), ("bare", "3일 전", "했다")],
        start=0,
    ),
)
register_case(
    "analysed_report",
    REPORT_TABLES,
    "report_pos link cluster_id",
    *numbered(*((link, 0) for link in "45231"), ("stray", -1)),
)
register_case(
    "title_clusters",
    REPORT_TABLES,
    "seq cluster_id",
    *enumerate([-1, *[0, 1] * 4, 1, 0]),
)

HISTORY_TABLES = {
    "link_history": [
        {"keyword": "은행", "seq": n, "link": link, "title": title}
        for n, (link, title) in enumerate(
            [(None, None), ("a", "old"), ("b", "1st"), ("b", "2nd")]
        )
    ],
    "articles": [
        article(1, link="a", title="early"),
        *(
            article(n, link="a", title=f"late{n}", crawled_at=hours_later(1))
            for n in (2, 3)
        ),
        article(4, link="b", title="other", keyword="금리"),
        article(5),
    ],
    "monitor_pages": [
        poll(1, 0, item("a", "polled"), item("c", "1st"), item("c", "2nd"))
    ],
}
register_case(
    "upsert_history",
    HISTORY_TABLES,
    "keyword link title origin",
    *[("은행", "a", "late2", "new"), ("은행", "b", "1st", "stored")],
    *[("금리", "b", "other", "new"), ("은행", None, None, "new")],
)
register_case(
    "poll_update",
    HISTORY_TABLES,
    "link title added_by",
    ("a", "polled", "stored"),
    ("c", "1st", "batch"),
)
register_case(
    "archive_index",
    {
        "articles": [
            *[dated_article(1, 1, title="AaA")] * 2,
            dated_article(2, 31, snippet_raw="aa", stored_at=hours_later(1)),
            dated_article(3, 9, title="aa", stored_at=hours_later(2)),
            dated_article(4, None, title="😀", stored_at=hours_later(2)),
            dated_article(5, 32),
        ]
    },
    "*",
    *[
        (day(1), "aa", 3, 1),
        (day(1), "a ", 2, 1),
        (day(1), " a", 1, 0),
        (None, "😀 ", 1, 1),
    ],
)


@pytest.fixture(scope="module")
def outcomes(side_by_side, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")

    def run_job(job_name: str) -> list:
        tables, columns, _ = CASES[job_name]
        result_df = discover_jobs()[job_name](
            spark.newSession(), write_tables(base_dir / job_name, **tables)
        )
        return result_df.select(*columns.split()).collect()

    return side_by_side(run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(name, outcomes):
    assert_rows(outcomes[name].result(), CASES[name][2])
