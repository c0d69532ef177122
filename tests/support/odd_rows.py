"""Synthetic edge-case rows for every table: nulls, duplicates, ties and special characters."""

from datetime import date, datetime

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

EDGE_CASE_BASE_ID = 9_000_000_000

# 02:30 on this date falls in the DST gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 999999)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    'say "a", \\ b\\',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r\n",
    " padded　",
    "😀 𝐀은행이 은행이😀",
    "한 한",
    "#007",
    "null",
    "a<b\rc>d <e\nf> <>x> 1 < 2",
    '<dl>x</a> </div> </dd> <dd> 본문은 <ul class="relation_lst"><li>y</dd> <b>끝</b> ',
    "은행에서 학교으로 했다 가는 A은 조사했다 돈 12명이 a_b",
]

EDGE_CASE_LABELS = [
    None,
    [],
    [None],
    ["A1면 1단", None, "3일 전"],
    ["A1면 1단"],
    ["분"],
    ["일 전"],
    ["434분 전"],
    ["433분 전"],
    ["9999주 전"],
    ["00001일 전"],
    ["1일 전 2시간 전"],
    ["٣일 전"],
    ["2024.02.30."],
    ["2024.3.5."],
    ["0000.01.01."],
    ["1582.10.10."],
    ["20240229\n"],
    ["2024.02.29."],
]


def _make_job_options() -> list[dict]:
    option_values = [
        (None, None, 150, 1),
        ("2024/03/01", "2024.03.08 *~", 1, 2),
        ("2024.03.09", "2024.03.01", 2, None),
        ("", "2024.13.01", -1, 7),
        ("20240101", None, None, 0),
    ]
    columns = ("start_date", "end_date", "max_pages", "sort_mode")
    rows = [dict(zip(columns, values)) for values in option_values]
    return [
        {"job_id": EDGE_CASE_BASE_ID + n, "run_ts": DST_GAP_TIMESTAMP, **row}
        for n, row in enumerate(rows)
    ]


def _make_keyword_rows() -> list[dict]:
    rows = [
        (0, "은행", None, None, None),
        (0, "", "😀", None, None),
        (0, "돈", "돈", None, "LINE\nFEED"),
        (0, "은행", None, "", None),
        (0, None, "은행", None, None),
        (0, "ignored", None, None, None),
        (1, "", None, None, None),
        (1, 'SAY "A", \\ B', None, None, None),
        (2, "은행", None, None, None),
        (3, None, None, None, None),
        (77, "orphan", None, None, None),
    ]
    columns = ("keyword", "include2", "exclude1", "exclude2")
    return [
        {
            "spec_id": EDGE_CASE_BASE_ID + n,
            "job_id": EDGE_CASE_BASE_ID + job_offset,
            "row_no": n,
            **dict(zip(columns, terms)),
        }
        for n, (job_offset, *terms) in enumerate(rows)
    ]


def _make_articles() -> list[dict]:
    text_rows = [
        article(
            -n,
            spec_id=EDGE_CASE_BASE_ID,
            info_spans=["5분 전"],
            press_raw=text,
            title=text,
            link=text,
            snippet_raw=text,
        )
        for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    press_names = [
        "가람일보",
        "가람일보 언론사 선정",
        "언론사 선정가람일보언론사 선정",
        "언론사 선정",
    ]
    common_fields = {"link": "a", "title": "은행"}
    label_rows = [
        article(
            n,
            spec_id=EDGE_CASE_BASE_ID + 1,
            info_spans=spans,
            press_raw=press_names[n % 4],
            **common_fields,
        )
        for n, spans in enumerate(EDGE_CASE_LABELS)
    ]
    dst_gap_rows = [
        article(
            1,
            spec_id=-EDGE_CASE_BASE_ID,
            keyword="",
            crawled_at=DST_GAP_TIMESTAMP,
            info_spans=["1시간 전"],
        )
    ]
    return text_rows + text_rows[:3] + label_rows + dst_gap_rows


def _make_noun_docs() -> list[dict]:
    noun_lists = [
        None,
        [],
        [None],
        [""],
        ["돈"],
        ["A.b", "a.B", "spec_id", "`"],
        EDGE_CASE_TEXTS,
    ]
    noun_lists += [["은행", None, "횡령", "", "은행", "은행"]] * 7 + [
        ["Rate, HIKE", "x", "은행"]
    ] * 6
    rows = [
        noun_doc(
            n - 5,
            nouns,
            spec_id=EDGE_CASE_BASE_ID,
            crawled_at=hours_later(n % 3),
            pub_date=(None, date(2024, 3, 3), date(2024, 3, 4))[n % 3],
            press_name=(None, "", "가람일보", "가람일보 ")[n % 4],
            title=EDGE_CASE_TEXTS[n % 3],
            link=(None, "", f"odd{n}", f"odd{n}", "same")[n % 5],
        )
        for n, nouns in enumerate(noun_lists)
    ]
    return (
        rows + rows[5:9] + [noun_doc(0, None, spec_id=-EDGE_CASE_BASE_ID, keyword="")]
    )


def _make_result_pages() -> list[dict]:
    special_text_html = listing(
        *(
            item(str(n), text, text, summary=text)
            for n, text in enumerate(EDGE_CASE_TEXTS[1:])
        )
    )
    missing_fields_html = listing(
        item(None), item(title=None), item(press=None, labels=()), item(summary=None)
    )
    duplicates_html = listing(
        *(item(labels=("A1면 1단", f"{n % 3}일 전")) for n in range(7))
    )
    pages = [
        None,
        "",
        "<p>blocked</p>",
        listing(),
        special_text_html,
        missing_fields_html,
        duplicates_html,
        duplicates_html[:-36],
    ]
    offsets = [1, 11, 21, 31, 1, -9, 41, 42]
    rows = [
        result_page(
            EDGE_CASE_BASE_ID + n,
            html,
            spec_id=EDGE_CASE_BASE_ID,
            page_offset=offset,
            stored_at=hours_later(n / 4),
        )
        for n, (html, offset) in enumerate(zip(pages, offsets))
    ]
    return rows + rows[4:7]


def _make_polls() -> list[dict]:
    rows = [
        poll(EDGE_CASE_BASE_ID + 1, -1, html=None),
        poll(
            EDGE_CASE_BASE_ID + 2,
            0,
            item("a", "one"),
            item("a", "twice"),
            item(None),
            item(""),
        ),
        poll(EDGE_CASE_BASE_ID + 3, 0, item("a", "two"), item("kept", "same")),
        poll(EDGE_CASE_BASE_ID + 4, 12, item("b"), item("a", "one")),
        poll(EDGE_CASE_BASE_ID + 5, 24.001, item("a", "one", press=None, labels=())),
        poll(EDGE_CASE_BASE_ID + 6, 25, item("c")),
        poll(EDGE_CASE_BASE_ID + 7, 25, item("a"), keyword=" 은행"),
    ]
    return rows + rows[2:4]


def _make_history() -> list[dict]:
    unchanged_row = {
        "title": "same",
        "press_name": "가람일보",
        "pub_date": date(2024, 3, 5),
        "link": "kept",
    }
    rows = [
        {},
        {"link": "a"},
        {"link": "a", "title": "later"},
        {"title": "no link"},
        unchanged_row,
    ]
    keywords = ["은행", "", "007", "a/b%c=d", "IBM", "ibm"]
    numbered_rows = [
        {"seq": EDGE_CASE_BASE_ID + n, **row} for n, row in enumerate(rows)
    ]
    return [
        {"keyword": keyword, **row} for keyword in keywords for row in numbered_rows
    ]


def _make_directory_pages() -> list[dict]:
    first_html = directory_page(
        (" 가람일보&nbsp;", "officeId=031"), ("", "officeId=0%37"), ("x", "id=1")
    )
    second_html = directory_page(
        ("가람일보", "officeId=1"), ("가람일보", "officeId=&amp;officeId=032#a")
    )
    snapshots = [first_html, second_html, None]
    return [
        {"copy_id": EDGE_CASE_BASE_ID + n, "fetched_at": BASE_TIMESTAMP, "html": html}
        for n, html in enumerate(snapshots)
    ]


EDGE_CASE_ROWS = {
    "job_options": _make_job_options(),
    "keyword_rows": _make_keyword_rows(),
    "articles": _make_articles(),
    "noun_docs": _make_noun_docs(),
    "result_pages": _make_result_pages(),
    "monitor_pages": _make_polls(),
    "link_history": _make_history(),
    "directory_pages": _make_directory_pages(),
    "monitor_settings": [
        {
            "monitor_id": EDGE_CASE_BASE_ID,
            "keywords": "007,a/b%c=d, 은행,007,",
            "sort_mode": "1 &",
        },
        {"monitor_id": EDGE_CASE_BASE_ID + 1},
    ],
    "noun_lexicon": [
        {"word": word, "word_class": word_class}
        for word, word_class in [
            ("", "noun"),
            ("은행", "noun"),
            ("a", "noun"),
            ("학교", None),
        ]
    ],
}
