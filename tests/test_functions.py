"""Unit tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from newsloom.functions import dates, naming, terms, text, urls
from tests.support.builders import BASE_TIMESTAMP
from tests.support.tables import get_physical_plan


@pytest.fixture
def check(spark):
    """Assert that a function maps each value to its expected result without a Python UDF."""

    def assert_cases(function, cases: list[tuple], value_type: str = "STRING") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {value_type}"
        )
        result_df = input_df.select("value", function(col("value")))
        assert [tuple(row) for row in result_df.collect()] == cases
        assert "EvalPython" not in get_physical_plan(result_df)

    return assert_cases


LABEL_DATES = [
    (["5분 전"], date(2024, 3, 8), date(2024, 3, 8)),
    (["434분 전"], date(2024, 3, 8), date(2024, 3, 7)),
    (["몇 분 전"], date(2024, 3, 8), None),
    (["6시간 전"], date(2024, 3, 8), date(2024, 3, 8)),
    (["7시간 전"], date(2024, 3, 8), date(2024, 3, 7)),
    (["A1면 1단", "3일 전"], date(2024, 3, 5), date(2024, 3, 4)),
    (["7일 전"], date(2024, 3, 1), date(2024, 2, 29)),
    (["2주 전"], date(2024, 2, 23), date(2024, 2, 23)),
    (["2018.11.05."], date(2018, 11, 5), date(2018, 11, 5)),
    *(
        ([label], None, None)
        for label in ("어제", "2024.02.30.", "2024.3.5.", "99999일 전", None)
    ),
    ([], None, None),
    (None, None, None),
]


@pytest.mark.parametrize(
    "rule, at", [(dates.pub_date_calendar, 1), (dates.pub_date_elapsed, 2)]
)
def test_date_rules(check, rule, at):
    crawled_at = lit(BASE_TIMESTAMP.isoformat()).cast("timestamp_ntz")
    cases = [(case[0], case[at]) for case in LABEL_DATES]
    check(
        lambda spans: rule(dates.pick_date_label(spans), crawled_at),
        cases,
        "ARRAY<STRING>",
    )


def test_parse_typed_date_requires_exactly_eight_digits(check):
    day = date(2024, 3, 1)
    cases = [
        ("2024/03/01", day),
        ("20240301", day),
        ("2024.3.1", None),
        ("0000.01.01", None),
    ]
    check(dates.parse_typed_date, cases)


def test_date_token(check):
    cases = [
        ("신문  10면1단  2018.11.05.", "2018.11.05."),
        ("신문  1시간 전", "1시간"),
        ("뉴스24  어제", None),
        ("1\n2.3.", None),
        (None, None),
    ]
    check(dates.date_token, cases)


def test_placement_labels_are_dropped(check):
    check(
        dates.drop_placement_labels,
        [(["A1면 1단", "3일 전"], ["3일 전"])],
        "ARRAY<STRING>",
    )


def test_press_badge_is_removed_and_trimming_is_optional(check):
    check(text.clean_press_name, [("가람일보 언론사 선정", "가람일보 "), (None, None)])
    check(
        lambda name: text.clean_press_name(name, trim=True),
        [("가람일보 언론사 선정", "가람일보")],
    )


def test_clean_snippet_strips_markup_without_matching_across_newlines(check):
    cases = [
        ("a<b\rc>d", "ad"),
        ("a<b\nc>d", "a<b\nc>d"),
        (" <속보> R&amp;D  자금\n", "R&amp;D  자금"),
        (
            '<dl>x</a> </div> </dd> <dd>본문<ul class="relation_lst"><li>관련</dd>',
            "본문",
        ),
        ("<>", "<>"),
        (None, None),
    ]
    check(text.clean_snippet, cases)


def test_url_param(check):
    cases = [
        ("/list?officeId=032&officeId=9", "032"),
        ("/list?officeId=&subofficeId=7&officeId=%30%31#top", "01"),
        ("not a url?officeId=5%", "5%"),
        ("/list#?officeId=1", None),
        (None, None),
    ]
    check(lambda url: urls.url_param(url, "officeId"), cases)


def test_canonical_link_normalizes_url_variants(check):
    variants = [
        " HTTPS://www.A.example/x/ ",
        "http://a.example/x#1",
        "a.example/x?utm_a=1&utm_b",
    ]
    cases = [(link, "a.example/x") for link in variants]
    check(
        urls.canonical_link, [*cases, ("a.example/x?utm_a=1&no=2", "a.example/x?no=2")]
    )


def test_builds_query_string_and_url(check):
    cases = [(["은행", "횡령"], " +은행 +횡령 -광고")]
    check(
        lambda include: urls.query_string(include, lit(["광고"])),
        cases,
        "ARRAY<STRING>",
    )
    cases = [("R&D +*~", "/s?v=1&q=R%26D+%2B*%7E"), (None, "/s?v=1&q=")]
    check(lambda query: urls.with_query("/s?v=1", {"q": query}), cases)


def test_names_ignore_the_session_time_zone(check):
    dst_gap_ts = datetime(2024, 3, 10, 2, 5, 9)
    cases = [(dst_gap_ts, "RESULT_20240310_020509_은행 100%")]
    check(lambda ts: naming.report_name(ts, lit("은행 100%")), cases, "TIMESTAMP_NTZ")
    check(
        naming.listing_name,
        [(dst_gap_ts, "2024-3-10  2시 5분 9초 merging")],
        "TIMESTAMP_NTZ",
    )


def test_rule_nouns(check):
    cases = [
        ("은행에서 직원이 돈을 횡령했다.", ["은행", "직원", "돈을"]),
        ("서울으로 집으로 했다 이", ["서울", "집으", "이"]),
        ("IBM은 3명이 조사했다a 😀은행이😀", ["IBM은", "3명이", "조사했다a", "은행"]),
        ("...", []),
        (None, []),
    ]
    check(terms.rule_nouns, cases)
    check(
        lambda t: terms.rule_nouns(t, ["만"], []),
        [("은행만 은행이 했다", ["은행", "은행이", "했다"])],
    )
    with pytest.raises(ValueError):
        terms.rule_nouns("value", particles=["s|"])


def test_short_tokens_are_dropped_before_building_ngrams(check):
    cases = [(["은행", "돈", None, "R&DX"], ["은행", "dx", "은행 dx"]), ([], [])]
    check(
        lambda nouns: terms.word_ngrams(terms.tfidf_tokens(nouns)),
        cases,
        "ARRAY<STRING>",
    )
