"""Tests for HTML parsing and extraction. The markup is synthetic and often deliberately malformed."""

from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.operators import extraction, report
from newsloom.operators.markup import VOID_TAGS, Page, Selector
from newsloom.sources.schemas import SCHEMAS
from tests.support.builders import item, listing, result_page
from tests.support.tables import assert_rows, get_physical_plan

FIELDS = ["item_pos", "info_spans", "press_raw", "title", "link", "snippet_raw"]

FRAGMENTS = [
    *(
        "<ul class='x y'>",
        '<LI CLASS="x">',
        "<li>",
        "<b class=x>",
        '<a title="1>0" class="y\tx">',
    ),
    *(
        "</ul>",
        "</li>",
        "</LI >",
        "</b>",
        "</a>",
        "</p>",
        "<br>",
        "<img class=x src=a/>",
        "<b/>",
    ),
    *(
        "<!-- <li class=x> -->",
        "<script>'<b class=x>'</script>",
        "<style>b>a{}</style>",
    ),
    *("<!doctype html>", "text", " 1 < 2 ", "&amp;lt;", "&middot;", "&#39;", "은행\n"),
]


class ReferenceHtmlParser(HTMLParser):
    """Collect a page's elements using the standard library's HTML parser."""

    def __init__(self, html: str):
        super().__init__()
        self.elements, self.open = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        parent_classes = self.open[-1][1] if self.open else set()
        element = (
            tag,
            set(dict(attributes).get("class", "").split()),
            parent_classes,
            [],
        )
        if tag not in ("script", "style"):
            self.elements.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [depth for depth, element in enumerate(self.open) if element[0] == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open and self.open[-1][0] not in ("script", "style"):
            for element in self.open:
                element[3].append(data)


def describe_elements(page: Page) -> list[tuple]:
    return [
        (e.tag, e.classes, e.parent.classes, page.text(e))
        for e in page.select(Selector())
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_parser_matches_stdlib_parser(html):
    expected = [
        (*element, "".join(text))
        for *element, text in ReferenceHtmlParser(html).elements
    ]
    assert describe_elements(Page(html)) == expected


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_serialized_markup_round_trips(html):
    page = Page(f"<div>{html}")
    assert describe_elements(
        Page(page.markup(page.select(Selector("div"))[0]))
    ) == describe_elements(page)


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *"<>/='\"&#;! -a"]), max_size=30).map("".join)
)
def test_malformed_html_does_not_raise(html):
    page = Page(html + "&#" + "9" * 5000)
    for element in page.select(Selector()):
        assert page.markup(element).startswith(f"<{element.tag}")


def test_decodes_only_complete_entities_in_urls():
    (anchor,) = Page('<a href="?a=1&amp;b=2&copy=3&section=4&#38;c">').select(
        Selector("a")
    )
    assert anchor.get("href") == "?a=1&b=2&copy=3&section=4&c"


def make_pages_df(spark, *html_pages):
    rows = [result_page(fetch_id, html) for fetch_id, html in enumerate(html_pages)]
    return spark.createDataFrame(rows + rows[:1], SCHEMAS["result_pages"])


def test_items_are_direct_children_and_missing_fields_are_null(spark):
    html = """
        <aside><li><a class="news_tit" href="/ad">ad</a></li></aside>
        <ul class="list_news">
          <li><a class="info press">가람일보<i>언론사 선정</i></a><span class="info">3일 전</span>
            <a class="news_tit" href="/1?x=1&amp;y=2"><mark>은행</mark> 횡령</a>
            <div class="news_dsc">&lt;속보&gt; R&amp;amp;D</div>
            <ul><li><a class="news_tit">related</a></li></ul></li>
          <li><a class="sub_news_tit">look-alike</a></li>
          <li><a class="news_tit">cut short<span class="inf"""
    articles_df = extraction.extract_articles(
        make_pages_df(spark, html, None, "", listing())
    )
    expected = [
        (
            0,
            ["3일 전"],
            "가람일보언론사 선정",
            "은행 횡령",
            "/1?x=1&y=2",
            "<속보> R&amp;D",
        ),
        (1, [], None, None, None, None),
        (2, [], None, "cut short", None, None),
    ]
    assert_rows(articles_df.select(*FIELDS), expected)


def test_extracts_articles_with_custom_selectors(spark):
    selectors = extraction.Selectors(
        item=Selector("p", parent_class="hits"), title=Selector("a")
    )
    pages_df = make_pages_df(
        spark, '<nav class="hits"><p><a href="/x">X</a></p></nav>', listing(item())
    )
    articles_df = extraction.extract_articles(pages_df, selectors=selectors)
    assert_rows(articles_df.select("title", "link"), [("X", "/x")])


def test_pages_are_parsed_once_and_before_any_shuffle(spark):
    plan = get_physical_plan(
        extraction.extract_articles(make_pages_df(spark, listing(item())))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan[plan.index("ArrowEvalPython") :]


def test_listing_preserves_html_entities_and_separates_misaligned_pages(spark):
    aligned_html = listing(item(labels=["A1면 1단", "3일 전"], summary='<속보> "R&D"'))
    field_lists_df = extraction.extract_field_lists(
        make_pages_df(spark, aligned_html, listing(item(summary=None)))
    )
    listing_df = report.zip_fields(field_lists_df).select("date_label", "contents")
    assert_rows(listing_df, [("3일 전", '&lt;속보&gt; "R&amp;D"')])
    assert_rows(report.find_misaligned_pages(field_lists_df), [(1, 1, 1, 1, 1, 1, 0)])
