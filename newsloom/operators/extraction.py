"""Extract rows from archived HTML. These operators support both batch and streaming DataFrames.

Pages are parsed in the scan stage and their HTML is dropped immediately. Deduplication runs
afterwards, so only the extracted fields are shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    make_valid_utf8,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from newsloom.functions.dates import drop_placement_labels
from newsloom.operators.groups import deduplicate
from newsloom.operators.markup import Page, Selector, filter_descendants


class Selectors(NamedTuple):
    """Selectors for each field of a result page. The defaults match the portal's markup."""

    result_list: Selector = Selector(classes=("list_news",))
    item: Selector = Selector("li", parent_class="list_news")
    info: Selector = Selector("span", ("info",))
    press: Selector = Selector(classes=("info", "press"))
    title: Selector = Selector(classes=("news_tit",))
    summary: Selector = Selector(classes=("news_dsc",))
    listed_press: Selector = Selector(classes=("press",), parent_class="info_group")
    listed_info: Selector = Selector("span", ("info",), parent_class="info_group")


PORTAL = Selectors()

# The exact class attribute of a publisher's entry on the directory page.
DIRECTORY_ENTRY_CLASS = "list_press nclicks('rig.renws2pname')"

ITEMS_SCHEMA = """ARRAY<STRUCT<
    info_spans: ARRAY<STRING>, press_raw: STRING, title: STRING, link: STRING,
    snippet_raw: STRING>>"""
_FIELD_LISTS_SCHEMA = """STRUCT<
    title: ARRAY<STRING>, link: ARRAY<STRING>, source: ARRAY<STRING>, labels: ARRAY<STRING>,
    markup: ARRAY<STRING>>"""
_ANCHORS_SCHEMA = "ARRAY<STRUCT<text: STRING, href: STRING>>"

_PAGES_PER_SLICE = 64


def parse_in_slices(
    pages: pa.Array, parser: Callable[[Page], object], dtype: pa.DataType
) -> pa.Array:
    """Apply ``parser`` to a batch of pages in slices to limit the Python objects held in memory."""
    slices = (
        pages[i : i + _PAGES_PER_SLICE]
        for i in range(0, len(pages) or 1, _PAGES_PER_SLICE)
    )
    results = pa.concat_arrays(
        [
            pa.array([parser(Page(page.as_py() or "")) for page in chunk], dtype)
            for chunk in slices
        ]
    )
    pa.default_memory_pool().release_unused()
    return results


def _apply_page_parser(
    html: Column | str, parser: Callable[[Page], object], result_type: str
) -> Column:
    """Apply ``parser`` to an HTML column in Arrow batches, treating null as an empty page."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def read_pages(pages: pa.Array) -> pa.Array:
        return parse_in_slices(pages, parser, arrow_type)

    return read_pages(make_valid_utf8(html))


def page_items(html: Column | str, selectors: Selectors = PORTAL) -> Column:
    """Extract a page's listed articles as an array of structs. Missing fields are null."""

    def parse_items(page: Page) -> list[tuple]:
        fields = (selectors.info, selectors.press, selectors.title, selectors.summary)
        field_matches = [page.select(field) for field in fields]
        items = []
        for item in page.select(selectors.item):
            spans, press, title, summary = (
                filter_descendants(nodes, item) for nodes in field_matches
            )
            items.append(
                (
                    [page.text(span) for span in spans],
                    page.text(press[0]) if press else None,
                    page.text(title[0]) if title else None,
                    title[0].get("href") if title else None,
                    page.text(summary[0]) if summary else None,
                )
            )
        return items

    return _apply_page_parser(html, parse_items, ITEMS_SCHEMA)


def has_result_list(html: Column | str, selectors: Selectors = PORTAL) -> Column:
    """Check whether the page contains a result list, even an empty one."""
    return _apply_page_parser(
        html, lambda page: bool(page.select(selectors.result_list)), "BOOLEAN"
    )


def anchors_of_class(html: Column | str, class_attribute: str) -> Column:
    """Extract the text and href of elements whose class is exactly ``class_attribute``."""
    selector = Selector(classes=tuple(class_attribute.split()))

    def parse_anchors(page: Page) -> list[tuple]:
        matches = page.select(selector)
        return [
            (page.text(a), a.get("href"))
            for a in matches
            if a.get("class") == class_attribute
        ]

    return _apply_page_parser(html, parse_anchors, _ANCHORS_SCHEMA)


def parse_pages(
    pages: DataFrame, page_key: str, selectors: Selectors = PORTAL
) -> DataFrame:
    """Parse pages and deduplicate them by ``page_key``.

    Replaces ``html`` with the parsed ``items`` and a ``lost`` flag that is true for null HTML.
    """
    columns = {"items": page_items("html", selectors), "lost": col("html").isNull()}
    return deduplicate(pages.withColumns(columns).drop("html"), [page_key])


def explode_items(parsed_pages: DataFrame) -> DataFrame:
    """Explode ``items`` into rows with the page columns, 0-based ``item_pos`` and item fields."""
    items = parsed_pages.select("*", posexplode("items").alias("item_pos", "item"))
    return items.select("*", "item.*").drop("items", "lost", "item")


def extract_articles(
    pages: DataFrame, page_key: str = "fetch_id", selectors: Selectors = PORTAL
) -> DataFrame:
    """Return one raw row per listed article, deduplicating pages by ``page_key``."""
    return explode_items(parse_pages(pages, page_key, selectors))


def extract_articles_without_dedup(
    pages: DataFrame, selectors: Selectors = PORTAL
) -> DataFrame:
    """Like `extract_articles`, but skips the shuffle for callers that tolerate duplicate pages."""
    items = posexplode(page_items("html", selectors)).alias("item_pos", "item")
    return pages.select("*", items).select("*", "item.*").drop("html", "item")


def with_field_lists(pages: DataFrame, selectors: Selectors = PORTAL) -> DataFrame:
    """Add five array columns extracted from the whole page, ignoring item boundaries.

    The columns are ``title``, ``link``, ``source``, ``date_label`` and the summaries' ``markup``.
    """

    def parse_fields(page: Page) -> tuple:
        titles = page.select(selectors.title)
        return (
            [page.text(title) for title in titles],
            [title.get("href") for title in titles],
            [page.text(press) for press in page.select(selectors.listed_press)],
            [page.text(label) for label in page.select(selectors.listed_info)],
            [page.markup(summary) for summary in page.select(selectors.summary)],
        )

    # Use a generator to parse once; filter pushdown on a plain column would re-evaluate the UDF.
    parsed = pages.select(
        "*",
        inline(array(_apply_page_parser("html", parse_fields, _FIELD_LISTS_SCHEMA))),
    )
    return parsed.withColumn("date_label", drop_placement_labels("labels")).drop(
        "labels"
    )


def extract_field_lists(pages: DataFrame, selectors: Selectors = PORTAL) -> DataFrame:
    """Return one row per fetch, replacing ``html`` with the columns from `with_field_lists`."""
    return deduplicate(with_field_lists(pages, selectors).drop("html"), ["fetch_id"])
