"""Parse publication dates from the portal's relative and absolute Korean date labels.

Relative labels are resolved against the page's ``crawled_at``, so results do not depend on the
session time zone or on when the job runs. Unparseable labels return null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_sub,
    get,
    length,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    replace,
    size,
    to_date,
    trunc,
    when,
)

from newsloom.functions.text import WORD_CHARACTER, digits_only

DateRule = Callable[[Column, Column], Column]

# Substrings that identify each kind of relative label, in order of precedence.
RELATIVE_DATE_MARKERS = {
    "minutes": "분",
    "hours": "시간 전",
    "days": "일 전",
    "weeks": "주 전",
}

# Label kinds, ordered from most to least precise.
LABEL_KINDS = ("absolute", *RELATIVE_DATE_MARKERS)

# Identifies a print edition placement label, such as "A1면 1단".
PRINT_PAGE_MARKER = "면"

# Date patterns for legacy info lines: three numbers with any separators, falling back to the
# first word that starts with a digit.
ABSOLUTE_TOKEN = r"\d+.\d+.\d+."
RELATIVE_TOKEN = rf" (\d{WORD_CHARACTER}*)"

_MAX_AMOUNT_DIGITS = 4


def parse_compact_date(text: Column) -> Column:
    """Parse exactly eight digits as a ``yyyyMMdd`` date, returning null if invalid."""
    iso = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso.try_cast("date"))


def parse_typed_date(cell: Column | str) -> Column:
    """Parse a manually entered job sheet date, ignoring any separators."""
    return parse_compact_date(digits_only(cell))


def compact_date(date_col: Column | str) -> Column:
    """Format a date or timestamp as a ``yyyyMMdd`` string."""
    return replace(to_date(date_col).cast("string"), lit("-"))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def date_span(info_spans: Column | str) -> Column:
    """Return an item's date label: the second span if there are several, otherwise the first."""
    return get(info_spans, when(size(info_spans) > 1, 1).otherwise(0))


def pick_date_label(info_spans: Column | str) -> Column:
    """Return the `date_span` with dots removed, as the date rules expect."""
    return replace(date_span(info_spans), lit("."))


def drop_placement_labels(spans: Column | str) -> Column:
    """Remove print placement labels from an array, leaving the date labels."""
    return F.filter(spans, lambda span: ~span.contains(PRINT_PAGE_MARKER))


def _select_by_label_kind(label: Column, **values: Column) -> Column:
    result = values["absolute"]
    for kind, marker in reversed(RELATIVE_DATE_MARKERS.items()):
        result = when(label.contains(marker), values[kind]).otherwise(result)
    return result


def _parse_amount(label: Column) -> Column:
    digits = digits_only(label)
    return when(length(digits) <= _MAX_AMOUNT_DIGITS, digits.try_cast("int"))


def label_kind(label: Column) -> Column:
    """Classify a label as one of `LABEL_KINDS`."""
    return _select_by_label_kind(label, **{kind: lit(kind) for kind in LABEL_KINDS})


def pub_date_elapsed(label: Column, crawled_at: Column) -> Column:
    """Resolve a label by elapsed time (the default): "n units ago" means up to n + 1 units.

    For example, "7시간 전" (7 hours ago) crawled at 07:14 resolves to the previous day.
    Weeks count as exactly seven days.
    """
    n = _parse_amount(label)
    crawl_date = to_date(crawled_at)
    return _select_by_label_kind(
        label,
        minutes=to_date(crawled_at - make_dt_interval(mins=n + 1)),
        hours=to_date(crawled_at - make_dt_interval(hours=n + 1)),
        days=date_sub(crawl_date, n + 1),
        weeks=date_sub(crawl_date, n * 7),
        absolute=parse_compact_date(label),
    )


def pub_date_calendar(label: Column, crawled_at: Column) -> Column:
    """Resolve a label by calendar days; minute and hour labels map to the crawl date."""
    n = _parse_amount(label)
    crawl_date = to_date(crawled_at)
    return _select_by_label_kind(
        label,
        minutes=crawl_date,
        hours=crawl_date,
        days=date_sub(crawl_date, n),
        weeks=date_sub(crawl_date, n * 7),
        absolute=parse_compact_date(label),
    )


def item_pub_date(rule: DateRule = pub_date_elapsed) -> Column:
    """Derive an extracted item's publication date from ``info_spans`` and ``crawled_at``."""
    return rule(pick_date_label("info_spans"), col("crawled_at"))


def date_token(info_line: Column | str) -> Column:
    """Extract the date from an info line (publisher, print placement, date), or null if absent."""
    absolute = regexp_extract(info_line, f"(?Ud){ABSOLUTE_TOKEN}", 0)
    relative = regexp_extract(info_line, f"(?U){RELATIVE_TOKEN}", 1)
    return coalesce(nullif(absolute, lit("")), nullif(relative, lit("")))
