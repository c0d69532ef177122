"""Native column expressions on texts and on lists of spans."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Spans count from 0 and leave out their end.
SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT>>"


def text_or_empty() -> Column:
    """The ``text`` column, empty where it is null."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """`whole_text` as UTF-8."""
    return text_or_empty().cast("binary")


def valid_text() -> Column:
    """`whole_text` with U+FFFD in place of any bytes that are not UTF-8."""
    return make_valid_utf8(text_or_empty())


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(name: str) -> Column:
    """A column of spans, with an empty list where it is null."""
    return coalesce(col(name), array().cast(SPANS_SCHEMA))


def merge_spans(spans: Column) -> Column:
    """The maximal spans, in order, that the given ones cover. Spans that touch are joined."""

    def merge(starts: Column, ends: Column) -> Column:
        def gap_before(i: Column) -> Column:
            return coalesce(get(starts, i) > get(ends, i - 1), lit(True))

        opening = F.filter(starts, lambda _, i: gap_before(i))
        closing = F.filter(ends, lambda _, i: gap_before(i + 1))
        return zip_with(opening, closing, span)

    apart = struct(*(sort_array(spans[side]).alias(side) for side in ("start", "end")))
    return let(apart, lambda sides: merge(sides["start"], sides["end"]))


def total_span_length(spans: Column) -> Column:
    """The total length of spans that do not overlap."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]
    )
