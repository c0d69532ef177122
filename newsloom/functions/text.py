"""String helpers and cleanup of publisher names and snippets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"
HANGUL_SYLLABLE = "[가-힣]"

# The "publisher's pick" badge that the portal appends to some publisher names.
PRESS_BADGE = "언론사 선정"

# Leftover markup in snippets, in removal order: the item's header block, the related articles
# block, and any remaining tags.
SNIPPET_MARKUP_PATTERNS = (
    "<dl>.*?</a> </div> </dd> <dd>",
    '<ul class="relation_lst">.*?</dd>',
    "<.+?>",
)


def is_filled(text: Column | str) -> Column:
    """Return whether ``text`` is neither null nor empty."""
    column = col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def digits_only(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def clean_press_name(press_raw: Column | str, trim: bool = False) -> Column:
    """Remove all badges from a publisher name, stripping whitespace only if ``trim`` is set."""
    name = replace(press_raw, lit(PRESS_BADGE))
    return strip(name) if trim else name


def clean_snippet(snippet_raw: Column | str) -> Column:
    """Remove leftover markup and surrounding whitespace from a snippet.

    Patterns do not match across line feeds, entities are not decoded, and plain text in angle
    brackets is removed along with the tags. Every pattern begins and ends with a bracket, so
    stripping once at the end is equivalent to stripping after each replacement.
    """
    raw = col(snippet_raw) if isinstance(snippet_raw, str) else snippet_raw
    cleaned = raw
    for pattern in SNIPPET_MARKUP_PATTERNS:
        cleaned = regexp_replace(cleaned, f"(?d){pattern}", "")
    return strip(when(raw.contains("<"), cleaned).otherwise(raw))


def occurrences(text: Column, term: Column) -> Column:
    """Count non-overlapping occurrences of ``term`` in ``text``; return 0 for an empty term."""
    removed_bytes = octet_length(text) - octet_length(replace(text, term))
    return removed_bytes / greatest(octet_length(term), lit(1))
