"""Helpers for search URLs and query parameters."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    url_decode,
    url_encode,
)

from newsloom.functions.text import strip


def query_string(include_terms: Column | str, exclude_terms: Column | str) -> Column:
    """Build a portal search query with a leading space, such as ``" +은행 +횡령 -광고"``."""
    required = transform(include_terms, lambda term: concat(lit(" +"), term))
    excluded = transform(exclude_terms, lambda term: concat(lit(" -"), term))
    return array_join(concat(required, excluded), "")


def with_query(base_url: str, parameters: dict[str, Column]) -> Column:
    """Append form-encoded query parameters to ``base_url``. Null values become empty strings."""
    pairs = [
        concat_ws("", lit(f"{name}="), url_encode(value.cast("string")))
        for name, value in parameters.items()
    ]
    separator = "&" if "?" in base_url else "?"
    return concat(lit(base_url + separator), concat_ws("&", *pairs))


def canonical_link(link: Column | str) -> Column:
    """Normalize a URL so that its variants map to the same key.

    The key ignores surrounding whitespace, case, the scheme, a leading ``www.``, the fragment,
    ``utm_`` tracking parameters and a trailing slash.
    """
    normalized = regexp_replace(
        lower(strip(link)), r"(?s)#.*|\A(?:https?://)?(?:www\.)?", ""
    )
    without_utm = regexp_replace(normalized, r"(?<=[?&])utm_[^&]*&?", "")
    return regexp_replace(without_utm, r"/?[?&]?\z", "")


def url_param(url: Column | str, name: str) -> Column:
    """Extract and decode the first non-empty value of a query parameter, or null if absent.

    Unlike ``parse_url``, this accepts malformed URLs. Invalid percent escapes are left unchanged.
    """
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    value = regexp_extract(query, rf"(?:\A|&){re.escape(name)}=([^&]+)", 1)
    escaped = regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")
    return nullif(url_decode(escaped), lit(""))
