"""Column expressions for run ids and report names."""

from pyspark.sql import Column
from pyspark.sql.functions import day, format_string, hour, minute, month, second, year

# File name formats for search reports and the basic listing, whose timestamp is not zero-padded.
REPORT_NAME = "RESULT_%s_%s"
LISTING_NAME = "%d-%d-%d  %d시 %d분 %d초 merging"


def _timestamp_fields(run_ts: Column | str) -> list[Column]:
    return [extract(run_ts) for extract in (year, month, day, hour, minute, second)]


def run_id(run_ts: Column | str) -> Column:
    """Format a run's start time as ``yyyyMMdd_HHmmss``, regardless of the session time zone."""
    return format_string("%04d%02d%02d_%02d%02d%02d", *_timestamp_fields(run_ts))


def report_name(run_ts: Column | str, keyword: Column | str) -> Column:
    """Build a search report's name. Names can collide, so they are never used as keys."""
    return format_string(REPORT_NAME, run_id(run_ts), keyword)


def listing_name(run_ts: Column | str) -> Column:
    """Build the name of a run's basic listing."""
    return format_string(LISTING_NAME, *_timestamp_fields(run_ts))
