"""Data quality checks for crawled pages and articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    greatest,
    lit,
    make_dt_interval,
    size,
    struct,
    to_date,
)

from newsloom.functions.checks import failed_checks
from newsloom.functions.dates import (
    LABEL_KINDS,
    item_pub_date,
    label_kind,
    pick_date_label,
    pub_date_elapsed,
)
from newsloom.functions.text import is_filled

# Required article fields, keyed by the problem reported when the field is null.
REQUIRED_FIELDS = {
    "no_press": "press_raw",
    "no_title": "title",
    "no_link": "link",
    "no_summary": "snippet_raw",
}

LATE_AFTER_HOURS = 1


def with_problems(articles: DataFrame) -> DataFrame:
    """Add ``problems``: every missing field, then an unparseable date. Empty text is not missing."""
    null_checks = {
        problem: col(field).isNull() for problem, field in REQUIRED_FIELDS.items()
    }
    problems = failed_checks(**null_checks, bad_date=item_pub_date().isNull())
    return articles.withColumn("problems", problems)


def crawl_health(parsed_pages: DataFrame) -> DataFrame:
    """Count lost, empty and late pages, and incomplete and undated items, per crawl day."""
    crawled_at = col("crawled_at")
    is_lost = col("lost")

    def is_incomplete(item: Column) -> Column:
        return greatest(*(item[field].isNull() for field in REQUIRED_FIELDS.values()))

    def is_undated(item: Column) -> Column:
        return pub_date_elapsed(
            pick_date_label(item["info_spans"]), crawled_at
        ).isNull()

    deadline = crawled_at + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    return parsed_pages.groupBy(to_date(crawled_at).alias("crawl_day")).agg(
        count("*").alias("n_pages"),
        count_if(is_lost).alias("n_lost"),
        count_if(~is_lost & (size("items") == 0)).alias("n_itemless"),
        count_if(col("stored_at") > deadline).alias("n_late"),
        F.sum(size("items")).alias("n_items"),
        F.sum(size(F.filter("items", is_incomplete))).alias("n_incomplete"),
        F.sum(size(F.filter("items", is_undated))).alias("n_undated"),
    )


def reconcile_pub_dates(articles: DataFrame) -> DataFrame:
    """Return each link's date from its most precise label, with the range of all observed dates."""
    observations = articles.withColumns(
        {
            "pub_date": item_pub_date(),
            "label_kind": label_kind(pick_date_label("info_spans")),
        }
    ).filter(is_filled("link") & col("pub_date").isNotNull())
    precision_rank = array_position(lit(list(LABEL_KINDS)), col("label_kind"))
    candidate = struct(
        precision_rank, "crawled_at", "spec_id", "seq", "pub_date", "label_kind"
    )
    return (
        observations.groupBy("link")
        .agg(
            F.min(candidate).alias("best"),
            F.min("pub_date").alias("earliest_date"),
            F.max("pub_date").alias("latest_date"),
            count("*").alias("n_sightings"),
        )
        .select(
            *("link", "best.pub_date", "best.label_kind"),
            *("earliest_date", "latest_date", "n_sightings"),
        )
    )
