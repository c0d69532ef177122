"""Approximate aggregations using fixed-size sketches, which combine map-side and so tolerate skew."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
)

from newsloom.functions.dates import month_of
from newsloom.functions.text import is_filled
from newsloom.operators.counts import flatten_nouns
from newsloom.operators.coverage import dated_articles

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_LOG_REGISTERS = 14

# The quantile rank error is at most 1 / accuracy of a group's row count.
_QUANTILE_ACCURACY = 2000
_AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def link_sketches(crawl_records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of links per keyword and month. Duplicates have no effect."""
    return (
        crawl_records.filter(is_filled("link"))
        .groupBy("keyword", month_of("crawled_at").alias("crawl_month"))
        .agg(hll_sketch_agg("link", _LOG_REGISTERS).alias("sketch"))
    )


def estimate_links(sketches: DataFrame) -> DataFrame:
    """Estimate distinct link counts over a cube of keyword and month. Null keys mark totals."""
    link_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("keyword", "crawl_month").agg(link_count.alias("approx_links"))


def find_frequent_terms(articles: DataFrame, support: float = 0.002) -> DataFrame:
    """Find each month's terms with relative frequency above ``support``, and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. Here that
    is under ``support / 4``, so a threshold of ``0.75 * support`` separates the two cases.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(16 / support)
    top_terms = call_function("approx_top_k", col("term"), lit(top_k), lit(max_tracked))
    return (
        flatten_nouns(articles, month_of("crawled_at").alias("crawl_month"))
        .groupBy("crawl_month")
        .agg(count("*").alias("total"), top_terms.alias("leaders"))
        .select(
            "crawl_month", "total", inline("leaders").alias("term", "approx_frequency")
        )
        .filter(col("approx_frequency") >= 0.75 * support * col("total"))
        .drop("total")
    )


def article_age_quantiles(crawl_records: DataFrame) -> DataFrame:
    """Estimate per-keyword quantiles of article age in days at first crawl."""
    age = datediff(to_date("crawled_at"), "pub_date")
    quantiles = percentile_approx(
        age, list(_AGE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [quantiles[i].alias(name) for i, name in enumerate(_AGE_QUANTILES)]
    per_keyword = dated_articles(crawl_records).groupBy("keyword")
    return per_keyword.agg(count("*").alias("n_articles"), *quantile_cols)
