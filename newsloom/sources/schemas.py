"""Declared schemas of the input tables. Timestamps are local time without a time zone."""

SCHEMAS = {
    "job_options": """
        job_id BIGINT, run_ts TIMESTAMP_NTZ, start_date STRING, end_date STRING,
        max_pages INT, sort_mode INT""",
    "keyword_rows": """
        spec_id BIGINT, job_id BIGINT, row_no INT, keyword STRING, include2 STRING,
        exclude1 STRING, exclude2 STRING""",
    "result_pages": """
        fetch_id BIGINT, spec_id BIGINT, keyword STRING, page_offset INT,
        crawled_at TIMESTAMP_NTZ, html STRING, stored_at TIMESTAMP_NTZ""",
    "articles": """
        spec_id BIGINT, seq BIGINT, keyword STRING, page_offset INT, crawled_at TIMESTAMP_NTZ,
        info_spans ARRAY<STRING>, press_raw STRING, title STRING, link STRING,
        snippet_raw STRING, stored_at TIMESTAMP_NTZ""",
    "noun_docs": """
        spec_id BIGINT, seq BIGINT, keyword STRING, crawled_at TIMESTAMP_NTZ, pub_date DATE,
        press_name STRING, title STRING, link STRING, nouns ARRAY<STRING>,
        stored_at TIMESTAMP_NTZ""",
    "monitor_settings": "monitor_id BIGINT, keywords STRING, sort_mode STRING",
    "monitor_pages": """
        poll_id BIGINT, keyword STRING, crawled_at TIMESTAMP_NTZ, html STRING,
        stored_at TIMESTAMP_NTZ""",
    "link_history": """
        keyword STRING, seq BIGINT, title STRING, press_name STRING, pub_date DATE, link STRING""",
    "directory_pages": "copy_id BIGINT, fetched_at TIMESTAMP_NTZ, html STRING",
    "noun_lexicon": "word STRING, word_class STRING",
}

# Deduplication key for ``articles`` and ``noun_docs``.
ARTICLE_KEY = ["spec_id", "seq"]

# Deduplication keys for all incrementally ingested tables.
DEDUP_KEYS = {
    "result_pages": ["fetch_id"],
    "monitor_pages": ["poll_id"],
    "articles": ARTICLE_KEY,
    "noun_docs": ARTICLE_KEY,
}

SEARCH_KEY = ["spec_id"]
