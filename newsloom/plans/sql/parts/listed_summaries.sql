-- uses: field_lists
SELECT fetch_id, crawled_at, labels AS info_spans, '' AS press_raw,
       generate_subscripts(summaries, 1) AS pos, unnest(summaries) AS snippet_raw
FROM field_lists
