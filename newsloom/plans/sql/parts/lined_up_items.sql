-- uses: field_lists
SELECT fetch_id, spec_id, page_offset, crawled_at, generate_subscripts(titles, 1) AS item_pos,
       [unnest(labels)] AS info_spans, unnest(titles) AS title, unnest(sources) AS press_raw,
       unnest(summaries) AS snippet_raw, unnest(links) AS link
FROM field_lists WHERE even
