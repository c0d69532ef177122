-- uses: page_items
SELECT fetch_id, item_pos, spec_id, keyword, page_offset, crawled_at,
       info_spans, press_raw, title, link, snippet_raw
FROM (SELECT DISTINCT * FROM result_pages) JOIN page_items ON kind = 'result' AND page_id = fetch_id
