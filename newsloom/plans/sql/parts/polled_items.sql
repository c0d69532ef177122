-- uses: page_items
SELECT poll_id, item_pos, keyword, crawled_at, info_spans, press_raw, title, link, snippet_raw
FROM (SELECT DISTINCT * FROM monitor_pages) JOIN page_items ON kind = 'poll' AND page_id = poll_id
