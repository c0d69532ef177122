-- uses: extract_articles AS items, cleaned_items
SELECT spec_id,
       row_number() OVER (PARTITION BY spec_id ORDER BY page_offset, fetch_id, item_pos) AS report_pos,
       strftime(crawl_day, '%Y%m%d') AS crawl_date, keyword,
       strftime(calendar_date, '%Y%m%d') AS pub_date, press_raw AS press_name,
       title, link, snippet, page_offset
FROM cleaned_items
