-- The items of result pages that have a noun, numbered in crawl order.
-- uses: extract_articles AS items, items_with_nouns, press_directory
SELECT * REPLACE (coalesce(press_id, '999') AS press_id), spec_id AS grp,
       row_number() OVER (ORDER BY page_offset, fetch_id, item_pos) AS id,
       strftime(crawl_day, '%Y%m%d') AS crawl_date, strftime(elapsed_date, '%Y%m%d') AS pub_date
FROM items_with_nouns LEFT JOIN press_directory USING (press_name) WHERE len(nouns) > 0
