-- Per keyword and link, the best polled row and the best stored row.
-- uses: polled_items AS items, cleaned_items, stored_lines
SELECT * FROM (
    SELECT 'new' AS origin, keyword, link, title, press_raw AS press_name, calendar_date AS pub_date,
           crawled_at, poll_id, item_pos
    FROM cleaned_items
    UNION ALL BY NAME SELECT 'stored' AS origin, * FROM stored_lines
) QUALIFY row_number() OVER (
    PARTITION BY keyword, link, origin ORDER BY crawled_at DESC, poll_id DESC, item_pos, seq) = 1
