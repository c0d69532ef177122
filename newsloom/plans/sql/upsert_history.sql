-- uses: distinct_articles AS items, cleaned_items, stored_lines
SELECT keyword, link, title, press_name, pub_date, origin
FROM (
    SELECT 'new' AS origin, keyword, link, title, press_raw AS press_name, calendar_date AS pub_date,
           crawled_at, seq, spec_id
    FROM cleaned_items
    UNION ALL BY NAME SELECT 'stored' AS origin, * FROM stored_lines
) QUALIFY row_number() OVER (
    PARTITION BY keyword, link ORDER BY origin, crawled_at DESC, seq, spec_id) = 1
