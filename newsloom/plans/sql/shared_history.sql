-- uses: crawled_items AS items, cleaned_items, stored_lines
SELECT keyword, link, title, press_name, pub_date,
       arg_min(run, turn) OVER (PARTITION BY keyword, link) AS added_by, run AS won_by
FROM (
    SELECT run, turn, keyword, link, title, press_raw AS press_name, calendar_date AS pub_date,
           crawled_at, poll_id, item_pos, seq, spec_id
    FROM cleaned_items
    UNION ALL BY NAME SELECT 'stored' AS run, 0 AS turn, * FROM stored_lines
) QUALIFY row_number() OVER (
    PARTITION BY keyword, link
    ORDER BY crawled_at DESC NULLS LAST, poll_id DESC NULLS LAST, item_pos, seq, spec_id) = 1
