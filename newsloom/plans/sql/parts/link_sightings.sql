-- uses: polled_items
SELECT * FROM polled_items WHERE link <> ''
QUALIFY row_number() OVER (PARTITION BY poll_id, link ORDER BY item_pos) = 1
