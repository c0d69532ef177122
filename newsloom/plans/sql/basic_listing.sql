-- uses: lined_up_items AS items, cleaned_items
SELECT spec_id,
       row_number() OVER (PARTITION BY spec_id ORDER BY page_offset, fetch_id, item_pos) - 1 AS row_idx,
       info_spans[1] AS date_label, title, press_raw AS source, snippet AS contents, link
FROM cleaned_items
