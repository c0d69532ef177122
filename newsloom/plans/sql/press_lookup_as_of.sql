-- uses: distinct_articles AS items, cleaned_items, directory_entries
WITH copies AS (
    SELECT fetched_at, max(copy_id) AS copy_id FROM directory_entries GROUP BY fetched_at
), ids AS (
    SELECT copy_id, press_name, arg_max(press_id, pos) AS press_id FROM directory_entries GROUP BY ALL
)
SELECT spec_id, seq, press_name, copy_id, coalesce(press_id, '999') AS press_id
FROM (SELECT * FROM cleaned_items ASOF LEFT JOIN copies ON crawled_at >= fetched_at)
LEFT JOIN ids USING (copy_id, press_name)
