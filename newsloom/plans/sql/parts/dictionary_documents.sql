-- The items of planned pages that have a dictionary noun, numbered in crawl order.
-- uses: extract_articles AS items, cleaned_items, press_directory, request_plan
-- uses: listed_runs AS runs, dictionary_splits
WITH found AS (
    SELECT fetch_id, item_pos, list(word ORDER BY run_pos, start) AS nouns
    FROM runs JOIN dictionary_splits USING (run) GROUP BY fetch_id, item_pos
)
SELECT * REPLACE (coalesce(press_id, '999') AS press_id), spec_id AS grp,
       row_number() OVER (ORDER BY page_offset, fetch_id, item_pos) AS id,
       strftime(elapsed_date, '%Y%m%d') AS pub_date
FROM cleaned_items JOIN found USING (fetch_id, item_pos) LEFT JOIN press_directory USING (press_name)
SEMI JOIN request_plan USING (spec_id, page_offset)
