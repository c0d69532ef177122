-- uses: extract_articles AS items, cleaned_items
WITH per_page AS (
    SELECT fetch_id, count(*) AS listed,
           count(*) FILTER (press_raw || title || link || snippet_raw IS NULL) AS incomplete,
           count(*) FILTER (elapsed_date IS NULL) AS undated
    FROM cleaned_items GROUP BY fetch_id
)
SELECT crawled_at::DATE AS crawl_day, count(*) AS n_pages,
       count(*) FILTER (html IS NULL) AS n_lost,
       count(*) FILTER (html IS NOT NULL AND listed IS NULL) AS n_itemless,
       count(*) FILTER (stored_at > crawled_at + INTERVAL 1 HOUR) AS n_late,
       coalesce(sum(listed), 0)::BIGINT AS n_items,
       coalesce(sum(incomplete), 0)::BIGINT AS n_incomplete,
       coalesce(sum(undated), 0)::BIGINT AS n_undated
FROM (SELECT DISTINCT * FROM result_pages) LEFT JOIN per_page USING (fetch_id)
GROUP BY crawl_day
