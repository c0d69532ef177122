-- uses: request_plan, page_elements
SELECT spec_id, page_offset, url, count(DISTINCT fetch_id) AS n_attempts, max(crawled_at) AS last_attempt
FROM request_plan LEFT JOIN result_pages USING (spec_id, page_offset)
LEFT JOIN (SELECT * FROM page_elements WHERE kind = 'result' AND 'list_news' IN classes)
    ON page_id = fetch_id
GROUP BY spec_id, page_offset, url HAVING count(page_id) = 0
