-- uses: distinct_articles AS items, cleaned_items, press_directory
SELECT a.press_name, count(*) AS n_articles, count(DISTINCT spec_id) AS n_searches,
       min(crawled_at) AS first_seen, max(crawled_at) AS last_seen, d.press_id AS trimmed_id
FROM cleaned_items a LEFT JOIN press_directory d
    ON d.press_name = regexp_replace(a.press_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
WHERE a.press_name IS NOT NULL AND a.press_name NOT IN (SELECT press_name FROM press_directory)
GROUP BY ALL
