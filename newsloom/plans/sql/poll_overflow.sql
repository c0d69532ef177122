-- uses: link_sightings
WITH marked AS (
    SELECT poll_id, link,
           row_number() OVER (PARTITION BY keyword, link ORDER BY crawled_at, poll_id) = 1 AS is_new,
           rank() OVER (PARTITION BY keyword ORDER BY crawled_at, poll_id) > 1 AS follows
    FROM link_sightings
)
SELECT poll_id, keyword, crawled_at, count(link)::INT AS n_links, count(*) FILTER (is_new)::INT AS n_new,
       coalesce(bool_and(is_new AND follows), false) AS overflowed
FROM (SELECT DISTINCT * FROM monitor_pages) LEFT JOIN marked USING (poll_id) GROUP BY ALL
