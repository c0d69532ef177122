-- uses: link_sightings
WITH marked AS (
    SELECT *, crawled_at > lag(crawled_at) OVER (PARTITION BY keyword, link ORDER BY crawled_at)
                           + INTERVAL 12 HOUR AS after_gap
    FROM link_sightings
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY keyword, link ORDER BY crawled_at) AS spell
    FROM marked
)
SELECT keyword, link, min(crawled_at) AS first_seen, max(crawled_at) AS last_seen,
       count(*) AS n_polls, min(item_pos) AS best_pos
FROM numbered GROUP BY keyword, link, spell
