-- uses: distinct_articles
WITH spellings AS (
    SELECT keyword, link, min(crawled_at) AS first_seen, count(*) AS n_sightings,
           lower(link).regexp_replace('^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
               .regexp_replace('^(https?://)?(www\.)?', '').split_part('#', 1)
               .regexp_replace('([?&])(utm_[^&]*&?)+', '\1', 'g')
               .regexp_replace('/?[?&]?$', '') AS address
    FROM distinct_articles WHERE link <> '' GROUP BY keyword, link
)
SELECT keyword, link, first_seen, n_sightings,
       first(link) OVER (PARTITION BY keyword, address ORDER BY first_seen, link) AS first_link,
       count(*) OVER (PARTITION BY keyword, address) AS n_spellings
FROM spellings QUALIFY n_spellings > 1
