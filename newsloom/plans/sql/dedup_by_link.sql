-- uses: distinct_articles
SELECT keyword, link, spec_id, seq, crawled_at, title,
       count(*) OVER (PARTITION BY keyword, link) AS n_sightings
FROM distinct_articles
QUALIFY row_number() OVER (PARTITION BY keyword, link ORDER BY crawled_at, spec_id, seq) = 1
