-- uses: keyword_hits
SELECT spec_id, link, min(crawled_at) AS first_seen,
       first(title ORDER BY crawled_at, src_spec_id, seq) AS title, count(*) AS n_sightings
FROM keyword_hits WHERE matches AND link <> '' GROUP BY spec_id, link
