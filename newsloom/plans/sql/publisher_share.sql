-- uses: press_lookup
WITH firsts AS (
    SELECT keyword, spec_id, seq FROM articles WHERE link <> ''
    QUALIFY row_number() OVER (PARTITION BY keyword, link ORDER BY crawled_at, spec_id, seq) = 1
)
SELECT keyword, press_id, count(*) AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS coverage_share,
       row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, press_id)::INT AS press_rank
FROM firsts JOIN press_lookup USING (spec_id, seq) GROUP BY keyword, press_id
