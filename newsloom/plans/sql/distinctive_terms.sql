WITH firsts AS (
    SELECT * FROM noun_docs WHERE link <> ''
    QUALIFY row_number() OVER (PARTITION BY keyword, link ORDER BY crawled_at, spec_id, seq) = 1
), counts AS (
    SELECT keyword, term, count(*) AS frequency, count(*) OVER (PARTITION BY term) AS n_keywords
    FROM (SELECT keyword, unnest(nouns) AS term FROM firsts) WHERE term <> '' GROUP BY keyword, term
), scored AS (
    SELECT *, frequency * (ln((1 + count(DISTINCT keyword) OVER ()) / (1 + n_keywords)) + 1) AS score
    FROM counts
)
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY round(score, 9) DESC, term)::INT AS term_rank,
       term, frequency, n_keywords, score
FROM scored WHERE term <> keyword QUALIFY term_rank <= 20
