-- uses: noun_occurrences
SELECT keyword, term, count(*) AS frequency,
       count(*) / max(count(*)) OVER (PARTITION BY keyword) AS weight
FROM noun_occurrences GROUP BY keyword, term
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, term) <= 200
