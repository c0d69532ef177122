-- uses: noun_occurrences
SELECT spec_id, term, count(*) AS frequency,
       row_number() OVER (PARTITION BY spec_id ORDER BY count(*) DESC, term) AS sheet_pos
FROM noun_occurrences GROUP BY spec_id, term
