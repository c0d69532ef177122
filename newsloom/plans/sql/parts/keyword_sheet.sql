-- The counts and cloud weights of the nouns of "report".
WITH counts AS (
    SELECT spec_id, term, count(*) AS frequency, min([report_pos, noun_pos]) AS first_seen
    FROM (SELECT *, unnest(nouns) AS term, generate_subscripts(nouns, 1) AS noun_pos FROM report)
    GROUP BY spec_id, term
)
SELECT spec_id, term, frequency,
       row_number() OVER (PARTITION BY spec_id ORDER BY frequency DESC, term) AS sheet_pos,
       row_number() OVER (PARTITION BY spec_id ORDER BY frequency DESC, first_seen) AS term_rank,
       if(term_rank <= 200, frequency / max(frequency) OVER (PARTITION BY spec_id), NULL) AS cloud_weight
FROM counts
