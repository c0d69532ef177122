-- uses: ordered_report
SELECT spec_id,
       row_number() OVER (
           PARTITION BY spec_id ORDER BY count(*) DESC, min([report_pos, noun_pos])) AS cloud_pos,
       term, count(*) / max(count(*)) OVER (PARTITION BY spec_id) AS weight
FROM (SELECT *, unnest(nouns) AS term, generate_subscripts(nouns, 1) AS noun_pos FROM ordered_report)
WHERE term IS NOT NULL GROUP BY spec_id, term QUALIFY cloud_pos <= 200
