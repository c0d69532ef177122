-- Fitted on those of "documents" that are listed in "training".
-- uses: term_counts
SELECT grp, term, count(*) AS doc_freq, ln((1 + n) / (1 + count(*))) + 1 AS idf
FROM term_counts JOIN (SELECT grp, id, count(*) OVER (PARTITION BY grp) AS n FROM training) USING (grp, id)
GROUP BY grp, term, n HAVING count(*) >= 5
