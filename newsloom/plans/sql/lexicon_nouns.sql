-- uses: article_runs AS runs, dictionary_splits
SELECT spec_id, seq, coalesce(list(word ORDER BY run_pos, start) FILTER (word IS NOT NULL), []) AS nouns
FROM distinct_articles LEFT JOIN (runs JOIN dictionary_splits USING (run)) USING (spec_id, seq)
GROUP BY spec_id, seq
