-- uses: word_stems AS runs, dictionary_splits
SELECT run AS stem, count(DISTINCT (spec_id, seq)) AS n_articles,
       count(DISTINCT particle)::INT AS n_particles, min(crawled_at) AS first_seen
FROM runs
WHERE run NOT IN (SELECT word FROM noun_lexicon)
  AND run NOT IN (SELECT run FROM dictionary_splits GROUP BY run HAVING sum(length(word)) = length(run))
GROUP BY run HAVING n_articles >= 5 AND n_particles >= 3
