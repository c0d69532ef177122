-- Each word of each article as its stem, "run", and the particle that it has lost.
-- uses: article_runs
WITH endings AS (
    SELECT run, arg_max(word, length(word)) AS particle
    FROM (SELECT DISTINCT run FROM article_runs)
    JOIN (SELECT word FROM noun_lexicon WHERE word_class = 'particle' AND word <> '')
        ON ends_with(run, word) AND length(run) - length(word) >= 2
    GROUP BY run
)
SELECT spec_id, seq, crawled_at, particle, left(run, length(run) - coalesce(length(particle), 0)) AS run
FROM article_runs LEFT JOIN endings USING (run)
