-- The dictionary nouns that each "run" of "runs" splits into, and where each starts.
WITH RECURSIVE pieces AS (
    SELECT run, start, substr(run, start, unnest(generate_series(1, length(run) - start + 1))) AS word
    FROM (SELECT DISTINCT run, unnest(generate_series(1, length(run))) AS start FROM runs)
), longest AS (
    SELECT run, start, arg_max(word, length(word)) AS word
    FROM pieces WHERE word IN (SELECT word FROM noun_lexicon WHERE word_class = 'noun')
    GROUP BY run, start
), taken AS (
    SELECT * FROM longest WHERE start = 1
    UNION ALL
    SELECT l.* FROM taken t JOIN longest l ON l.run = t.run AND l.start = t.start + length(t.word)
)
SELECT * FROM taken
