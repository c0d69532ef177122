-- Both directions of every pair of documents that share a term.
-- uses: weights
SELECT a.grp, a.id, b.id AS other, sum(a.weight * b.weight) AS similarity
FROM weights a JOIN weights b ON a.grp = b.grp AND a.term = b.term AND a.id <> b.id GROUP BY ALL
