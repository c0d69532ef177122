-- uses: analysed_documents
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY spec_id) AS n FROM analysed_documents
), found AS (
    SELECT *, count(*) OVER (PARTITION BY spec_id, term) AS own
    FROM (SELECT spec_id, seq, n, unnest(list_distinct(nouns)) AS term FROM sized) WHERE term <> ''
)
SELECT a.spec_id, a.term AS term_a, b.term AS term_b, count(*) AS n_docs,
       a.n * count(*) / (a.own * b.own) AS lift
FROM found a JOIN found b ON a.spec_id = b.spec_id AND a.seq = b.seq AND a.term < b.term
WHERE a.own >= 5 AND b.own >= 5
GROUP BY a.spec_id, a.term, b.term, a.n, a.own, b.own HAVING count(*) >= 5
