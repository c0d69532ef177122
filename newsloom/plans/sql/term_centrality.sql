-- uses: analysed_documents
WITH RECURSIVE adjacent AS (
    SELECT spec_id, unnest(kept) AS one, unnest(kept[2:]) AS other
    FROM (SELECT spec_id, [n FOR n IN nouns IF n <> ''] AS kept FROM analysed_documents)
), edges AS MATERIALIZED (
    SELECT spec_id, term, neighbor, count(*) AS weight
    FROM (SELECT spec_id, unnest([one, other]) AS term, unnest([other, one]) AS neighbor FROM adjacent)
    WHERE term <> neighbor GROUP BY ALL
), scores AS (
    SELECT 0 AS step, spec_id, term, sum(weight)::BIGINT AS strength, 1::DOUBLE AS score
    FROM edges GROUP BY spec_id, term
    UNION ALL
    SELECT step + 1, spec_id, neighbor, sum(weight), 0.15 + 0.85 * sum(score * weight / strength)
    FROM scores JOIN edges USING (spec_id, term) WHERE step < 20 GROUP BY step, spec_id, neighbor
)
SELECT spec_id, term, strength, score FROM scores WHERE step = 20
