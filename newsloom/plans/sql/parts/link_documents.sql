SELECT 0 AS grp, row_number() OVER (ORDER BY link) AS id, link, nouns
FROM (
    SELECT * FROM noun_docs WHERE list_count(nouns) > 0 AND link <> ''
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY crawled_at, spec_id, seq) = 1
)
