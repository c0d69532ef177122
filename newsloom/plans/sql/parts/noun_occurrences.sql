SELECT * FROM (SELECT spec_id, keyword, unnest(nouns) AS term FROM (SELECT DISTINCT * FROM noun_docs))
WHERE term IS NOT NULL
