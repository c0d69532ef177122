-- Documents have a group "grp", an "id" within it, and "nouns".
SELECT DISTINCT *, spec_id AS grp, seq AS id FROM noun_docs WHERE list_count(nouns) > 0
