-- uses: distinct_articles AS items, items_with_nouns
SELECT spec_id AS grp, seq AS id, title, title_nouns AS nouns
FROM items_with_nouns WHERE len(title_nouns) > 0
