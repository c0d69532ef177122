-- uses: distinct_articles AS items, items_with_nouns
SELECT spec_id, seq, nouns FROM items_with_nouns
