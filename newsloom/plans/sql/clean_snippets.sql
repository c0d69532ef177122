-- uses: distinct_articles AS items, cleaned_items
SELECT spec_id, seq, snippet FROM cleaned_items
