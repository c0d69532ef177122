-- uses: distinct_articles AS items, cleaned_items
SELECT spec_id, seq, date_label, elapsed_date AS pub_date FROM cleaned_items
