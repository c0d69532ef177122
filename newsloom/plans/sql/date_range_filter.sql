-- uses: distinct_articles AS items, cleaned_items, search_specs
SELECT spec_id, seq, elapsed_date AS pub_date, title, link
FROM cleaned_items JOIN search_specs USING (spec_id)
WHERE (start_date IS NULL OR pub_date >= start_date) AND (end_date IS NULL OR pub_date <= end_date)
