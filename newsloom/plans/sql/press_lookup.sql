-- uses: distinct_articles AS items, cleaned_items, press_directory
SELECT spec_id, seq, press_name, coalesce(press_id, '999') AS press_id
FROM cleaned_items LEFT JOIN press_directory USING (press_name)
