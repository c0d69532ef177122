-- Every search with every article that holds its keyword, and which further tests it passes.
-- uses: distinct_articles AS items, cleaned_items, search_specs
WITH texts AS MATERIALIZED (
    SELECT spec_id AS src_spec_id, seq, elapsed_date AS pub_date, link, title, crawled_at,
           lower(concat(title, ' ', snippet_raw)) AS text
    FROM cleaned_items
), asked AS MATERIALIZED (
    SELECT *, lower(keyword) AS wanted FROM search_specs
)
SELECT *,
       len([t FOR t IN include_terms IF NOT contains(text, lower(t))]) = 0 AS has_required,
       has_required AND len([t FOR t IN exclude_terms IF contains(text, lower(t))]) = 0 AS allowed,
       allowed AND (start_date IS NULL OR pub_date >= start_date)
               AND (end_date IS NULL OR pub_date <= end_date) AS matches
FROM asked JOIN texts ON contains(text, wanted)
