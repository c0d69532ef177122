-- uses: listed_summaries AS items, cleaned_items
SELECT fetch_id, titles, links, sources, labels AS date_labels,
       coalesce(list(snippet ORDER BY pos) FILTER (pos > 0), []) AS summaries
FROM field_lists LEFT JOIN cleaned_items USING (fetch_id) GROUP BY ALL
