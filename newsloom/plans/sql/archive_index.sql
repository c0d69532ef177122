-- uses: distinct_articles AS items, cleaned_items
WITH texts AS (
    SELECT date_trunc('month', elapsed_date)::DATE AS pub_month,
           lower(concat(title, ' ', snippet_raw)) AS text,
           2 * epoch_us(stored_at)
               > min(epoch_us(stored_at)) OVER () + max(epoch_us(stored_at)) OVER () AS later
    FROM cleaned_items
), held AS (
    SELECT pub_month, later,
           unnest(list_distinct([substr(text, i, 2) FOR i IN range(1, length(text))])) AS gram
    FROM texts
)
SELECT pub_month, gram, count(*) AS n_articles, count(*) FILTER (later) AS n_added
FROM held GROUP BY ALL
