-- uses: distinct_articles AS items, cleaned_items
SELECT link, elapsed_date AS pub_date, label_kind,
       min(elapsed_date) OVER (PARTITION BY link) AS earliest_date,
       max(elapsed_date) OVER (PARTITION BY link) AS latest_date,
       count(*) OVER (PARTITION BY link) AS n_sightings
FROM cleaned_items
WHERE link <> '' AND elapsed_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY link
    ORDER BY list_position(['absolute', 'minutes', 'hours', 'days', 'weeks'], label_kind),
             crawled_at, spec_id, seq) = 1
