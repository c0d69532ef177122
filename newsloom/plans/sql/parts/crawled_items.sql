-- Polled items and extracted articles, each with the run that merges it and that run's turn.
-- uses: polled_items, distinct_articles
WITH polls AS (
    SELECT DISTINCT poll_id,
           2 * epoch_us(stored_at) <= min(epoch_us(stored_at)) OVER its + max(epoch_us(stored_at)) OVER its AS early
    FROM monitor_pages WINDOW its AS (PARTITION BY keyword)
)
SELECT *, if(early, 'batch', 'stream') AS run, if(early, 1, 2) AS turn
FROM polled_items JOIN polls USING (poll_id)
UNION ALL BY NAME SELECT *, 'backfill' AS run, 3 AS turn FROM distinct_articles
