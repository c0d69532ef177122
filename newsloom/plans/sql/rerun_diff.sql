WITH runs AS (
    SELECT keyword, spec_id, min(crawled_at) AS started,
           coalesce(list(DISTINCT link) FILTER (link <> ''), []) AS links
    FROM articles GROUP BY keyword, spec_id
), paired AS (
    SELECT *, lag(spec_id) OVER earlier AS prev_spec_id, coalesce(lag(links) OVER earlier, []) AS prev_links
    FROM runs WINDOW earlier AS (PARTITION BY keyword ORDER BY started, spec_id)
)
SELECT keyword, spec_id, prev_spec_id, len(links) - kept AS n_new, kept AS n_kept,
       len(prev_links) - kept AS n_gone
FROM (SELECT *, len(list_intersect(links, prev_links)) AS kept FROM paired)
