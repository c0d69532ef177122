-- uses: planned_documents AS documents, clustered, search_specs
WITH fetched AS (
    SELECT spec_id, count(DISTINCT fetch_id) AS n_pages
    FROM result_pages SEMI JOIN request_plan USING (spec_id, page_offset) GROUP BY spec_id
)
SELECT spec_id, job_id, 'RESULT_' || strftime(run_ts, '%Y%m%d_%H%M%S') || '_' || s.keyword AS report_name,
       coalesce(n_pages, 0) AS n_pages, count(id) AS n_articles,
       count(DISTINCT nullif(cluster_id, -1)) AS n_clusters, count(*) FILTER (cluster_id = -1) AS n_noise,
       len(list_distinct(flatten(list(nouns)))) AS n_terms
FROM search_specs s LEFT JOIN fetched USING (spec_id) LEFT JOIN clustered USING (spec_id)
GROUP BY ALL
