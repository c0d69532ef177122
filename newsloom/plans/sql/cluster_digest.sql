-- uses: clustered
SELECT spec_id, cluster_id, count(*) AS n_articles, list(title ORDER BY seq) AS titles
FROM clustered WHERE cluster_id >= 0 GROUP BY ALL
