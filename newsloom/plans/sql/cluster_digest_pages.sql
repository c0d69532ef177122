-- uses: cluster_digest
SELECT spec_id, cluster_id, page_no, len(page) AS n_articles, page AS titles
FROM (
    SELECT *, titles[50 * page_no - 49 : 50 * page_no] AS page
    FROM (SELECT *, unnest(generate_series(1, (n_articles + 49) // 50)) AS page_no FROM cluster_digest)
)
