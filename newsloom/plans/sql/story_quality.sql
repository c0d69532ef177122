-- uses: clustered, similarities
WITH members AS (
    SELECT grp, id, cluster_id, count(*) OVER (PARTITION BY grp, cluster_id) AS size,
           max(cluster_id) OVER (PARTITION BY grp) > 0 AS has_others
    FROM clustered WHERE cluster_id >= 0
), sums AS (
    SELECT s.grp, s.id, m.cluster_id AS story, m.size AS story_size, sum(similarity) AS total
    FROM similarities s JOIN members m ON m.grp = s.grp AND m.id = s.other GROUP BY ALL
), distances AS (
    SELECT grp, cluster_id, 1 - max(total) FILTER (story = cluster_id) / (size - 1) AS a,
           if(has_others, 1 - coalesce(max(total / story_size) FILTER (story <> cluster_id), 0), NULL) AS b
    FROM members JOIN sums USING (grp, id) GROUP BY grp, id, cluster_id, size, has_others
)
SELECT grp AS spec_id, cluster_id, count(*) AS n_articles, avg(1 - a) AS cohesion,
       avg((b - a) / greatest(a, b)) AS silhouette, count(*) FILTER (a > b + 1e-9) AS n_misplaced
FROM distances GROUP BY grp, cluster_id
