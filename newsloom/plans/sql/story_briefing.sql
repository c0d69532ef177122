-- uses: clustered
WITH sums AS (
    SELECT a.grp, a.id, round(1 + sum(similarity), 6) AS typicality
    FROM clustered a JOIN similarities s USING (grp, id)
    JOIN clustered b ON b.grp = a.grp AND b.id = s.other AND b.cluster_id = a.cluster_id
    GROUP BY ALL
), lines AS (
    SELECT *, if(cluster_id >= 0, count(*) OVER (PARTITION BY grp, cluster_id), 1) AS n_articles
    FROM clustered LEFT JOIN sums USING (grp, id)
    QUALIFY cluster_id < 0
         OR row_number() OVER (PARTITION BY grp, cluster_id ORDER BY typicality DESC, seq) = 1
)
SELECT spec_id, row_number() OVER (PARTITION BY spec_id ORDER BY n_articles DESC, seq) AS briefing_pos,
       seq, cluster_id, n_articles, title, link
FROM lines
