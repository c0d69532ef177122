-- uses: swept_settings AS settings, clustered
SELECT spec_id, setting.distance_pct, setting.min_samples,
       count(DISTINCT nullif(cluster_id, -1)) AS n_clusters,
       count(*) FILTER (member_kind = 'core') AS n_core,
       count(*) FILTER (member_kind = 'border') AS n_border,
       count(*) FILTER (member_kind = 'noise') AS n_noise,
       max(if(cluster_id >= 0, size, 0)) AS largest_cluster
FROM (SELECT *, count(*) OVER (PARTITION BY spec_id, setting, cluster_id) AS size FROM clustered)
GROUP BY ALL
