-- uses: clustered
WITH lags AS (
    SELECT spec_id, cluster_id, press_name,
           min(pub_date) - min(min(pub_date)) OVER (PARTITION BY spec_id, cluster_id) AS days
    FROM clustered WHERE cluster_id >= 0 AND pub_date IS NOT NULL AND press_name IS NOT NULL
    GROUP BY spec_id, cluster_id, press_name
)
SELECT press_name, count(*) AS n_stories, count(*) FILTER (days = 0) AS n_first,
       count(*) FILTER (days = 0 AND level = 1) AS n_alone_first, avg(days) AS mean_lag_days
FROM (SELECT *, count(*) OVER (PARTITION BY spec_id, cluster_id, days) AS level FROM lags)
GROUP BY press_name
