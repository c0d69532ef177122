-- uses: clustered
SELECT spec_id, cluster_id, count(*) AS n_articles, count(DISTINCT press_name) AS n_publishers,
       min(pub_date) AS first_date,
       first(pub_date ORDER BY that_day DESC, pub_date) FILTER (pub_date IS NOT NULL) AS peak_date,
       max(pub_date) AS last_date,
       first(press_name ORDER BY pub_date, seq) FILTER (pub_date IS NOT NULL) AS first_press,
       first(title ORDER BY pub_date, seq) FILTER (pub_date IS NOT NULL) AS first_title
FROM (SELECT *, count(*) OVER (PARTITION BY spec_id, cluster_id, pub_date) AS that_day FROM clustered)
WHERE cluster_id >= 0 GROUP BY spec_id, cluster_id
