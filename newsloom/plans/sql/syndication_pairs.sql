-- uses: clustered
WITH carried AS (
    SELECT spec_id, cluster_id, press_name, count(*) OVER (PARTITION BY press_name) AS own
    FROM clustered WHERE cluster_id >= 0 GROUP BY spec_id, cluster_id, press_name
)
SELECT a.press_name AS press_a, b.press_name AS press_b, count(*) AS n_stories,
       count(*) / (a.own + b.own - count(*)) AS jaccard
FROM carried a JOIN carried b USING (spec_id, cluster_id) WHERE a.press_name < b.press_name
GROUP BY a.press_name, b.press_name, a.own, b.own HAVING count(*) >= 2
