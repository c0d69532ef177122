-- uses: clustered
WITH means AS (
    SELECT spec_id, cluster_id, term, sum(weight) / size AS mean_weight
    FROM (SELECT *, count(*) OVER (PARTITION BY spec_id, cluster_id) AS size FROM clustered)
    JOIN weights USING (grp, id)
    WHERE cluster_id >= 0 AND NOT contains(term, ' ') GROUP BY spec_id, cluster_id, term, size
)
SELECT spec_id, cluster_id,
       row_number() OVER (
           PARTITION BY spec_id, cluster_id ORDER BY round(mean_weight, 9) DESC, term)::INT AS term_rank,
       term, mean_weight
FROM means QUALIFY term_rank <= 5
