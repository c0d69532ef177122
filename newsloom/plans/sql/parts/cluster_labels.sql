-- DBSCAN of the "training" documents under each of "settings".
-- uses: similarities, loose_setting AS settings
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT grp, id, unnest((SELECT choices FROM settings)) AS setting FROM training
), edges AS MATERIALIZED (
    SELECT grp, setting, id, other FROM nodes JOIN similarities USING (grp, id)
    WHERE similarity >= 1 - setting.distance_pct / 100 - 1e-9
      AND (grp, other) IN (SELECT (grp, id) FROM training)
), cores AS MATERIALIZED (
    SELECT grp, setting, id FROM edges GROUP BY ALL HAVING count(*) + 1 >= any_value(setting.min_samples)
), reached AS (
    SELECT grp, setting, id, id AS root FROM cores
    UNION
    SELECT grp, setting, other, root
    FROM reached JOIN cores USING (grp, setting, id) JOIN edges USING (grp, setting, id)
), members AS (
    SELECT grp, setting, id,
           dense_rank() OVER (PARTITION BY grp, setting ORDER BY min(root)) - 1 AS cluster_id
    FROM reached GROUP BY grp, setting, id
)
SELECT grp, setting, id, coalesce(cluster_id, -1)::INT AS cluster_id,
       CASE WHEN cores.id IS NOT NULL THEN 'core' WHEN members.id IS NOT NULL THEN 'border'
            ELSE 'noise' END AS member_kind
FROM nodes LEFT JOIN members USING (grp, setting, id) LEFT JOIN cores USING (grp, setting, id)
