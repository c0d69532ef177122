-- uses: clustered
WITH RECURSIVE members AS (
    SELECT {'spec_id': spec_id, 'cluster_id': cluster_id} AS story, link FROM clustered WHERE cluster_id >= 0
), touching AS (
    SELECT DISTINCT a.story, b.story AS other FROM members a JOIN members b USING (link) WHERE link <> ''
), reached AS (
    SELECT DISTINCT story, story AS origin FROM members
    UNION SELECT other, origin FROM reached JOIN touching USING (story)
)
SELECT story.spec_id, story.cluster_id, thread.spec_id AS thread_spec_id,
       thread.cluster_id AS thread_cluster_id, n_stories
FROM (SELECT story, min(origin) AS thread, count(*) AS n_stories FROM reached GROUP BY story)
