-- uses: clustered
SELECT spec_id, seq, cluster_id FROM clustered
