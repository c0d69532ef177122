-- uses: dense_setting AS settings, clustered
SELECT spec_id, seq, cluster_id, member_kind FROM clustered
