-- uses: headline_documents AS documents, clustered
SELECT grp AS spec_id, id AS seq, title, cluster_id FROM clustered
