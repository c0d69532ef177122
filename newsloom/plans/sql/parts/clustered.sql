-- uses: analysed_documents AS documents, cluster_labels
SELECT * FROM documents JOIN cluster_labels USING (grp, id)
