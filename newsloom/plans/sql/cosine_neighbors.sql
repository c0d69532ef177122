-- uses: analysed_documents AS documents, similarities
SELECT grp AS spec_id, id AS src, other AS dst, similarity
FROM similarities WHERE id < other AND similarity >= 0.7 - 1e-9
