-- uses: analysed_documents AS documents, similarities
SELECT grp AS spec_id, id AS seq,
       row_number() OVER (PARTITION BY grp, id ORDER BY round(similarity, 9) DESC, other)::INT AS match_rank,
       other AS other_seq, similarity
FROM similarities WHERE similarity >= 0.5 - 1e-9 QUALIFY match_rank <= 5
