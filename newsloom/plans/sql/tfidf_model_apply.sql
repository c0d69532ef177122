-- uses: keyword_documents AS documents, old_documents AS training, weights
SELECT spec_id, seq, term, keyword, weight FROM documents JOIN weights USING (grp, id) WHERE NOT is_old
