-- uses: analysed_documents AS documents, weights
SELECT grp AS spec_id, id AS seq, term, weight FROM weights
