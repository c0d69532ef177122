-- uses: analysed_documents AS documents, all_documents AS training, vocabulary
SELECT grp AS spec_id, term, doc_freq, idf FROM vocabulary
