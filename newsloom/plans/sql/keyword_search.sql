-- uses: keyword_hits
SELECT spec_id, src_spec_id, seq, pub_date, link FROM keyword_hits WHERE matches
