-- uses: keyword_hits
SELECT spec_id, result_rank, ((result_rank - 1) // 10 * 10 + 1)::INT AS page_offset,
       src_spec_id, seq, pub_date, link
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY spec_id
        ORDER BY if(sort_mode = 1, pub_date, NULL) DESC NULLS LAST,
                 if(sort_mode = 2, pub_date, NULL) ASC NULLS LAST, src_spec_id, seq) AS result_rank
    FROM keyword_hits WHERE matches
) WHERE result_rank <= 10 * max_pages::BIGINT
